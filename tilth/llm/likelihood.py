"""Document likelihood under a subword unigram model, with a word unigram baseline.

The model emits pieces from a fixed vocabulary independently, followed by an end token. A text's
probability is the sum over all its segmentations. The vocabulary's scores serve as the prior, which
is updated with the expected piece counts in the training corpus.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token per text.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import make_list_array, row_sums, make_struct_array
from tilth.llm.batches import MB, map_chunks, iter_chunk_slices, with_computed_columns
from tilth.llm.columns import columns_except, text_column
from tilth.llm.lattice import Lattice, PieceTrie, read_pieces
from tilth.llm.tokens import tokenizer_file
from tilth.llm.words import NON_SPACE, vocabulary_indices, split_words
from tilth.operators.joins import lookup_join
from tilth.sources.scratch import materialize

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# The end-of-text token is represented by the empty word.
_END_TOKEN = b""
_LATTICE_BYTES = MB // 4
_MAX_FREQUENT_WORD_LENGTH = 64
_RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<binary>, score double"
)


class PieceModel(NamedTuple):
    """A piece trie and the pieces' natural log probabilities, with the end token's last."""

    trie: PieceTrie
    log_probabilities: np.ndarray


class LikelihoodModel(NamedTuple):
    """The subword model and the materialized (word, n) counts of all training tokens."""

    pieces: PieceModel
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def fit_likelihood_model(
    training_docs: DataFrame,
    vocabulary: str | Path | None = None,
    em_steps: int = 1,
    prior_tokens: float = 10_000.0,
) -> LikelihoodModel:
    """Count all tokens in ``text`` and fit probabilities for a SentencePiece ``vocabulary``.

    Each of the ``em_steps`` runs forward-backward over the distinct words. The vocabulary's scores
    form a prior worth ``prior_tokens`` pseudo-counts, and are used unchanged if there are no steps
    or no training text. Null texts are treated as empty, and duplicate rows are each counted.
    """
    texts = training_docs.select(text_column())
    counts = map_chunks(texts, _count_tokens, "word binary, n long", chunk_bytes=8 * MB)
    counts = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
    is_end = F.col("word") == _END_TOKEN
    totals = counts.agg(
        F.sum("n"), F.count("*"), F.sum(F.when(is_end, F.col("n")))
    ).first()
    n_tokens, n_distinct, n_texts = (total or 0 for total in totals)

    prior = read_pieces(vocabulary or tokenizer_file(DEFAULT_VOCABULARY))
    prior_probabilities = np.array(list(prior.values()))
    trie = PieceTrie(list(prior))

    def estimate_piece_model(expected_counts: np.ndarray) -> PieceModel:
        smoothed_counts = np.append(
            expected_counts + prior_tokens * prior_probabilities, n_texts + 1
        )
        return PieceModel(trie, np.log(smoothed_counts / smoothed_counts.sum()))

    pieces = estimate_piece_model((n_tokens - n_texts) * prior_probabilities)
    for _ in range(em_steps):
        e_step = partial(_expected_piece_counts, pieces=pieces)
        partial_counts = map_chunks(
            counts.filter(~is_end), e_step, "piece int, n double", "word"
        )
        sums = partial_counts.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        pieces = estimate_piece_model(
            np.bincount(
                sums["piece"].to_numpy(), sums["n"].to_numpy(), len(prior_probabilities)
            )
        )
    return LikelihoodModel(pieces, counts, n_tokens, n_distinct, n_texts)


def score_documents(
    docs: DataFrame, model: LikelihoodModel, n_frequent: int = 250_000
) -> DataFrame:
    """Score each row's full ``text`` and replace that column with the results.

    ``score`` is the log10 marginal probability under the subword model. ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over the ``n_tokens`` tokens, where c is a token's training count,
    N is ``train_tokens`` and V is the number of distinct training tokens; ``n_known`` tokens have
    c > 0. A null or empty text contains only the end token. Duplicate rows are each scored, and
    existing columns with these names are replaced.

    Up to ``n_frequent`` frequent words are sent to every task. Only the remaining words are joined
    to the counts table, which keeps the join small and free of hot keys while counts stay exact.
    """
    frequent = _get_frequent_words(model.counts, n_frequent)
    score_batch = partial(
        _score_texts, pieces=model.pieces, frequent=frequent, n_texts=model.n_texts
    )
    passthrough_columns = columns_except(docs, "text", *_RESULT_COLUMNS)
    temp_names = [f"kept_{i}" for i in range(len(passthrough_columns))]
    rows = docs.select(*passthrough_columns, text_column()).toDF(*temp_names, "text")
    rows = with_computed_columns(
        rows, score_batch, _PARTIAL_SCORE_SCHEMA, "text", chunk_bytes=8 * MB
    ).drop("text")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))

    rare_words = rows.select("row", F.explode("rare").alias("word"))
    rare_counts = lookup_join(rare_words, model.counts, ["word"], "inner")
    rare_stats = rare_counts.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("n") + 1)).alias("rare_log_counts"),
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0))
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    scored = lookup_join(rows, rare_stats, ["row"]).select(
        *temp_names,
        "n_tokens",
        F.col("n_known") + F.coalesce("rare_known", F.lit(0)),
        F.lit(model.n_tokens).cast("long"),
        log_counts - F.col("n_tokens") * log_total,
        "score",
    )
    return scored.toDF(*docs.select(*passthrough_columns).columns, *_RESULT_COLUMNS)


def _get_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent words, using a histogram to avoid a sort."""
    short_words = counts.filter(F.length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    count_bin = F.floor(8 * F.log2("n"))
    histogram = dict(
        sorted(short_words.groupBy(count_bin).count().collect(), reverse=True)
    )
    excluded_bins = [
        bin_id
        for bin_id, total in zip(histogram, accumulate(histogram.values()))
        if total > limit
    ]
    return (
        short_words.filter(count_bin > max(excluded_bins, default=-1))
        .toArrow()
        .combine_chunks()
    )


def _count_tokens(chunk: pa.RecordBatch) -> pa.Table:
    words = split_words(chunk["text"], NON_SPACE)
    tokens = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    return pa.table(
        {"word": tokens, "n": np.append(np.bincount(words.ids), len(chunk))}
    )


def _expected_piece_counts(counts: pa.RecordBatch, pieces: PieceModel) -> pa.Table:
    expected_counts = sum(
        Lattice(counts["word"][rows], pieces.trie).expected_counts(
            pieces.log_probabilities, counts["n"][rows].to_numpy()
        )
        for rows in iter_chunk_slices(counts["word"], _LATTICE_BYTES)
    )
    piece_ids = np.flatnonzero(expected_counts)
    return pa.table({"piece": piece_ids, "n": expected_counts[piece_ids]})


def _score_texts(
    texts: pa.Array, pieces: PieceModel, frequent: pa.Table, n_texts: int
) -> pa.StructArray:
    words = split_words(texts, NON_SPACE)
    log_marginals = np.empty(len(words.vocabulary))
    for rows in iter_chunk_slices(words.vocabulary, _LATTICE_BYTES):
        lattice = Lattice(words.vocabulary[rows], pieces.trie)
        log_marginals[rows] = lattice.log_marginals(pieces.log_probabilities)
    log_probability = (
        row_sums(log_marginals[words.ids], words.offsets) + pieces.log_probabilities[-1]
    )

    frequent_indices = vocabulary_indices(
        words.vocabulary, frequent["word"].combine_chunks()
    )
    log_counts = np.log10(np.append(frequent["n"].to_numpy(), 0)[frequent_indices] + 1)
    rare_positions = np.flatnonzero((frequent_indices < 0)[words.ids])
    rare_offsets = np.searchsorted(rare_positions, words.offsets)
    return make_struct_array(
        n_tokens=words.counts + 1,
        n_known=words.counts - np.diff(rare_offsets) + (n_texts > 0),
        log_counts=row_sums(log_counts[words.ids], words.offsets)
        + math.log10(n_texts + 1),
        rare=make_list_array(
            words.vocabulary.take(words.ids[rare_positions]), rare_offsets
        ),
        score=log_probability / math.log(10),
    )
