"""Language identification using word frequencies with character n-gram backoff.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character n-grams, backing off from the
highest order until there is a match. Word scores are summed per text, and the highest-scoring
language is predicted. Based on Jauhiainen, Lindén and Jauhiainen (2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    make_struct_array,
    to_bytes,
)
from tilth.llm.batches import MB, map_chunks, with_computed_columns
from tilth.llm.columns import text_column
from tilth.llm.words import LETTERS, vocabulary_indices, split_words
from tilth.operators.joins import join_group_stats
from tilth.sources.scratch import materialize

UNDETERMINED = "und"

_WHOLE_WORD_ORDER = 0
_MAX_WORD_CHARS = 48
_COUNTS_SCHEMA = "lang string, order int, feature string, n long"


@dataclass(frozen=True)
class LanguageSettings:
    """Model hyperparameters. Features are pruned only after all training text is counted."""

    longest_ngram: int = 5
    min_frequency: float = (
        5e-6  # per-language cutoff; rarer features are treated as unseen
    )
    unseen_frequency: float = 1e-7  # fallback for features seen only in other languages
    max_features: int = (
        1_000_000  # keep the most frequent, to bound the model size sent to tasks
    )


class FeatureTable(NamedTuple):
    """Sparse per-language scores for the features of one n-gram order."""

    order: int
    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray  # log10 frequency relative to an unseen feature


class LanguageModel(NamedTuple):
    """Sorted language labels and their feature tables in backoff order."""

    languages: list[str]
    tables: list[FeatureTable]


def fit_language_model(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    Words are counted map-side, and n-grams are then extracted from the distinct words.
    """
    rows = labelled_docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8(text_column()).alias("text")
    ).dropna()
    word_counts = _sum_feature_counts(map_chunks(rows, _count_words, _COUNTS_SCHEMA))
    count_ngrams = partial(_count_ngrams, longest=settings.longest_ngram)
    ngram_counts = _sum_feature_counts(
        map_chunks(word_counts, count_ngrams, _COUNTS_SCHEMA, "feature", MB)
    )
    counts = word_counts.unionByName(ngram_counts)
    totals = counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    top_features = (
        join_group_stats(counts, totals, ["lang", "order"])
        .select(
            "lang", "order", "feature", (F.col("n") / F.col("total")).alias("frequency")
        )
        .filter(F.col("frequency") >= settings.min_frequency)
        .filter(F.length("feature") <= _MAX_WORD_CHARS)
        .orderBy(F.desc("frequency"), "lang", "order", "feature")
        .limit(settings.max_features)
        .toArrow()
    )
    languages = sorted(top_features["lang"].unique().to_pylist())
    orders = [_WHOLE_WORD_ORDER, *range(settings.longest_ngram, 0, -1)]
    return LanguageModel(
        languages,
        [
            _build_feature_table(top_features, order, languages, settings)
            for order in orders
        ],
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, based only on each row's full ``text``.

    The score, from 0 to 1, is the language's posterior times the fraction of words with a known
    feature, so a text in an unknown script scores 0. Ties are broken by language name. Null texts
    and texts without letters get ``und`` and 0, as do all texts if the model is empty. Existing
    columns with these two names are replaced; all others are preserved.
    """
    text = F.make_valid_utf8(text_column())
    predict = partial(_predict_languages, model=model)
    return with_computed_columns(docs, predict, "lang_pred string, score double", text)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows whose language is identified with at least ``min_score``.

    An empty model cannot score texts, so it keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(text_column().rlike(r"\p{L}"))
    scored = with_language(docs.select(F.struct("*").alias("row"), "text"), model)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored.filter(is_confident).select("row.*")


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return materialize(
        counts.groupBy("lang", "order", "feature").agg(F.sum("n").alias("n"))
    )


def _build_feature_table(
    top_features: pa.Table, order: int, languages: list[str], settings: LanguageSettings
) -> FeatureTable:
    rows = top_features.filter(pc.field("order") == order).sort_by("feature")
    features = rows["feature"].combine_chunks().dictionary_encode()
    return FeatureTable(
        order,
        features.dictionary,
        lengths_to_offsets(np.bincount(features.indices.to_numpy())).astype(np.int32),
        vocabulary_indices(
            rows["lang"].combine_chunks(), pa.array(languages, pa.string())
        ),
        np.log10(rows["frequency"].to_numpy() / settings.unseen_frequency),
    )


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase words and their token indices. Tokens may contain non-ASCII symbols."""
    tokens = pc.utf8_lower(tokens.cast(pa.string()))
    is_word = pc.utf8_is_alpha(tokens).to_numpy(zero_copy_only=False)
    alpha_indices = np.flatnonzero(is_word)
    mixed_indices = np.flatnonzero(~is_word)
    parts = pc.split_pattern_regex(tokens.take(mixed_indices), r"[^\p{L}\p{M}]+")
    has_letter = pc.match_substring_regex(parts.flatten(), r"\p{L}")
    parent_indices = mixed_indices[
        parts.value_parent_indices().filter(has_letter).to_numpy()
    ]
    words = pa.concat_arrays(
        [tokens.take(alpha_indices), parts.flatten().filter(has_letter)]
    )
    return words, np.concatenate([alpha_indices, parent_indices])


def _extract_features(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return features of one order and their word indices. Words are space-padded if order > 1."""
    if order == _WHOLE_WORD_ORDER:
        return words, np.arange(len(words))
    padded = pc.binary_join_element_wise(" ", words, " ", "") if order > 1 else words
    data, word_offsets = to_bytes(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, word_offsets)
    counts = np.maximum(np.diff(word_starts) - order + 1, 0)
    ngram_starts = concat_ranges(word_starts[:-1], counts)
    sizes = char_offsets[ngram_starts + order] - char_offsets[ngram_starts]
    ngrams = from_bytes(
        data[concat_ranges(char_offsets[ngram_starts], sizes)],
        lengths_to_offsets(sizes),
    )
    return ngrams, lengths_to_row_indices(counts)


def _count_words(chunk: pa.RecordBatch) -> pa.Table:
    tokens = split_words(chunk["text"], LETTERS)
    langs = chunk["lang"].dictionary_encode()
    token_lang_ids = np.repeat(langs.indices.to_numpy().astype(np.int64), tokens.counts)
    pairs, counts = np.unique(token_lang_ids << 32 | tokens.ids, return_counts=True)
    words, pair_indices = _extract_words(tokens.vocabulary.take(pairs & 0xFFFFFFFF))
    return pa.table(
        {
            "lang": langs.dictionary.take(pairs[pair_indices] >> 32),
            "order": np.full(len(words), _WHOLE_WORD_ORDER),
            "feature": words,
            "n": counts[pair_indices],
        }
    )


def _count_ngrams(words: pa.RecordBatch, longest: int) -> pa.Table:
    tables = []
    for order in range(1, longest + 1):
        ngrams, word_indices = _extract_features(words["feature"], order)
        rows = (
            pa.table(words)
            .select(["lang", "n"])
            .take(word_indices)
            .append_column("feature", ngrams)
        )
        sums = rows.group_by(["lang", "feature"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        orders = pa.array(np.full(len(sums), order))
        tables.append(
            sums.rename_columns({"n_sum": "n"}).append_column("order", orders)
        )
    return pa.concat_tables(tables)


def _score_words(
    words: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-word score matrix and a mask of words with any known feature."""
    scores = np.zeros((len(model.languages), len(words)))
    is_known = np.zeros(len(words), bool)
    for table in model.tables:
        pending = np.flatnonzero(~is_known)
        features, word_indices = _extract_features(words.take(pending), table.order)
        feature_ids = vocabulary_indices(features, table.features)
        word_indices = pending[word_indices[feature_ids >= 0]]
        feature_ids = feature_ids[feature_ids >= 0]
        n_known = np.bincount(word_indices, minlength=len(words))
        sizes = table.offsets[feature_ids + 1] - table.offsets[feature_ids]
        entries = concat_ranges(table.offsets[feature_ids], sizes)
        word_indices = np.repeat(word_indices, sizes)
        flat_indices = (
            table.languages[entries].astype(np.int64) * len(words) + word_indices
        )
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            table.gains[entries] / n_known[word_indices],
        )
        is_known |= n_known > 0
    return scores, is_known


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    if not model.languages:
        return make_struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    tokens = split_words(texts, LETTERS)
    words, token_indices = _extract_words(tokens.vocabulary)
    scores, is_known = _score_words(words, model)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        token_sums = np.bincount(token_indices, values, len(tokens.vocabulary))
        return row_sums(token_sums[tokens.ids], tokens.offsets)

    totals = np.stack([sum_per_text(row) for row in scores])
    n_words = sum_per_text(np.ones(len(words)))
    posterior = 1 / (10.0 ** (totals - totals.max(axis=0))).sum(axis=0)
    predicted_ids = np.where(n_words > 0, totals.argmax(axis=0), len(model.languages))
    return make_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(predicted_ids),
        score=posterior * sum_per_text(is_known) / np.maximum(n_words, 1),
    )
