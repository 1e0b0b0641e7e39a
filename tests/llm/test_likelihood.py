"""Tests for the subword lattice and likelihood scores, checked against brute-force segmentation."""

import math
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tilth.llm.lattice import Lattice, PieceTrie, read_pieces
from tilth.llm.likelihood import (
    DEFAULT_VOCABULARY,
    fit_likelihood_model,
    score_documents,
)
from tilth.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def prior():
    return read_pieces(tokenizer_file(DEFAULT_VOCABULARY))


def enumerate_segmentations(word, pieces):
    if not word:
        return [[]]
    prefixes = [word[:n] for n in range(1, len(word) + 1) if word[:n] in pieces]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], pieces)
    ]


def marginal_probability(word, pieces):
    return sum(
        math.prod(map(pieces.get, segmentation))
        for segmentation in enumerate_segmentations(b" " + word, pieces)
    )


def test_marginals_and_expected_counts_match_brute_force(prior):
    word_counts = {
        b"a": 3,
        b"another": 1,
        "größe".encode(): 2,
        "\U0001faa8x".encode(): 1,
        b"\0\xff": 5,
    }
    lattice = Lattice(pa.array(list(word_counts)), PieceTrie(list(prior)))
    log_probs = np.log(list(prior.values()))
    assert sum(prior.values()) == pytest.approx(1)
    marginals = [marginal_probability(word, prior) for word in word_counts]
    np.testing.assert_allclose(lattice.log_marginals(log_probs), np.log(marginals))
    expected = dict.fromkeys(prior, 0.0)
    for word, n in word_counts.items():
        total = marginal_probability(word, prior)
        for segmentation in enumerate_segmentations(b" " + word, prior):
            for piece in segmentation:
                expected[piece] += n * math.prod(map(prior.get, segmentation)) / total
    counts = lattice.expected_counts(log_probs, np.array(list(word_counts.values())))
    np.testing.assert_allclose(counts, list(expected.values()))


def serialize_piece(text, score, kind=1):
    """Serialize a SentencePiece entry. ``kind`` is 1 (normal), 2 (unknown) or 4 (user-defined)."""
    encoded = text.replace(" ", "\N{LOWER ONE EIGHTH BLOCK}").encode()
    fields = (
        bytes([0x0A, len(encoded)])
        + encoded
        + struct.pack("<BfBB", 0x15, score, 0x18, kind)
    )
    return bytes([0x0A, len(fields)]) + fields


def test_segmentations_are_weighted_by_unigram_scores(tmp_path):
    piece_probs = {" a": 0.4, "b": 0.3, " ab": 0.2, " ": 0.06, "a": 0.04, "z": 1e-9}
    entries = [
        serialize_piece("<unk>", 0, kind=2),
        serialize_piece("<mask>", 0, kind=4),
    ]
    entries += [
        serialize_piece(piece, math.log(prob)) for piece, prob in piece_probs.items()
    ]
    (tmp_path / "unigram.model").write_bytes(b"".join(entries))
    pieces = read_pieces(tmp_path / "unigram.model")
    lattice = Lattice(pa.array([b"ab"]), PieceTrie(list(pieces)))
    (marginal,) = np.exp(lattice.log_marginals(np.log(list(pieces.values()))))
    assert marginal == pytest.approx(0.2 + 0.4 * 0.3 + 0.06 * 0.04 * 0.3, rel=1e-5)


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("n_frequent", [2, 1000])
def test_scores_match_reference_implementation(spark, prior, n_frequent):
    train_texts = ["The cat, the hat", "the\tÉté x </s>", None, "", "hat", "hat"]
    rows = [*enumerate([*train_texts, "THE new été"]), (0, train_texts[0])]
    model = fit_likelihood_model(documents(spark, enumerate(train_texts)))
    *probabilities, eos_prob = np.exp(model.pieces.log_probabilities)
    pieces = dict(zip(prior, probabilities))
    counts = Counter(sum(map(tokens_of, train_texts), []))

    def compute_expected_scores(tokens):
        total = counts.total() + len(counts) + 1
        baseline = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        score = math.log10(
            eos_prob
            * math.prod(marginal_probability(word, pieces) for word in tokens[:-1])
        )
        n_known = sum(token in counts for token in tokens)
        return (
            len(tokens),
            n_known,
            counts.total(),
            pytest.approx(baseline),
            pytest.approx(score),
        )

    docs = with_conflicting_columns(documents(spark, rows), "score", "row")
    expected = [
        (n, "mine", "mine", *compute_expected_scores(tokens_of(text)))
        for n, text in [rows[0], *rows[:-1]]
    ]
    assert collect_sorted_tuples(score_documents(docs, model, n_frequent)) == expected


def test_training_increases_likelihood_of_similar_text(spark):
    rng = random.Random(10)
    train_df = documents(spark, [(n, generate_text(rng, 1000)) for n in range(30)])
    unseen_text = generate_text(rng, 200)
    long_text = "ab" * 20_000 + " x" * 500_000
    docs = documents(
        spark, [(1, unseen_text), (2, unseen_text[::-1]), (None, long_text)]
    )
    (_, initial_score, _), (long_score, trained_score, reversed_score) = (
        [
            score
            for _, score in collect_sorted_tuples(
                score_documents(docs, model), "doc_id", "score"
            )
        ]
        for model in (
            fit_likelihood_model(train_df, em_steps=steps) for steps in (0, 1)
        )
    )
    assert (
        initial_score < trained_score
        and reversed_score < trained_score
        and -math.inf < long_score < reversed_score
    )


def test_handles_empty_input(spark):
    model = fit_likelihood_model(documents(spark, []))
    ((*counts, score),) = collect_sorted_tuples(
        score_documents(documents(spark, [(1, "a b")]), model)
    )
    assert counts == [1, 3, 0, 0, 0.0] and score < 0
    assert score_documents(documents(spark, []), model).count() == 0
