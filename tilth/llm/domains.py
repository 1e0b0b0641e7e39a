"""Train a domain classifier on labelled documents and predict posterior probabilities.

The model is a softmax regression on binary token-presence features. Tokens are words and symbol
runs, chosen by chi-squared feature selection.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import (
    distinct,
    make_list_array,
    matrix_to_list_array,
    lengths_to_row_indices,
    make_struct_array,
)
from tilth.llm.batches import with_computed_columns
from tilth.llm.columns import text_column
from tilth.llm.words import ALPHANUMERIC_OR_SYMBOLS, vocabulary_indices, split_words
from tilth.sources.scratch import materialize

_L2_PENALTY = 0.5
_N_ITERATIONS = 80


class DomainClassifier(NamedTuple):
    """A fitted model: sorted domains, feature tokens, and one weight row per token plus a bias."""

    domains: list[str]
    tokens: pa.Array
    weights: np.ndarray


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_features: int = 256,
) -> DomainClassifier:
    """Fit a classifier on the texts of up to ``max_examples`` rows of ``labels`` (doc_id, domain).

    Examples are sampled by a hash of their ID. Labels with a null field or no matching document are
    ignored, and duplicates count once. A document with two domains is an example of each. If there
    are no examples, the classifier has no domains.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    )
    sampled_labels = sampled_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "domain"
    ).limit(max_examples)
    labelled = docs.select("doc_id", text_column()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = with_computed_columns(
        labelled, _distinct_tokens, "tokens array<binary>", "text"
    )
    examples = materialize(examples.drop("text"))
    domain_counts = dict(sorted(examples.groupBy("domain").count().collect()))
    if not domain_counts:
        return DomainClassifier([], pa.array([], pa.binary()), np.zeros((1, 0)))

    occurrences = examples.select(
        "doc_id", "domain", F.explode_outer("tokens").alias("token")
    )
    tokens = _select_discriminative_tokens(occurrences, domain_counts, n_features)
    selected_token = F.when(F.col("token").isin(tokens), F.col("token"))
    training_data = occurrences.groupBy("doc_id", "domain").agg(
        F.collect_set(selected_token).alias("tokens")
    )
    training_data = training_data.toArrow().sort_by(
        [("doc_id", "ascending"), ("domain", "ascending")]
    )
    tokens = pa.array(tokens, pa.binary())
    doc_tokens = training_data["tokens"].combine_chunks()
    features = np.zeros((len(training_data), len(tokens) + 1))
    features[
        doc_tokens.value_parent_indices().to_numpy(),
        vocabulary_indices(doc_tokens.flatten(), tokens),
    ] = 1
    features[:, -1] = 1
    targets = np.eye(len(domain_counts))[
        vocabulary_indices(
            training_data["domain"].combine_chunks(), pa.array(list(domain_counts))
        )
    ]
    return DomainClassifier(
        list(domain_counts), tokens, _fit_softmax_regression(features, targets)
    )


def with_domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add ``n_tokens`` and per-domain ``posteriors`` columns, computed from the full text.

    Tokens are words and runs of symbols. Null and empty texts have no tokens, and get the same
    posteriors as a text with no feature tokens. Existing columns with either name are replaced.
    """
    predict = partial(_predict, classifier=classifier)
    return with_computed_columns(
        docs, predict, "n_tokens long, posteriors array<double>", text_column()
    )


def _select_discriminative_tokens(
    occurrences: DataFrame, domain_counts: dict[str, int], limit: int
) -> list[bytes]:
    n_examples = sum(domain_counts.values())
    doc_frequency = F.count("*")
    deviations = [
        (F.count_if(F.col("domain") == domain) - doc_frequency * (count / n_examples))
        ** 2
        / count
        for domain, count in domain_counts.items()
    ]
    chi2_score = F.try_divide(
        sum(deviations), doc_frequency * (n_examples - doc_frequency)
    )
    token_scores = (
        occurrences.dropna().groupBy("token").agg(chi2_score.alias("strength")).dropna()
    )
    return [
        row.token
        for row in token_scores.orderBy(F.desc("strength"), "token").take(limit)
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit weights using accelerated Newton steps with a fixed Hessian bound (Böhning, 1992)."""
    inverse_hessian = np.linalg.inv(
        features.T @ features / 2 + _L2_PENALTY * np.eye(features.shape[1])
    )
    weights = previous_weights = np.zeros((features.shape[1], targets.shape[1]))
    for step in range(_N_ITERATIONS):
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
        gradient = (
            features.T @ (_softmax(features @ lookahead) - targets)
            + _L2_PENALTY * lookahead
        )
        previous_weights = weights
        weights = lookahead - inverse_hessian @ gradient
    return weights


def _distinct_tokens(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, ALPHANUMERIC_OR_SYMBOLS)
    pairs = distinct(lengths_to_row_indices(words.counts) << 32 | words.ids)
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return make_struct_array(
        tokens=make_list_array(words.vocabulary.take(pairs & 0xFFFFFFFF), offsets)
    )


def _predict(texts: pa.Array, classifier: DomainClassifier) -> pa.StructArray:
    words = split_words(texts, ALPHANUMERIC_OR_SYMBOLS)
    feature_indices = vocabulary_indices(words.vocabulary, classifier.tokens)[words.ids]
    pairs = distinct(
        (lengths_to_row_indices(words.counts) << 32 | feature_indices).compress(
            feature_indices >= 0
        )
    )
    logits = np.tile(classifier.weights[-1], (len(texts), 1))
    for domain, weights in enumerate(classifier.weights.T):
        logits[:, domain] += np.bincount(
            pairs >> 32, weights[pairs & 0xFFFFFFFF], len(texts)
        )
    return make_struct_array(
        n_tokens=words.counts, posteriors=matrix_to_list_array(_softmax(logits))
    )
