"""Resample documents to target domain weights using soft domain memberships.

A document with t tokens, posteriors p and sampling rate r adds r * t * p to the expected token
totals of the domains. The rates are fitted to the target totals by least squares, using accelerated
projected gradient descent to keep them within the allowed range.

A document's gradient is the dot product of its posteriors and a vector shared by all documents. A
fit is therefore a short list of these vectors, from which any task can recompute its documents'
rates. Each step is one pass over the memberships, with no per-document shuffle or stored state.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.columns import text_column
from tilth.llm.domains import DomainClassifier, with_domain_posteriors
from tilth.sources.scratch import materialize


class RateFit(NamedTuple):
    """The gradient steps that determine each sampling rate, and the resulting token totals."""

    first_rate: float
    max_rate: float
    directions: list[np.ndarray]
    target_tokens: np.ndarray
    expected_tokens: np.ndarray


def fit_rates(
    memberships: DataFrame,
    weights: list[float],
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> RateFit:
    """Fit sampling rates from 0 to ``max_rate`` for materialized (n_tokens, posteriors) rows.

    The token ``budget``, which defaults to the corpus size, is split across domains in proportion
    to ``weights``. Each domain's squared residual is divided by its corpus token count, so small
    domains are not ignored and a step size of one is always stable. The descent starts from uniform
    rates and stops when all totals are within ``tolerance * budget`` of their targets, or stall.
    Infeasible targets log a warning and yield the closest mixture. If there are no tokens or no
    positive weights, the rates stay uniform.
    """
    if min(weights, default=0) < 0:
        raise ValueError("target weights cannot be negative")
    zeros = np.zeros(len(weights))
    corpus_tokens = _expected_tokens(memberships, RateFit(1.0, 1.0, [], zeros, zeros))
    if not corpus_tokens.sum():
        return RateFit(min(1.0, max_rate), max_rate, [], zeros, zeros)
    budget = corpus_tokens.sum() if budget is None else budget
    target_weights = np.array(weights) if any(weights) else corpus_tokens
    targets = budget * target_weights / target_weights.sum()
    initial_rate = min(budget / corpus_tokens.sum(), max_rate)
    fit = RateFit(initial_rate, max_rate, [], targets, corpus_tokens * initial_rate)
    prev_totals = fit.expected_tokens
    abs_tolerance = tolerance * budget
    for step in range(max_steps):
        totals = fit.expected_tokens
        stalled = step > 0 and np.abs(totals - prev_totals).max() <= abs_tolerance / 100
        if stalled or np.abs(totals - targets).max() <= abs_tolerance:
            break
        residual = totals + _momentum(step) * (totals - prev_totals) - targets
        fit = fit._replace(
            directions=[*fit.directions, residual / np.maximum(corpus_tokens, 1)]
        )
        prev_totals = totals
        fit = fit._replace(expected_tokens=_expected_tokens(memberships, fit))
    if np.abs(fit.expected_tokens - targets).max() > abs_tolerance:
        logging.getLogger("tilth").warning(
            "The mix reaches %s tokens of the targets %s.", fit.expected_tokens, targets
        )
    return fit


def mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    seed: int = 0,
    **fit_kwargs: float,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``n_copies`` per row.

    ``targets`` maps domains to weights. Omitted domains have weight 0, and domains unknown to the
    classifier are ignored. ``fit_kwargs`` are passed to ``fit_rates``. ``n_copies`` is the rate
    after unbiased stochastic rounding, using a hash of ``seed``, id and text. Duplicate rows are
    each counted and get the same result. Null or empty texts get a rate but add no tokens, and a
    null id is treated like any other id. Other columns are ignored.
    """
    memberships, fit = _fit_mixture(docs, classifier, targets, seed, fit_kwargs)
    domains = F.lit(classifier.domains).cast("array<string>")
    return _with_copy_counts(memberships, fit).select(
        "doc_id",
        "n_tokens",
        F.map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        "n_copies",
    )


def mix_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    seed: int = 0,
    **fit_kwargs: float,
) -> DataFrame:
    """Return ``n_copies`` of each row (see ``mixing_rates``). Rereads texts to avoid a shuffle."""
    _, fit = _fit_mixture(docs, classifier, targets, seed, fit_kwargs)
    rows = docs.select(F.struct("*").alias("row"), "text", _draw(seed))
    copy_counts = _with_copy_counts(
        with_domain_posteriors(rows, classifier).drop("text"), fit
    )
    return copy_counts.select(F.inline(F.array_repeat("row", F.col("n_copies"))))


def _fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    seed: int,
    fit_kwargs: Mapping[str, float],
) -> tuple[DataFrame, RateFit]:
    rows = with_domain_posteriors(
        docs.select("doc_id", "text", _draw(seed)), classifier
    )
    memberships = materialize(rows.drop("text"))
    weights = [targets.get(domain, 0.0) for domain in classifier.domains]
    return memberships, fit_rates(memberships, weights, **fit_kwargs)


def _draw(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), "doc_id", text_column())
    return (F.shiftrightunsigned(hashed, 11) / 2.0**53).alias("draw")


def _with_copy_counts(memberships: DataFrame, fit: RateFit) -> DataFrame:
    @F.arrow_udf("double")
    def rate_udf(posteriors: pa.Array) -> pa.Array:
        return pa.array(_compute_rates(_posterior_matrix(posteriors, fit), fit))

    with_rates = memberships.withColumn("rate", rate_udf("posteriors"))
    return with_rates.withColumn(
        "n_copies", F.floor(F.col("rate") + F.col("draw")).cast("int")
    )


def _expected_tokens(memberships: DataFrame, fit: RateFit) -> np.ndarray:
    rows = memberships.select("n_tokens", "posteriors")
    batch_totals = rows.mapInArrow(
        partial(_partial_totals, fit=fit), "totals array<double>"
    )
    sums = [F.sum(F.col("totals")[domain]) for domain in range(len(fit.target_tokens))]
    return np.array(
        [total or 0.0 for total in batch_totals.agg(F.array(*sums)).first()[0]]
    )


def _partial_totals(
    batches: Iterable[pa.RecordBatch], fit: RateFit
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        posteriors = _posterior_matrix(batch["posteriors"], fit)
        totals = (
            _compute_rates(posteriors, fit) * batch["n_tokens"].to_numpy()
        ) @ posteriors
        yield pa.record_batch({"totals": [totals]})


def _posterior_matrix(posteriors: pa.Array, fit: RateFit) -> np.ndarray:
    return (
        posteriors.flatten().to_numpy().reshape(len(posteriors), len(fit.target_tokens))
    )


def _momentum(step: int) -> float:
    return step / (step + 3)


def _compute_rates(posteriors: np.ndarray, fit: RateFit) -> np.ndarray:
    """Replay the projected-gradient steps for these documents."""
    rates = prev_rates = np.full(len(posteriors), fit.first_rate)
    for step, direction in enumerate(fit.directions):
        lookahead = rates + _momentum(step) * (rates - prev_rates)
        prev_rates = rates
        rates = np.clip(lookahead - posteriors @ direction, 0, fit.max_rate)
    return rates
