"""Tests for domain posteriors and the sampling rates fitted to them."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tilth.llm import queries
from tilth.llm.domains import fit_domain_classifier, with_domain_posteriors
from tilth.llm.mixing import fit_rates, mix_documents, mixing_rates
from tilth.llm.tables import DOMAIN_TARGETS, read_corpus_table, read_domain_labels

LABELS_SCHEMA = "doc_id long, domain string"
MEMBERSHIPS_SCHEMA = "n_tokens long, posteriors array<double>"


def test_classifier_beats_baseline_on_held_out_documents(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    labels = read_domain_labels(spark, medium_dir)
    classifier = fit_domain_classifier(docs, labels.where("doc_id % 4 > 0"))
    held_out = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    rows = with_domain_posteriors(held_out, classifier).toPandas()
    predicted = np.array(classifier.domains)[np.stack(rows.posteriors).argmax(axis=1)]
    assert (predicted == rows.domain).mean() > (rows.domain == "clean").mean() + 0.05


def test_expected_token_shares_match_targets_on_sample_data(spark, medium_dir):
    rows = queries.domain_mixing_rates(spark, medium_dir).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, share in DOMAIN_TARGETS.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in rows
        )
        assert expected_tokens / total_tokens == pytest.approx(share, abs=2e-4)
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rows)
    assert sum(row.n_copies * row.n_tokens for row in rows) == pytest.approx(
        total_tokens, rel=0.06
    )


def test_fit_rates_handles_soft_memberships_and_infeasible_targets(spark, caplog):
    memberships = make_df(
        spark,
        MEMBERSHIPS_SCHEMA,
        [(100, [0.9, 0.1]), (100, [0.2, 0.8]), (0, [1.0, 0.0])],
    )
    assert fit_rates(memberships, [3, 1], 100).expected_tokens == pytest.approx(
        [75, 25], abs=0.02
    )
    assert not caplog.records
    # The first document's rate is clipped to max_rate and the second's to zero.
    capped = fit_rates(memberships, [1, 0], max_rate=1.8)
    assert (
        capped.expected_tokens == pytest.approx([162, 18]) and "targets" in caplog.text
    )
    with pytest.raises(ValueError):
        fit_rates(memberships, [1, -1])


def test_resamples_edge_case_rows_according_to_rates(spark):
    rng = random.Random(9)
    rows = [(n, generate_text(rng, 40, "en" if n % 4 else "de")) for n in range(40)]
    rows += [
        rows[0],
        (None, rows[4][1]),
        (50, None),
        (51, ""),
        (52, " " * 5_000_000 + "ung"),
    ]
    labels = [(n, "en" if n % 4 else "de") for n in range(30)]
    labels += [labels[0], (None, "en"), (31, None), (99, "absent"), (50, "en")]
    docs = with_conflicting_columns(
        documents(spark, rows), "rate", "n_tokens", "draw", "domain"
    )
    classifier = fit_domain_classifier(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert classifier.domains == ["de", "en"]
    targets = {"de": 0.6, "en": 0.4, "unheard of": 5}
    expected_copies = Counter()
    for row in mixing_rates(docs, classifier, targets).collect():
        expected_copies[row.doc_id] += row.n_copies
    mixed_df = mix_documents(docs.repartition(2), classifier, targets)
    assert mixed_df.columns == docs.columns and expected_copies[4] >= 2
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == expected_copies
    )


def test_mixing_is_noop_without_labels_or_documents(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    classifier = fit_domain_classifier(docs, make_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted_tuples(
        mix_documents(docs, classifier, DOMAIN_TARGETS)
    ) == collect_sorted_tuples(docs)
    classifier = fit_domain_classifier(
        docs, make_df(spark, LABELS_SCHEMA, [(1, "clean")])
    )
    assert collect_sorted_tuples(
        mix_documents(docs, classifier, DOMAIN_TARGETS)
    ) == collect_sorted_tuples(docs)
    assert mixing_rates(docs.limit(0), classifier, DOMAIN_TARGETS).count() == 0
