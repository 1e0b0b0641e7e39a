"""Tests for DartMinHash signatures, connected components and near-duplicate clustering.

Clusters are checked against a brute-force comparison of all pairs.
"""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tilth.llm.arrays import mix64
from tilth.llm.components import EDGES_SCHEMA, connected_components
from tilth.llm.darts import dart_signatures
from tilth.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)


@pytest.mark.parametrize(
    "size, scale", [(2, 1), (50, 0.001), (50, 1), (50, 1000), (40_000, 2)]
)
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    weights = np.random.default_rng(6).uniform(0.1, 3, (2, size)) * [
        [scale],
        [1.5 * scale],
    ]
    elements = np.tile(mix64(np.arange(size, dtype=np.uint64)), 2)
    left, right = dart_signatures(
        elements, weights.ravel(), np.array([0, size, 2 * size]), 2000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(similarity, abs=0.04)


def test_finds_connected_components_across_blocks(spark):
    path = random.Random(7).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(100 + n, 100) for n in range(30)],
        (201, 200),
        (200, 201),
    ]
    expected = [(n, n // 100 * 100) for n in [*range(1, 40), *range(101, 130), 201]]
    assert (
        collect_sorted_tuples(
            connected_components(make_df(spark, EDGES_SCHEMA, edges), links_per_task=30)
        )
        == expected
    )


def reference_clusters(texts):
    def count_shingles(words):
        return Counter(
            tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
        )

    shingles, cluster_ids = [
        count_shingles(text.lower().split()) for text in texts
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (shingles[a] & shingles[b]).total() / (
            shingles[a] | shingles[b]
        ).total() >= 0.8:
            merged_ids = cluster_ids[a], cluster_ids[b]
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (n, cluster_id, cluster_ids.count(cluster_id), n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        NearDuplicateSettings(),
        NearDuplicateSettings(n_bands=8, band_size=1, tile_bytes=60_000),
    ],
)
def test_clusters_match_all_pairs_comparison(spark, settings):
    rng = random.Random(8)
    base_words = generate_text(rng, 150).split()
    passage = generate_text(rng, 60)
    chain_words = generate_text(rng, 200).split()

    def make_variant(n_edits):
        edit_positions = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            "new" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )

    texts = [make_variant(rng.choice([0, 1, 3, 3, 4, 5])) for _ in range(50)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 25))}" for _ in range(40)]
    texts += [f"{text} more" for text in texts[50:70]]
    texts += [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 100, 8)]
    texts += [
        "a b",
        "A B",
        "a b c",
        "la " * 20,
        "la " * 23,
        "la " * 60,
        generate_text(rng, 40_000),
    ]
    texts.append(texts[-1] + " end")
    rng.shuffle(texts)
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)), settings)
    assert collect_sorted_tuples(clusters_df) == reference_clusters(texts)


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (1, "one two"),
        (1, "one two"),
        (1, "other"),
        (2, "One, two!"),
        (None, "one two"),
    ]
    rows += [(None, "alone"), (3, None), (4, ""), (5, "?!"), (6, "?!"), (7, "--")]
    docs = with_conflicting_columns(
        documents(spark, rows), "keep", "text_key", "row", "_key_doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[n] for n in (5, 0, 2, 6, 8, 10)
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
