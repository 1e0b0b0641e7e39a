"""Tests for the block matrix nearest-neighbour join, checked against brute-force inner products."""

import numpy as np
import pytest

from tests.builders import INF, NAN, make_df, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns
from tilth.llm.neighbours import nearest_neighbours, inner_product_bounds, quantise

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("width", [1, 64, 2000])
def test_bounds_contain_exact_inner_products(width):
    rng = np.random.default_rng(11)
    left, right = rng.normal(size=(2, 50, width)) * 10.0 ** rng.integers(
        -20, 20, (2, 50, 1)
    )
    ((lower, upper),) = inner_product_bounds(quantise(left), quantise(right))
    products = left @ right.T / quantise(left).scales[:, None]
    assert (lower <= products).all() and (products <= upper).all()


@pytest.mark.parametrize("block_values", [1 << 20, 200])
def test_neighbours_match_brute_force_search(spark, block_values):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(300, 8)) * rng.uniform(0.1, 3, (300, 1))
    vectors[100:200] = vectors[0]
    vectors[200:240] = vectors[10] + rng.normal(size=(40, 8)) * 1e-7
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, enumerate(vectors.tolist())
    ).repartition(3)
    expected = []
    for query_id in range(0, 300, 10):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = sorted(set(range(300)) - {query_id}, key=lambda n: (-scores[n], n))[:7]
        expected += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert (
        collect_sorted_tuples(
            nearest_neighbours(queries_df, vectors_df, 7, block_values)
        )
        == expected
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [1.0, -INF]]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [1.0]),
        (None, [5.0, 5.0]),
    ]
    rows = make_df(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    rows = with_conflicting_columns(rows, "score", "width", "vector")
    expected = [(1, 1, 2, -2.0), (1, 2, 2, -2.0), (2, 1, 1, -2.0)]
    assert collect_sorted_tuples(nearest_neighbours(rows, rows)) == expected
    assert nearest_neighbours(rows, rows.limit(0)).count() == 0
    assert nearest_neighbours(rows.limit(0), rows).count() == 0
