"""Tests for the distributed operators against brute-force results on skewed and edge-case data."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN, make_df, collect_single_row, collect_sorted_tuples
from tilth.operators import joins, ordering, profiles, quantiles
from tilth.operators.containment import find_substring_pairs
from tilth.operators.correlation import (
    correlations_with,
    fit_quadratics,
    evaluate_quadratics,
)
from tilth.operators.sampling import exact_sample

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def skewed():
    """Return (group, id, value) rows with nulls and duplicate values, about half in one group."""
    rng = Random(3)
    groups = ["hot"] * 10 + [None, "", *"abcdefgh"]
    values = [None, 0.0, *(rng.gauss(0, 50) for _ in range(400))]
    rows = [(rng.choice(groups), row_id, rng.choice(values)) for row_id in range(1500)]
    return rows + [("single", 1500, 2.5), ("no values", 1501, None)]


def group_rows(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def make_skewed_df(spark, rows):
    return make_df(spark, "group string, id int, value double", rows)


def test_running_totals_continue_across_range_partitions(spark, skewed):
    total_exprs = {"number": F.lit(1), "sum": F.col("value")}
    result_df = ordering.with_running_totals(
        make_skewed_df(spark, skewed), total_exprs, [F.desc("id")], ["group"]
    )
    expected = {
        row[1]: (row_number, pytest.approx(total, abs=1e-7))
        for rows in group_rows(reversed(skewed)).values()
        for row_number, (row, total) in enumerate(
            zip(rows, accumulate(r[2] or 0 for r in rows)), 1
        )
    }
    assert result_df.columns == ["group", "id", "value", "number", "sum"]
    assert {row.id: (row.number, row.sum) for row in result_df.collect()} == expected


def test_global_row_numbers_are_consecutive(spark, skewed):
    numbered_df = ordering.with_row_numbers(
        make_skewed_df(spark, skewed), "number", ["id"]
    )
    assert collect_sorted_tuples(numbered_df, "id", "number") == [
        (row[1], row[1] + 1) for row in skewed
    ]


def test_lag_crosses_range_partitions_but_not_groups(spark, skewed):
    result_df = ordering.with_lag(
        make_skewed_df(spark, skewed), "before", "id", ["id"], ["group"]
    )
    ids_per_group = [[row[1] for row in rows] for rows in group_rows(skewed).values()]
    assert collect_sorted_tuples(result_df, "id", "before") == sorted(
        p for ids in ids_per_group for p in zip(ids, [None, *ids])
    )


@pytest.mark.parametrize("k", [0, 3, 1200])
def test_top_k_per_group(spark, skewed, k):
    result_df = ordering.top_k_per_group(
        make_skewed_df(spark, skewed), k, ["id"], ["group"]
    )
    ranked_groups = [enumerate(rows[:k], 1) for rows in group_rows(skewed).values()]
    assert collect_sorted_tuples(result_df, "id", "place") == sorted(
        (r[1], rank) for top_rows in ranked_groups for rank, r in top_rows
    )


@pytest.mark.parametrize("in_task_rows", [0, 200, 10_000])
def test_quantiles_are_exact_on_single_task_and_distributed_paths(
    spark, skewed, in_task_rows
):
    probabilities = {"low": 0.0, "p05": 0.05, "p50": 0.5, "p95": 0.95, "high": 1.0}
    df = make_skewed_df(spark, skewed)
    stats_df = quantiles.describe_groups(
        df, ["group"], "value", probabilities, in_task_rows
    )
    actual = {row[0]: row[1:] for row in stats_df.collect()}
    assert actual.pop("no values") == (0, *[None] * 9)
    assert actual.pop("single") == (1, 2.5, None, *[2.5] * 7)
    assert len(actual) == 11
    for group, stats in actual.items():
        x = np.array(
            [row[2] for row in group_rows(skewed)[group] if row[2] is not None]
        )
        expected_quantiles = np.quantile(x, list(probabilities.values()))
        assert stats == pytest.approx(
            (len(x), x.mean(), x.std(ddof=1), x.min(), *expected_quantiles, x.max())
        )


def test_quantiles_are_exact_when_nearly_all_values_share_one_bin(spark):
    clustered_df = spark.range(300_000).select((280 + F.rand(1) / 1e6).alias("x"))
    df = clustered_df.union(
        make_df(spark, "x double", zip([-1e150, -0.0, 0.0, 1e-300, 1e150, None]))
    )
    actual = collect_single_row(quantiles.describe_column(df, "x", quantiles.QUARTILES))
    expected = np.quantile(df.dropna().toPandas().x, [0.25, 0.5, 0.75])
    np.testing.assert_allclose(
        [actual[name] for name in quantiles.QUARTILES], expected, 1e-15
    )


def test_hash_collisions_do_not_merge_groups(spark):
    rows = [("a", None, 1.0), ("a", None, 3.0), (None, "a", 10.0), ("b", "b", 5.0)]
    df = make_df(spark, "first string, second string, x double", rows)
    assert df.select(F.xxhash64("first", "second")).distinct().count() == 2
    stats_df = quantiles.describe_groups(df, ["first", "second"], "x", quantiles.MEDIAN)
    assert collect_sorted_tuples(stats_df, "first", "median") == [
        (None, 10),
        ("a", 2),
        ("b", 5),
    ]


def test_binned_quantiles_are_exact_over_full_double_range(spark):
    rng = Random(2)
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-323, 308) for _ in range(1023)]
    df = make_df(spark, "group int, x double", [(0, x) for x in [*values, INF, -INF]])
    probabilities = {f"q{step}": step / 16 for step in range(17)} | {
        "near_top": 1020 / 1024
    }
    actual = collect_single_row(
        quantiles.describe_groups(df, ["group"], "x", probabilities, in_task_rows=0)
    )
    sorted_values = [-INF, *sorted(values), INF]
    assert [actual[name] for name in probabilities] == [
        sorted_values[int(q * 1024)] for q in probabilities.values()
    ]


def test_isin_membership_falls_back_to_join(spark):
    df = spark.range(3000)
    for n_keys in (10, joins.MAX_ISIN_VALUES + 500):
        flagged_df = joins.with_isin_membership(df, "known", spark.range(n_keys), "id")
        assert collect_sorted_tuples(flagged_df.where("known"), "id") == list(
            zip(range(n_keys))
        )


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "key string", [("a",), (None,), ("",)])
    lookup_df = make_df(spark, "key string, found int", [("a", 1), (None, 2)])
    assert collect_sorted_tuples(joins.lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        ("", None),
        ("a", 1),
    ]
    assert collect_sorted_tuples(
        joins.lookup_join(df, lookup_df, ["key"], match_nulls=True)
    )[0] == (None, 2)
    assert collect_sorted_tuples(joins.semi_join(df, lookup_df, ["key"])) == [("a",)]
    assert collect_sorted_tuples(joins.anti_join(df, lookup_df, ["key"])) == [
        (None,),
        ("",),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_aqe_skew_join_applies_with_aggregated_lookup_table(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 1000).cast("string")
    )
    df = spark.range(60_000, numPartitions=8).select(
        join_key.alias("key"), F.rand(1).alias("load")
    )
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"], how)
    assert joined_df.toArrow().num_rows == (0 if how == "left_anti" else 60_000)
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_substring_pairs_match_brute_force(spark):
    rng = Random(5)

    def make_random_strings(count, max_length):
        return [
            "".join(rng.choices("ab 🌾", [5, 5, 1, 1], k=rng.randint(0, max_length)))
            for _ in range(count)
        ]

    substrings = make_random_strings(150, 9) + ["%", ".*"]
    strings = make_random_strings(80, 14) + ["ab" * 400 + "%"]
    result_df = find_substring_pairs(
        make_df(spark, "part string", zip([*substrings, None])),
        make_df(spark, "whole string", zip([*strings, None])),
    )
    assert collect_sorted_tuples(result_df) == sorted(
        {(sub, s) for sub in substrings for s in strings if sub and sub in s}
    )


def test_sample_has_exact_size_regardless_of_partitioning(spark):
    df = spark.range(30_000).withColumn("kind", F.col("id") % 3 == 0)
    sampled_rows = collect_sorted_tuples(exact_sample(df, 6000, ["id"], seed=42))
    assert len(set(sampled_rows)) == len(sampled_rows) == 6000
    assert Counter(kind for _, kind in sampled_rows)[True] == pytest.approx(
        2000, abs=120
    )
    assert (
        collect_sorted_tuples(exact_sample(df.repartition(7), 6000, ["id"], seed=42))
        == sampled_rows
    )
    assert (
        collect_sorted_tuples(exact_sample(df, 6000, ["id"], seed=43)) != sampled_rows
    )


@pytest.mark.parametrize(("size", "expected"), [(1, 1), (9, 9), (10, 10), (11, 10)])
def test_sample_size_is_capped_at_row_count(spark, size, expected):
    assert exact_sample(spark.range(10), size, ["id"], seed=1).count() == expected


def test_correlations_use_complete_pairs_and_are_null_for_constant_columns(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, 4.0, 0.1),
        (3.0, 6.0, 0.1),
        (NAN, 0.0, 9.0),
        (9.0, None, 0.1),
    ]
    df = make_df(spark, "x double, y double, flat double", rows * 7).repartition(5)
    actual = collect_sorted_tuples(correlations_with(df, "x", ["y", "flat"]))
    assert actual == [("flat", 28, None), ("y", 21, pytest.approx(1))]


def test_quadratic_fits_match_least_squares_and_require_enough_points(spark):
    rng = Random(9)
    large_x_points = [
        (x, rng.gauss(5, 1)) for x in (1e4 + rng.random() for _ in range(200))
    ]
    groups = {
        "exact": [(0, 1), (1, 6), (2, 17), (3, 34), (None, 1), (4, NAN)],
        "far from zero": large_x_points,
        "three points": [(0, 1), (1, 2), (2, 5)],
        "two distinct x": [(0, 1), (0, 2), (1, 3), (1, 4)],
        "one distinct x": [(1, 1)] * 5,
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    fits_df = fit_quadratics(
        make_df(spark, "name string, x double, y double", rows), "name"
    )
    actual = {
        name: coefficients
        for name, *coefficients in collect_sorted_tuples(fits_df.drop("x_min", "x_max"))
    }
    expected = (
        np.polynomial.Polynomial.fit(*zip(*large_x_points), 2).convert().coef[::-1]
    )
    assert actual == {
        "exact": pytest.approx([3, 2, 1]),
        "far from zero": pytest.approx(expected),
    }
    curve_df = evaluate_quadratics(fits_df.where("name = 'exact'"), 4)
    np.testing.assert_allclose(
        collect_sorted_tuples(curve_df, "x", "fitted"), groups["exact"][:4]
    )


def test_histogram_includes_empty_bins_and_last_bin_is_right_inclusive(spark):
    df = make_df(spark, "x double", zip([0.0, 1.0, 4.0, 4.0, NAN, INF, None]))
    actual = collect_sorted_tuples(
        profiles.histogram(df, "x", 4), "bin_low", "bin_high", "n"
    )
    assert actual == [(0, 1, 1), (1, 2, 1), (2, 3, 0), (3, 4, 2)]


def test_histogram_of_constant_column_spans_unit_range(spark):
    result_df = profiles.histogram(make_df(spark, "x double", [(3.0,)] * 2), "x", 2)
    assert collect_sorted_tuples(result_df, "bin_low", "bin_high", "n") == [
        (2.5, 3, 0),
        (3, 3.5, 2),
    ]


def test_duplicate_detection_treats_nan_as_null(spark):
    df = make_df(
        spark,
        "name string, x double",
        [("a", NAN), ("a", None), ("A", 1.0), (None, 1.0)],
    )
    assert list(collect_single_row(profiles.profile_table(df, ["x"])).values()) == [
        4,
        2,
        1,
        3,
        2,
    ]
