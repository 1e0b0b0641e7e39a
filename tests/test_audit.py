"""Tests for audits with no SQL equivalent, hand-computed cases, and logged audit summaries."""

import logging
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    INF,
    approx_row,
    make_df,
    collect_single_row,
    collect_sorted_tuples,
)
from tilth.audit import climate, gaps, plausibility, queries, reconciliation
from tilth.schemas import CLIMATE_READINGS, HARVESTS
from tilth.sources.parquet import read_table


def make_harvests_df(spark, rows):
    return make_df(spark, HARVESTS, [(row_no, *row) for row_no, row in enumerate(rows)])


def test_yield_outlier_bounds(spark):
    harvests = make_harvests_df(
        spark, [("Ain", 2000, y, 1, 1) for y in [1, 2, 3, 4, 100, INF, None]]
    )
    outliers = plausibility.yield_outliers(harvests)
    assert collect_sorted_tuples(
        outliers, "yield", "low_bound", "high_bound", "outlier_pct"
    ) == [(100, -1, 7, 20)]


def test_missing_percentages_round_half_to_even(spark):
    counts_by_year = {2000: (1, 16), 2001: (3, 16), 2002: (3, 2000), 2003: (1, 2000)}
    rows = [
        ("Ain", year, None if i < missing else 5, 1, 1)
        for year, (missing, total) in counts_by_year.items()
        for i in range(total)
    ]
    actual = dict(
        collect_sorted_tuples(
            gaps.missing_by_year(make_harvests_df(spark, rows)),
            "year",
            "yield_miss_pct",
        )
    )
    assert actual == {2000: 6.2, 2001: 18.8, 2002: 0.2, 2003: 0.0}


def test_ratio_summary_counts_rows_over_each_threshold(spark):
    rows = [
        ("Ain", 2000, 100, 1, production) for production in (100, 101, 103, 107, 120)
    ]
    summary = collect_single_row(
        plausibility.ratio_summary(
            plausibility.check_ratio_consistency(make_harvests_df(spark, rows))
        )
    )
    expected = {
        "n_checked": 5,
        "over_1_pct": 3,
        "over_5_pct": 2,
        "over_10_pct": 1,
        "p50": 3,
        "max_value": 20,
    }
    assert expected.items() <= summary.items()


def test_wide_missing_matrix_matches_long_format(spark, odd_dir):
    wide = queries.missing_matrix_wide(spark, odd_dir)
    unpivoted = wide.unpivot(["nom_dep", "place"], None, "year", "n_missing")
    actual = unpivoted.select(
        "nom_dep", F.col("year").cast("int"), "n_missing", "place"
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        queries.missing_matrix(spark, odd_dir)
    )


def test_exact_key_match_suppresses_fuzzy_matches(spark):
    climate_rows = [
        (name, False, True) for name in ["Loire", "Haute_Loire", "Loiret", "Ain", "_"]
    ]
    yield_rows = [
        (name, True, False) for name in ["LOIRE", "Saint-Loiret", "Aut", "Nord", "-"]
    ]
    reconciled = make_df(
        spark,
        "nom_dep string, in_yield boolean, in_climate boolean",
        climate_rows + yield_rows,
    )
    assert collect_sorted_tuples(reconciliation.fuzzy_name_match(reconciled)) == [
        ("Aut", "Haute_Loire", "similar"),
        ("LOIRE", "Loire", "match"),
        *[("Saint-Loiret", name, "similar") for name in ["Ain", "Loire", "Loiret"]],
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, folder):
    readings = read_table(spark, request.getfixturevalue(folder), CLIMATE_READINGS)
    values = defaultdict(list)
    non_null_readings = readings.select("scenario", "metric", "value").dropna()
    for scenario, metric, value in non_null_readings.collect():
        values[scenario, metric] += [value] * math.isfinite(value)
    estimated = climate.approx_value_quantiles(readings).collect()
    assert len(estimated) == sum(map(bool, values.values()))
    for row in estimated:
        sorted_values = sorted(values[row.scenario, row.metric])
        assert row.n == len(sorted_values)
        for name, q in climate.SPREAD_QUANTILES.items():
            low = math.floor((q - 0.001) * row.n)
            high = math.ceil((q + 0.001) * row.n) + 1
            assert (
                sorted_values[max(low, 1) - 1]
                <= row[name]
                <= sorted_values[min(high, row.n) - 1]
            )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, request, folder
):
    readings = read_table(spark, request.getfixturevalue(folder), CLIMATE_READINGS)
    key_cols = ["nom_dep", "time", "metric"]
    count_exprs = [
        F.count("*"),
        *[F.count_distinct(*key_cols[:size]) for size in (1, 2, 3)],
    ]
    exact = collect_sorted_tuples(
        readings.dropna(subset=["scenario", *key_cols])
        .groupBy("scenario")
        .agg(*count_exprs)
    )
    estimated = climate.approx_coverage_counts(readings)
    assert collect_sorted_tuples(estimated) == [approx_row(row, 0.05) for row in exact]
    with_duplicates = climate.approx_coverage_counts(
        readings.union(readings).repartition(3)
    )
    assert collect_sorted_tuples(
        with_duplicates.drop("n_rows")
    ) == collect_sorted_tuples(estimated.drop("n_rows"))


@pytest.mark.parametrize(
    ("query", "logged"),
    [
        (queries.table_overview, "column_name='time', data_type='timestamp_ntz'"),
        (queries.reconcile_departments, "both=88, yield_only=5, climate_only=4"),
        (
            queries.year_overlap,
            "span='overlap', first_year=2010, last_year=2014, n_years=4",
        ),
        (queries.mismatch_impact, "n_rows=1320, matched_rows="),
        (queries.day_completeness, "n_incomplete="),
        (queries.ratio_consistency, "over_10_pct="),
    ],
)
def test_summaries_are_logged(spark, odd_dir, caplog, query, logged):
    with caplog.at_level(logging.INFO, "tilth"):
        query(spark, odd_dir)
    assert logged in caplog.text
