"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import daily, make_df
from tilth.catalog import named_queries
from tilth.features.yearly import climate_features
from tilth.operators.joins import split_by_bloom_filter
from tilth.operators.ordering import top_k_per_group
from tilth.schemas import CLIMATE_READINGS, SILVER_CLIMATE, conform
from tilth.sources import parquet

QUERIES = named_queries()


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_readings_are_partially_aggregated_before_first_shuffle(
    spark, small_dir, plan_of
):
    first_stage = plan_of(QUERIES["extreme_days"](spark, small_dir)).rsplit(
        "Exchange", 1
    )[1]
    assert "partial_avg" in first_stage


def test_top_k_limits_each_partition_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(QUERIES["land_use"](spark, small_dir))
    )
    assert "TakeOrderedAndProject" in plan_of(
        top_k_per_group(spark.range(99), 20, [F.desc("id")])
    )


def test_bloom_filter_split_has_no_false_negatives_and_does_not_shuffle_input(
    spark, plan_of, cluster_like
):
    df = spark.range(100_000)
    changed_df = spark.range(0, 100_000, 50)
    candidates_df, unchanged_df = split_by_bloom_filter(
        df, changed_df, ["id"], n_words=1000
    )
    assert re.search(
        r"BroadcastHashJoin.*LeftAnti.*\n\W+Range.*step=1,", plan_of(unchanged_df)
    )
    candidate_ids, unchanged_ids = (
        {row.id for row in split_df.collect()}
        for split_df in (candidates_df, unchanged_df)
    )
    assert candidate_ids ^ unchanged_ids == set(range(100_000))
    assert (
        set(range(0, 100_000, 50)) <= candidate_ids
        and len(candidate_ids) < 2000 + 98_000 / 300
    )


@pytest.mark.parametrize(
    "name",
    [
        "dry_runs",
        "dry_spells",
        "gold_features",
        "yearly_distribution",
        "target_correlations",
    ],
)
def test_readings_are_scanned_once_across_all_jobs(spark, odd_dir, monkeypatch, name):
    n_readings = parquet.read_table(spark, odd_dir, CLIMATE_READINGS).count()
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def conform_and_count(df, table):
        df = conform(df, table)
        return df.mapInArrow(count_rows, df.schema) if table is CLIMATE_READINGS else df

    monkeypatch.setattr(parquet, "conform", conform_and_count)
    QUERIES[name](spark, odd_dir).collect()
    assert rows_scanned.value == n_readings


def test_climate_features_scan_and_shuffle_daily_rows_once(spark, small_dir, plan_of):
    plan = plan_of(climate_features(QUERIES["silver_climate"](spark, small_dir)))
    daily_subplan = plan.rsplit("HashAggregate", 1)[1]
    assert [
        daily_subplan.count(node) for node in ("Exchange", "Sort [", "FileScan")
    ] == [1, 1, 1]
    assert "Join" not in plan


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("coverage_gaps", "EqualTo(scenario,historical)", "scenario nom_dep year"),
        ("value_quality", "EqualTo(scenario,historical)", "scenario metric value"),
        ("yearly_metric_stats", "In(metric", "scenario nom_dep year metric value"),
        ("baseline_area", "EqualTo(year,2014)", "row_no department year area"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of, name, pushed, columns
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    filters, schema = re.search(r"PushedFilters: (.*), ReadSchema: (.*)", plan).groups()
    assert pushed in filters
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize(
    "name",
    [
        "canonical_names",
        "coverage_gaps",
        "forecast_metrics",
        "fuzzy_name_match",
        "missing_matrix",
        "scenario_department_diff",
        "scenario_growth_totals",
        "yield_outliers",
    ],
)
def test_queries_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_dry_streaks_avoid_window_over_daily_rows(spark, plan_of):
    daily_df = make_df(spark, SILVER_CLIMATE, [daily("2000-01-01", 0.0)])
    assert (
        "Window"
        not in plan_of(climate_features(daily_df)).rsplit("HashAggregate", 1)[1]
    )
