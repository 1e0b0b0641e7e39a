"""Coverage and value checks for the raw climate readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.cleaning.climate import historical
from tilth.functions.aggregates import total
from tilth.functions.numbers import finite_or_null, is_finite, percent, present
from tilth.operators.tables import all_not_null, literal_table, union_all
from tilth.schemas import YEAR_KEY
from tilth.settings import HISTORICAL, HISTORICAL_YEARS, SCENARIO_LABELS

FULL_YEAR_DAYS = 365
SPREAD_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def scenario_coverage(readings: DataFrame) -> DataFrame:
    """Summarize rows, time range, departments and metrics per scenario, plus an ``All`` total."""
    series_stats = readings.groupBy("scenario", "nom_dep", "metric").agg(
        F.count("*").alias("n_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    # A rollup emits no grand total for empty input, so always include a zero-count row.
    placeholder_df = literal_table(readings.sparkSession, [{"n_rows": 0}])
    return (
        union_all([series_stats, placeholder_df])
        .rollup("scenario")
        .agg(
            (F.grouping("scenario") == 1).alias("is_total"),
            total("n_rows").alias("n_rows"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.count_distinct("nom_dep").alias("n_departments"),
            F.count_distinct("metric").alias("n_metrics"),
        )
        .filter(F.col("is_total") | F.isnotnull("scenario"))
        .fillna({"scenario": "All"})
    )


def day_completeness(readings: DataFrame) -> DataFrame:
    """Count the rows in each yearly series and flag series shorter than a full year."""
    group_keys = [*YEAR_KEY, "metric"]
    counts = (
        readings.filter(all_not_null(group_keys))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_days"))
    )
    return counts.withColumn("incomplete", F.col("n_days") < FULL_YEAR_DAYS)


def coverage_gaps(
    readings: DataFrame, year_range: tuple[int, int] = HISTORICAL_YEARS
) -> DataFrame:
    """Return the expected years with no readings for each department in the historical data."""
    expected_years = F.sequence(F.lit(year_range[0]), F.lit(year_range[1]), F.lit(1))
    department_years = (
        historical(readings)
        .filter(F.isnotnull("nom_dep"))
        .groupBy("nom_dep", "year")
        .agg(
            F.max(F.when(F.col("year").between(*year_range), F.col("year"))).alias(
                "expected_year"
            )
        )
    )
    # Only expected years are collected, so each set is bounded by the length of the range.
    gaps = department_years.groupBy("nom_dep").agg(
        F.array_except(expected_years, F.collect_set("expected_year")).alias("years")
    )
    return gaps.select(
        "nom_dep",
        F.explode("years").alias("year"),
        F.size("years").cast("long").alias("n_missing_years"),
    )


def scenario_department_diff(
    readings: DataFrame, scenarios: Sequence[str] = tuple(SCENARIO_LABELS)
) -> DataFrame:
    """List each future scenario's ``missing`` and ``extra`` departments versus historical data."""
    all_scenarios = [HISTORICAL, *scenarios]
    filtered_df = readings.filter(
        F.col("scenario").isin(all_scenarios) & F.isnotnull("nom_dep")
    )
    presence_flags = [F.bool_or(F.col("scenario") == name) for name in all_scenarios]
    presence_df = filtered_df.groupBy("nom_dep").agg(
        presence_flags[0].alias("in_past"),
        F.map_from_arrays(F.lit(list(scenarios)), F.array(*presence_flags[1:])).alias(
            "futures"
        ),
    )
    diff_type = F.when(F.col("in_past"), "missing").otherwise("extra")
    return (
        presence_df.select(
            "nom_dep", "in_past", F.explode("futures").alias("scenario", "in_future")
        )
        .filter(F.col("in_past") != F.col("in_future"))
        .select("scenario", "nom_dep", diff_type.alias("side"))
    )


def value_quality_counts() -> list[Column]:
    """Return aggregate expressions counting rows and missing, infinite and negative values."""
    value = present("value")
    return [
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_missing"),
        F.count_if(~is_finite(value)).alias("n_infinite"),
        F.count_if(value < 0).alias("n_negative"),
    ]


def value_quality(readings: DataFrame) -> DataFrame:
    """Count invalid values and summarize finite values for each historical metric."""
    value = finite_or_null("value")
    negative_value = F.when(value < 0, value)
    return (
        historical(readings)
        .filter(F.isnotnull("metric"))
        .groupBy("metric")
        .agg(
            *value_quality_counts(),
            percent(F.count_if(F.col("value") < 0), F.count("*")).alias("pct_negative"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
            F.min(negative_value).alias("min_negative"),
            F.max(negative_value).alias("max_negative"),
        )
    )


def approx_value_quantiles(
    readings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles per scenario and metric in a single pass using mergeable sketches."""
    estimates = F.percentile_approx(
        "value", list(SPREAD_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        readings.filter(all_not_null(["scenario", "metric"]) & is_finite("value"))
        .groupBy("scenario", "metric")
        .agg(
            F.count("*").alias("n"),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(SPREAD_QUANTILES)
            ],
        )
    )


def approx_coverage_counts(readings: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate distinct departments, department-days and readings per scenario in one pass.

    Theta sketches with ``2 ** 14`` entries have a standard error below 1 percent. They retain the
    smallest hashes, so estimates are unaffected by duplicates or row order.
    """

    def estimate_distinct(*columns: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*columns), lg_nom_entries)
        )

    return (
        readings.filter(all_not_null(["scenario", "nom_dep", "time", "metric"]))
        .groupBy("scenario")
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct("nom_dep").alias("n_departments"),
            estimate_distinct("nom_dep", "time").alias("n_department_days"),
            estimate_distinct("nom_dep", "time", "metric").alias("n_readings"),
        )
    )
