"""Yearly features computed directly from raw readings, each in one conditional aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.cleaning.climate import historical, filter_known_metrics, metric_value
from tilth.functions.aggregates import prevent_pushdown, period_total
from tilth.functions.calendar import in_months
from tilth.functions.numbers import finite_or_null, not_negative
from tilth.functions.text import strip
from tilth.operators.quantiles import describe_groups
from tilth.operators.tables import all_not_null, nan_to_null
from tilth.schemas import ANNUAL_FEATURES, DEPARTMENT_YEAR_KEY
from tilth.settings import DAILY_MEASURES, PRECIPITATION, FeatureSettings
from tilth.sources.scratch import materialize

METRIC_FEATURE_COLUMNS = [
    f"{metric}_{stat}" for metric in DAILY_MEASURES for stat in ("mean", "max")
]
SERIES_KEY = ["scenario", "code_dep", "nom_dep", "year", "metric"]

GROWING_MONTHS = FeatureSettings.growing_months
COLD_MONTHS = (1, 2, 10, 11, 12)

# Metric name substrings. "temperature" matches both daily means and daily maxima, pooling them.
TEMPERATURE_SUBSTRING = "temperature"
PRECIP_SUBSTRING = "precip"

_SEASON_FEATURE_COLUMNS = [
    "temp_growing",
    "temp_winter",
    "precip_growing",
    "precip_winter",
]


class YearlyTables(NamedTuple):
    """The results of ``annual_features``, ``growing_winter_features`` and ``metric_totals``."""

    annual: DataFrame
    seasons: DataFrame
    totals: DataFrame


def build_yearly_tables(readings: DataFrame) -> YearlyTables:
    """Build all three yearly tables with default settings in a single scan of the readings.

    ``annual`` groups by the calendar year of ``time`` and the others by the ``year`` column,
    so each reading is exploded into two rows.
    """
    by_calendar = F.col("by_calendar")
    aggregated = materialize(
        _select_historical_readings(readings)
        .withColumn("by_calendar", F.explode(F.lit([True, False])))
        .withColumn(
            "year", F.when(by_calendar, F.year("time")).otherwise(F.col("year"))
        )
        .groupBy(by_calendar, *DEPARTMENT_YEAR_KEY)
        .agg(
            *_annual_aggregates(), *_season_aggregates(), *_metric_partial_aggregates()
        )
    )
    calendar_year_rows = aggregated.filter(by_calendar)
    source_year_rows = aggregated.filter(~by_calendar)
    return YearlyTables(
        _select_annual_features(calendar_year_rows),
        _select_season_features(source_year_rows),
        _with_trimmed_department(source_year_rows),
    )


def annual_features(
    readings: DataFrame,
    growing_months: Sequence[int] = GROWING_MONTHS,
    temperature_metrics: str = TEMPERATURE_SUBSTRING,
) -> DataFrame:
    """Compute seven historical features per department and calendar year with temperature rows.

    Temperature rows are those whose metric contains ``temperature_metrics``. The year is derived
    from ``time``, and negative precipitation is not clipped.
    """
    grouped = _select_historical_readings(readings).groupBy(
        "nom_dep", F.year("time").alias("year")
    )
    return _select_annual_features(
        grouped.agg(*_annual_aggregates(growing_months, temperature_metrics))
    )


def growing_winter_features(
    readings: DataFrame,
    growing_months: Sequence[int] = GROWING_MONTHS,
    winter_months: Sequence[int] = COLD_MONTHS,
    temperature_metrics: str = TEMPERATURE_SUBSTRING,
) -> DataFrame:
    """Compute mean temperature and total precipitation for each year's growing and winter months.

    A department-year is included only if it has historical temperature and precipitation rows
    in both seasons.
    """
    agg_exprs = _season_aggregates(growing_months, winter_months, temperature_metrics)
    return _select_season_features(
        _select_historical_readings(readings)
        .groupBy(*DEPARTMENT_YEAR_KEY)
        .agg(*agg_exprs)
    )


def with_lags(yearly_features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_lag1`` from the department's previous recorded year, skipping any gaps.

    ``yearly_features`` has one row per department and year, which bounds the window partition size.
    """
    window = Window.partitionBy("nom_dep").orderBy("year")
    return yearly_features.withColumns(
        {f"{name}_lag1": F.lag(name).over(window) for name in columns}
    )


def yearly_metric_stats(readings: DataFrame) -> DataFrame:
    """Compute each known metric's historical mean and max per trimmed department name and year."""
    return compute_metric_features(metric_totals(filter_known_metrics(readings)))


def metric_totals(readings: DataFrame) -> DataFrame:
    """Compute each known metric's historical sum, count and max per raw department name and year.

    Every raw name is included, even without measurements. ``nom_dep`` is trimmed after aggregation,
    so names that differ only in surrounding whitespace produce separate rows with the same key.
    """
    return _with_trimmed_department(
        _select_historical_readings(readings)
        .groupBy(*DEPARTMENT_YEAR_KEY)
        .agg(*_metric_partial_aggregates())
    )


def compute_metric_features(totals: DataFrame) -> DataFrame:
    """Aggregate ``metric_totals`` to one row per department and year that has a measurement."""
    agg_exprs = []
    for metric, name in DAILY_MEASURES.items():
        mean = F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n"))
        agg_exprs += [
            mean.alias(f"{metric}_mean"),
            F.max(f"{name}_max").alias(f"{metric}_max"),
        ]
    has_measurements = (
        F.greatest(*[f"{name}_n" for name in DAILY_MEASURES.values()]) > 0
    )
    return (
        totals.filter(F.isnotnull("year") & has_measurements)
        .groupBy(*DEPARTMENT_YEAR_KEY)
        .agg(*agg_exprs)
    )


def series_values(readings: DataFrame) -> DataFrame:
    """Select readings with no nulls in ``SERIES_KEY``, replacing non-finite values with null."""
    valid_readings = readings.filter(all_not_null(SERIES_KEY))
    return valid_readings.select(*SERIES_KEY, finite_or_null("value").alias("value"))


def yearly_distribution(readings: DataFrame) -> DataFrame:
    """Compute moments, min, max and exact 5th, 50th and 95th percentiles per yearly series."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return describe_groups(series_values(readings), SERIES_KEY, "value", quantiles)


def _select_historical_readings(readings: DataFrame) -> DataFrame:
    return nan_to_null(historical(readings).filter(F.isnotnull("nom_dep")))


def _clipped_value() -> Column:
    """Return ``value`` with negative precipitation clipped to zero."""
    value = F.col("value")
    return F.when(F.col("metric") == PRECIPITATION, not_negative(value)).otherwise(
        value
    )


def _annual_aggregates(
    growing_months: Sequence[int] = GROWING_MONTHS,
    temperature_metrics: str = TEMPERATURE_SUBSTRING,
) -> list[Column]:
    is_temperature = F.col("metric").contains(temperature_metrics)
    is_precip = F.col("metric").contains(PRECIP_SUBSTRING)
    is_growing_season = in_months(growing_months)
    temperature = F.when(is_temperature, F.col("value"))
    growing_temperature = F.when(is_growing_season, temperature)
    return [
        F.bool_or(is_temperature).alias("has_temperature"),
        F.avg(temperature).alias("temp_mean"),
        F.stddev_samp(temperature).alias("temp_std"),
        F.max(temperature).alias("temp_max"),
        F.avg(growing_temperature).alias("temp_growing_mean"),
        F.max(growing_temperature).alias("temp_growing_max"),
        period_total(is_precip, "value").alias("precip_total"),
        period_total(is_precip & is_growing_season, "value").alias(
            "precip_growing_total"
        ),
    ]


def _select_annual_features(aggregated: DataFrame) -> DataFrame:
    valid_rows = aggregated.filter(F.col("has_temperature") & F.isnotnull("year"))
    return valid_rows.select(*DEPARTMENT_YEAR_KEY, *ANNUAL_FEATURES)


def _season_aggregates(
    growing_months: Sequence[int] = GROWING_MONTHS,
    winter_months: Sequence[int] = COLD_MONTHS,
    temperature_metrics: str = TEMPERATURE_SUBSTRING,
) -> list[Column]:
    is_temperature = F.col("metric").contains(temperature_metrics)
    is_precip = F.col("metric").contains(PRECIP_SUBSTRING)
    value = _clipped_value()
    is_growing_season = in_months(growing_months)
    is_winter = in_months(winter_months)
    has_both_seasons = F.bool_or(is_temperature & is_growing_season) & F.bool_or(
        is_temperature & is_winter
    )
    return [
        has_both_seasons.alias("has_both_seasons"),
        F.avg(F.when(is_temperature & is_growing_season, value)).alias("temp_growing"),
        F.avg(F.when(is_temperature & is_winter, value)).alias("temp_winter"),
        period_total(is_precip & is_growing_season, value).alias("precip_growing"),
        period_total(is_precip & is_winter, value).alias("precip_winter"),
    ]


def _select_season_features(aggregated: DataFrame) -> DataFrame:
    is_complete = F.col("has_both_seasons") & all_not_null(
        ["year", "precip_growing", "precip_winter"]
    )
    return aggregated.filter(is_complete).select(
        *DEPARTMENT_YEAR_KEY, *_SEASON_FEATURE_COLUMNS
    )


def _metric_partial_aggregates() -> list[Column]:
    agg_exprs = [prevent_pushdown(strip("nom_dep")).alias("trimmed")]
    for metric, name in DAILY_MEASURES.items():
        value = (
            not_negative(metric_value(metric))
            if metric == PRECIPITATION
            else metric_value(metric)
        )
        agg_funcs = {"sum": F.sum, "n": F.count, "max": F.max}
        agg_exprs += [
            agg_func(value).alias(f"{name}_{stat}")
            for stat, agg_func in agg_funcs.items()
        ]
    return agg_exprs


def _with_trimmed_department(totals: DataFrame) -> DataFrame:
    return totals.withColumn("nom_dep", F.col("trimmed")).drop("trimmed")
