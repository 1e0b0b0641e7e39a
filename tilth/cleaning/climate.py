"""Pivot long-format climate readings into one wide row per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.numbers import not_negative
from tilth.operators.packing import short_rows, sums_and_counts
from tilth.operators.tables import all_not_null
from tilth.schemas import DAY_KEY, DEPARTMENT_YEAR_KEY, SERIES_KEY, SILVER_CLIMATE
from tilth.settings import DAILY_MEASURES, HISTORICAL, MIDDLE_SCENARIO
from tilth.sources.parquet import write_table
from tilth.sources.scratch import materialize


def historical(df: DataFrame) -> DataFrame:
    """Filter to the historical scenario."""
    return df.filter(F.col("scenario") == HISTORICAL)


def historical_coverage(readings: DataFrame) -> DataFrame:
    """Materialize the distinct department-year keys of historical readings in a single scan."""
    return materialize(historical(readings).select(*DEPARTMENT_YEAR_KEY).distinct())


def filter_known_metrics(readings: DataFrame) -> DataFrame:
    """Filter readings to the three metrics used to build features."""
    return readings.filter(F.col("metric").isin(list(DAILY_MEASURES)))


def metric_value(metric: str) -> Column:
    """Return ``value`` for readings of the given metric, otherwise null."""
    return F.when(F.col("metric") == metric, F.col("value"))


def select_valid_readings(readings: DataFrame) -> DataFrame:
    """Select readings with a complete day key, a known metric and a non-null, non-NaN value.

    Each value is placed in the column for its measure.
    """
    valid = filter_known_metrics(readings).filter(
        all_not_null([*DAY_KEY, "value"]) & ~F.isnan("value")
    )
    measures = [
        metric_value(metric).alias(name) for metric, name in DAILY_MEASURES.items()
    ]
    return valid.select(*DAY_KEY, *measures)


def daily_climate(
    readings: DataFrame, precip_scale: float = 1.0, packed: bool = False
) -> DataFrame:
    """Average each measure per scenario, department, code and day.

    Readings are aggregated map-side, so a department delivered per grid cell shuffles no more
    data than any other. ``precip_scale`` converts precipitation to millimetres. ``packed`` gives
    the same rows with a much smaller shuffle, but blocks predicate pushdown and column pruning.
    """
    valid = select_valid_readings(readings)
    measures = DAILY_MEASURES.values()
    if packed:
        means = {name: F.try_divide(f"{name}_sum", f"{name}_n") for name in measures}
        daily = sums_and_counts(valid, DAY_KEY, SERIES_KEY).withColumns(means)
    else:
        daily = valid.groupBy(*DAY_KEY).agg(
            *[F.avg(name).alias(name) for name in measures]
        )
    return clip_negative_precip(daily, precip_scale).select(*SILVER_CLIMATE.columns)


def write_daily_climate(
    readings: DataFrame, folder: str, precip_scale: float = 1.0
) -> DataFrame:
    """Overwrite the silver climate table with ``daily_climate`` and return a scan of it."""
    daily = daily_climate(readings, precip_scale, packed=True)
    with short_rows(readings.sparkSession):
        return write_table(daily, folder, SILVER_CLIMATE)


def clip_negative_precip(daily: DataFrame, precip_scale: float = 1.0) -> DataFrame:
    """Scale daily precipitation and clip negative values to zero.

    Negative values are an artefact of climate models. Apply this after averaging.
    """
    return daily.withColumn("precip", not_negative(F.col("precip") * precip_scale))


def find_incomplete_departments(
    daily: DataFrame, scenario: str = MIDDLE_SCENARIO
) -> DataFrame:
    """Return departments with a null ``temp_max`` on any day of the given scenario.

    A missing measure counts as neither hot nor dry, so their features understate weather stress.
    """
    return (
        daily.filter(F.col("scenario") == scenario)
        .groupBy("nom_dep")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(F.isnull("temp_max")).alias("n_without_temp_max"),
            F.count_if(F.isnull("precip")).alias("n_without_precip"),
        )
        .filter(F.col("n_without_temp_max") > 0)
    )
