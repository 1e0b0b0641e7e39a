"""Compute the 16 yearly (gold) features from the cleaned daily table.

Dry runs are detected within the packed daily rows of each department and year. These groups are
normally bounded by the calendar, regardless of the number of raw readings. If a feed skews a year
with many department codes or intraday timestamps, runs are computed across tasks instead. Both
paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tilth.functions.aggregates import period_total, total
from tilth.functions.calendar import harvest_year, in_months, season
from tilth.functions.numbers import holds
from tilth.operators.joins import lookup_join, require_unique
from tilth.operators.ordering import with_running_totals
from tilth.operators.packing import repartition_packed
from tilth.operators.tables import nan_to_null
from tilth.schemas import CLIMATE_FEATURES, SEASONAL_FEATURES, YEAR_KEY
from tilth.settings import FeatureSettings

# Department comes first because Spark sorts fastest when the leading column has high cardinality.
_SERIES_KEY = ["nom_dep", "year", "scenario"]
_DAY_ORDER = ["time", "code_dep"]

# Approximate number of rows that skew detection samples from a year at the size limit.
_SKEW_SAMPLE_ROWS = 1_000


def with_calendar(
    daily: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add ``month``, ``season`` and ``harvest_year`` columns for building custom features."""
    return daily.withColumns(
        {
            "month": F.month("time"),
            "season": season(settings),
            "harvest_year": harvest_year(settings),
        }
    )


def dry_runs(
    daily: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return each run of consecutive dry rows within a year, numbered chronologically.

    A missing day does not end a run, but a day with unknown precipitation does.
    """
    is_dry = _is_dry(settings)
    is_skewed = _has_oversized_year(daily, settings)
    runs = (
        _with_running_count(
            daily, "wet_so_far", ~is_dry, _DAY_ORDER, _SERIES_KEY, is_skewed
        )
        .filter(is_dry)
        .groupBy(*YEAR_KEY, "wet_so_far")
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count("*").alias("run_length"),
        )
    )
    numbered = _with_running_count(
        runs, "run_no", F.lit(True), ["wet_so_far"], _SERIES_KEY, is_skewed
    )
    return numbered.select(*YEAR_KEY, "run_no", "start_time", "end_time", "run_length")


def dry_spells(
    daily: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute the dry spell count and the longest dry run of any length per year."""
    return (
        _with_dry_streak(daily, settings)
        .groupBy(*YEAR_KEY)
        .agg(*_dry_spell_aggregates(settings))
    )


def extreme_days(
    daily: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Count the days that stay below freezing, hot days and heavy rain days per year."""
    return (
        nan_to_null(daily)
        .groupBy(*YEAR_KEY)
        .agg(*_extreme_weather_aggregates(settings))
    )


def weather_stress(
    daily: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute the ``dry_spells`` and ``extreme_days`` features in one aggregation."""
    days = _with_dry_streak(nan_to_null(daily), settings, settings.extreme_temp_column)
    return days.groupBy(*YEAR_KEY).agg(
        *_dry_spell_aggregates(settings), *_extreme_weather_aggregates(settings)
    )


def seasonal_stats(
    daily: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Aggregate daily mean temperature and rainfall by year and growing/non-growing season."""
    stats = (
        _with_month(nan_to_null(daily))
        .groupBy(*YEAR_KEY)
        .agg(*_seasonal_aggregates(settings))
    )
    return stats.select(*YEAR_KEY, *SEASONAL_FEATURES)


def winter_precip(
    daily: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Sum each winter's precipitation and assign it to the year of the next growing season."""
    return (
        nan_to_null(daily)
        .filter(in_months(settings.autumn_months + settings.winter_months))
        .groupBy("scenario", "nom_dep", harvest_year(settings).alias("year"))
        .agg(total(settings.rain_column).alias("winter_precip_total"))
    )


def climate_features(
    daily: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute all 16 features with a single shuffle and sort of the daily rows.

    Only winter precipitation spans years, so each autumn total is carried forward after the
    daily rows have been aggregated to one row per year.
    """
    rain_column = settings.rain_column
    temp_columns = settings.extreme_temp_column, settings.seasonal_temp_column
    yearly = (
        _with_dry_streak(nan_to_null(daily), settings, *temp_columns)
        .groupBy(*YEAR_KEY)
        .agg(
            *_dry_spell_aggregates(settings),
            *_extreme_weather_aggregates(settings),
            *_seasonal_aggregates(settings),
            period_total(_month_in(settings.autumn_months), rain_column).alias(
                "autumn_rain"
            ),
            period_total(_month_in(settings.winter_months), rain_column).alias(
                "new_year_rain"
            ),
        )
    )
    previous_year_window = (
        Window.partitionBy("scenario", "nom_dep")
        .orderBy(F.col("year").cast("long"))
        .rangeBetween(-1, -1)
    )
    autumn = F.col("last_autumn_rain")
    new_year = F.col("new_year_rain")
    return (
        yearly.withColumn(
            "last_autumn_rain", F.sum("autumn_rain").over(previous_year_window)
        )
        .withColumn(
            "winter_precip_total", F.coalesce(autumn + new_year, autumn, new_year)
        )
        .select(*YEAR_KEY, *CLIMATE_FEATURES)
    )


def with_extra_features(
    features: DataFrame, extra_tables: Iterable[DataFrame]
) -> DataFrame:
    """Join additional yearly tables, each unique by scenario, department and year."""
    for table in extra_tables:
        require_unique(table, YEAR_KEY, "an extra feature table")
        features = lookup_join(features, table, YEAR_KEY)
    return features


def _is_dry(settings: FeatureSettings) -> Column:
    return holds(F.col(settings.rain_column) < settings.dry_below_mm)


def _has_oversized_year(daily: DataFrame, settings: FeatureSettings) -> bool:
    """Estimate whether any year is too large for a single task.

    Days are sampled by a hash of their key. The filter is pushed down to the scan even if
    ``daily`` has a pending aggregation, so the estimate shuffles very little data.
    """
    if settings.in_task_days is None:
        return False
    fraction = min(1.0, _SKEW_SAMPLE_ROWS / settings.in_task_days)
    sample = daily.filter(F.hash(*_DAY_ORDER, "nom_dep") < (2 * fraction - 1) * 2**31)
    group_sizes = sample.groupBy(*YEAR_KEY).count()
    return not group_sizes.filter(
        F.col("count") > fraction * settings.in_task_days
    ).isEmpty()


def _cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_running_count(
    df: DataFrame,
    name: str,
    condition: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    is_skewed: bool,
) -> DataFrame:
    if is_skewed:
        return with_running_totals(
            df, {name: condition.cast("int")}, order_by, partition_by
        )
    return df.withColumn(
        name, F.count_if(condition).over(_cumulative_window(partition_by, order_by))
    )


def _with_dry_streak(
    daily: DataFrame, settings: FeatureSettings, *measures: str
) -> DataFrame:
    """Return keys, ``month``, rain, ``measures`` and ``dry_streak`` (consecutive dry rows)."""
    daily = daily.select(
        *dict.fromkeys([*_SERIES_KEY, *_DAY_ORDER, settings.rain_column, *measures])
    )
    is_dry = _is_dry(settings)
    if _has_oversized_year(daily, settings):
        runs = with_running_totals(
            daily, {"run": (~is_dry).cast("int")}, _DAY_ORDER, _SERIES_KEY
        )
        streak = {"dry_streak": is_dry.cast("int")}
        return _with_month(
            with_running_totals(runs, streak, _DAY_ORDER, [*_SERIES_KEY, "run"])
        )
    return _with_month(
        repartition_packed(daily, _SERIES_KEY, ["code_dep"], {"dry_streak": is_dry})
    )


def _with_month(daily: DataFrame) -> DataFrame:
    """Add ``month`` once to avoid recomputing it in every aggregate that uses it."""
    return daily.withColumn("month", F.month("time"))


def _month_in(months: Iterable[int]) -> Column:
    return F.col("month").isin(list(months))


def _dry_spell_aggregates(settings: FeatureSettings) -> list[Column]:
    # A qualifying run's streak equals the minimum length on exactly one day, so it counts once.
    return [
        F.count_if(F.col("dry_streak") == settings.min_spell_days).alias(
            "dry_periods_count"
        ),
        F.max("dry_streak").alias("max_dry_spell_days"),
    ]


def _extreme_weather_aggregates(settings: FeatureSettings) -> list[Column]:
    temperature = F.col(settings.extreme_temp_column)
    rain = F.col(settings.rain_column)
    return [
        F.count_if(temperature < settings.freeze_below_k).alias("freeze_days_count"),
        F.count_if(temperature > settings.heat_above_k).alias("heat_days_count"),
        F.count_if(rain > settings.heavy_rain_above_mm).alias("heavy_rain_days_count"),
    ]


def _seasonal_aggregates(settings: FeatureSettings) -> list[Column]:
    is_growing = _month_in(settings.growing_months)
    agg_funcs = {"max": F.max, "mean": F.avg, "min": F.min, "std": F.stddev_samp}
    aggregates = []
    for name, in_season in {"growing": is_growing, "non_growing": ~is_growing}.items():
        temperature = F.when(in_season, F.col(settings.seasonal_temp_column))
        aggregates += [
            func(temperature).alias(f"temp_{stat}_{name}")
            for stat, func in agg_funcs.items()
        ]
        aggregates.append(
            period_total(in_season, settings.rain_column).alias(f"total_precip_{name}")
        )
    return aggregates
