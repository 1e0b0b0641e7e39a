"""Queries that build climate features and modelling tables from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.cleaning.climate import daily_climate
from tilth.cleaning.queries import silver_climate
from tilth.features import annual, datasets, yearly
from tilth.operators.profiles import missing_values
from tilth.reporting import log_summary
from tilth.schemas import (
    ANNUAL_MODEL,
    CLIMATE_READINGS,
    DEPARTMENT_YEAR_KEY,
    GOLD_FEATURES,
    HARVESTS,
)
from tilth.sources.parquet import read_table, read_tables, write_table
from tilth.sources.scratch import materialize, create_scratch_folder


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 16 yearly climate features for every scenario and department."""
    features = yearly.climate_features(silver_climate(spark, data_dir))
    return write_table(features, create_scratch_folder(spark, "gold"), GOLD_FEATURES)


def dry_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run of consecutive dry days, with its dates and length."""
    return yearly.dry_runs(_load_daily_precip(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of week-long dry spells and the longest dry run per year."""
    return yearly.dry_spells(_load_daily_precip(spark, data_dir))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days of frost, heat and heavy rain per year."""
    return yearly.extreme_days(_load_daily_climate(spark, data_dir))


def winter_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the September-to-February precipitation preceding each growing season."""
    return yearly.winter_precip(_load_daily_climate(spark, data_dir))


def seasonal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly temperature and precipitation statistics in and outside the growing season."""
    return yearly.seasonal_stats(_load_daily_climate(spark, data_dir))


def annual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven annual and growing-season features from the raw historical readings."""
    return annual.annual_features(read_table(spark, data_dir, CLIMATE_READINGS))


def growing_winter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growing-season and winter temperature and precipitation per historical year."""
    return annual.growing_winter_features(read_table(spark, data_dir, CLIMATE_READINGS))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly temperature and precipitation with lags from the previous recorded year."""
    lag_columns = ["temp_mean", "precip_total"]
    features = annual_features(spark, data_dir).select(
        *DEPARTMENT_YEAR_KEY, *lag_columns
    )
    return annual.with_lags(features, lag_columns)


def yearly_metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly mean and maximum of each historical metric in wide format."""
    return annual.yearly_metric_stats(read_table(spark, data_dir, CLIMATE_READINGS))


def yearly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and exact quantiles per scenario, department, year and metric."""
    return annual.yearly_distribution(read_table(spark, data_dir, CLIMATE_READINGS))


def annual_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reported yields joined to the seven annual features, and log the null rates."""
    model_table = datasets.annual_model_table(
        *read_tables(spark, data_dir, HARVESTS, CLIMATE_READINGS)
    )
    saved_table = write_table(
        model_table, create_scratch_folder(spark, "annual"), ANNUAL_MODEL
    )
    log_summary("nulls in the annual model table", missing_values(saved_table))
    return saved_table


def exploration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reported and recovered yields to each metric's yearly mean and maximum."""
    return datasets.exploration_table(
        *read_tables(spark, data_dir, HARVESTS, CLIMATE_READINGS)
    )


def _load_daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_climate(read_table(spark, data_dir, CLIMATE_READINGS))


def _load_daily_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily precipitation, since it is scanned for yearly group sizes, then for runs."""
    return materialize(
        _load_daily_climate(spark, data_dir).drop("temp_max", "temp_mean")
    )
