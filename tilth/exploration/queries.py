"""Exploratory queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.cleaning.harvests import clean_yields
from tilth.exploration import relationships, summaries
from tilth.features.annual import METRIC_FEATURE_COLUMNS
from tilth.features.datasets import complete_exploration_rows, select_exploration_yields
from tilth.operators.correlation import correlation_pairs
from tilth.operators.sampling import exact_sample
from tilth.schemas import CLIMATE_READINGS, HARVESTS
from tilth.settings import SEED
from tilth.sources.parquet import (
    ROW_ADDRESS,
    SOURCE_FILE,
    read_table,
    read_tables,
    read_with_row_id,
)
from tilth.sources.scratch import materialize

PLOT_SAMPLE_ROWS = 300_000


def climate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 300,000 readings, small enough to plot."""
    readings = read_with_row_id(spark, data_dir, CLIMATE_READINGS)
    sample = exact_sample(readings, PLOT_SAMPLE_ROWS, ROW_ADDRESS, SEED, [SOURCE_FILE])
    return sample.drop(*ROW_ADDRESS, SOURCE_FILE)


def national_climate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national mean of the most frequent metric per scenario and year."""
    return summaries.national_climate_trend(
        read_table(spark, data_dir, CLIMATE_READINGS)
    )


def national_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national mean yield per year."""
    return summaries.national_yield_trend(
        select_exploration_yields(*_raw(spark, data_dir))
    )


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 departments with the highest mean reported yield."""
    return summaries.top_departments(read_table(spark, data_dir, HARVESTS))


def department_yield_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yield statistics per department, flagging small samples and high variability."""
    return summaries.department_yield_stats(
        materialize(select_exploration_yields(*_raw(spark, data_dir)))
    )


def detrended_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each cleaned yield into its department's long-term trend and a residual."""
    return relationships.detrend_yields(clean_yields(*_raw(spark, data_dir)))


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean yield and temperature for the northern and southern zones."""
    harvests, readings = _raw(spark, data_dir)
    return summaries.zone_summary(
        complete_exploration_rows(harvests, readings), readings
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of yield with year and with each yearly climate feature."""
    return relationships.target_correlations(*_raw(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of yield and the yearly metric features, to find redundancy."""
    complete_rows = complete_exploration_rows(*_raw(spark, data_dir))
    return correlation_pairs(complete_rows, ["yield", *METRIC_FEATURE_COLUMNS])


def quadratic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quadratics of yield against four climate features and evaluate each at 100 points."""
    return relationships.fit_yield_curves(
        complete_exploration_rows(*_raw(spark, data_dir))
    )


def _raw(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, HARVESTS, CLIMATE_READINGS)
