"""Named queries that build the silver tables from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.cleaning.climate import (
    daily_climate,
    find_incomplete_departments,
    write_daily_climate,
)
from tilth.cleaning.harvests import clean_yields
from tilth.schemas import CLIMATE_READINGS, HARVESTS, SILVER_YIELD
from tilth.sources.parquet import read_table, read_tables, write_table
from tilth.sources.scratch import create_scratch_folder


def silver_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the harvests that have climate coverage, with missing yields imputed."""
    yields = clean_yields(*read_tables(spark, data_dir, HARVESTS, CLIMATE_READINGS))
    return write_table(yields, create_scratch_folder(spark, "silver"), SILVER_YIELD)


def silver_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned, wide-format climate row per scenario, department and day."""
    readings = read_table(spark, data_dir, CLIMATE_READINGS)
    return write_daily_climate(readings, create_scratch_folder(spark, "silver"))


def missing_metric_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments with missing daily maximum temperatures in the middle scenario."""
    return find_incomplete_departments(
        daily_climate(read_table(spark, data_dir, CLIMATE_READINGS))
    )
