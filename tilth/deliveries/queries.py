"""Queries that validate and ingest CSV deliveries from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.deliveries.ingest import (
    check_harvest_headers,
    ingest_forecasts,
    ingest_harvests,
)
from tilth.operators.tables import union_tagged
from tilth.schemas import FORECAST_LINES, FORECASTS, HARVEST_LINES
from tilth.sources.parquet import read_table, read_tables
from tilth.sources.scratch import create_scratch_folder


def harvest_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered harvest file's normalized header and validation status."""
    return check_harvest_headers(read_table(spark, data_dir, HARVEST_LINES))


def harvest_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered harvest files into one typed table, regardless of column order."""
    result = ingest_harvests(read_table(spark, data_dir, HARVEST_LINES))
    result.warn()
    return result.rows


def forecast_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest forecast files from external model runs into one typed table, tagged by scenario."""
    result = ingest_forecasts(read_table(spark, data_dir, FORECAST_LINES))
    result.warn()
    return result.rows


def delivery_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rejected files (null ``line_no``) and lines, to report back to the sender."""
    harvest_lines, forecast_lines = read_tables(
        spark, data_dir, HARVEST_LINES, FORECAST_LINES
    )
    rejects = {
        "harvest": ingest_harvests(harvest_lines).left_out(),
        "forecast": ingest_forecasts(forecast_lines).left_out(),
    }
    return union_tagged("delivery", rejects)
