"""Queries that read raw tables from a folder and merge late deliveries into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.schemas import CLIMATE_LATE, CLIMATE_READINGS
from tilth.sources.parquet import read_tables
from tilth.sources.scratch import create_scratch_folder
from tilth.streaming.daily_store import DailyClimateStore
from tilth.streaming.late import INITIAL, FeatureStore, merge_deliveries


def silver_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily table, merge late deliveries, and return each row with its change status."""
    readings, late_readings = read_tables(
        spark, data_dir, CLIMATE_READINGS, CLIMATE_LATE
    )
    store = DailyClimateStore(spark, create_scratch_folder(spark, "late"))
    store.add(readings, INITIAL)
    merge_deliveries(store, late_readings)
    return store.days_with_status(since=INITIAL)


def gold_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the yearly features, then refresh only those that the late readings affect."""
    readings, late_readings = read_tables(
        spark, data_dir, CLIMATE_READINGS, CLIMATE_LATE
    )
    store = FeatureStore(spark, create_scratch_folder(spark, "late"))
    store.start(readings)
    store.refresh(late_readings, "late")
    return store.features()
