"""Stage 2: build yearly features and the three modelling tables from the silver tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tilth.features.datasets import GoldDatasets, label_features, split_datasets
from tilth.features.yearly import climate_features
from tilth.operators.packing import short_rows
from tilth.schemas import (
    GOLD_FEATURES,
    SCENARIOS,
    SILVER_CLIMATE,
    SILVER_YIELD,
    TRAINING,
    VALIDATION,
)
from tilth.settings import LAST_TRAINING_YEAR, FeatureSettings
from tilth.sources.parquet import read_tables, write_table
from tilth.threads import run_concurrently


def run_gold_stage(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    last_training_year: int = LAST_TRAINING_YEAR,
    settings: FeatureSettings = FeatureSettings(),
) -> GoldDatasets:
    """Read both silver tables and overwrite the four gold tables."""
    yields, daily_climate = read_tables(spark, silver_dir, SILVER_YIELD, SILVER_CLIMATE)
    return write_gold(
        yields, climate_features(daily_climate, settings), gold_dir, last_training_year
    )


def write_gold(
    yields: DataFrame,
    features: DataFrame,
    gold_dir: str,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> GoldDatasets:
    """Write the feature table, then derive the other three gold tables from the stored copy."""
    with short_rows(features.sparkSession):
        features = write_table(features, gold_dir, GOLD_FEATURES)
    gold = split_datasets(
        label_features(yields, features), features, last_training_year
    )
    write_tasks = [
        partial(write_table, gold.training, gold_dir, TRAINING),
        partial(write_table, gold.validation, gold_dir, VALIDATION),
        partial(write_table, gold.scenarios, gold_dir, SCENARIOS),
    ]
    return GoldDatasets(*run_concurrently(features.sparkSession, write_tasks))


def read_gold(spark: SparkSession, gold_dir: str) -> GoldDatasets:
    """Read the stored training, validation and scenario tables."""
    return GoldDatasets(*read_tables(spark, gold_dir, TRAINING, VALIDATION, SCENARIOS))
