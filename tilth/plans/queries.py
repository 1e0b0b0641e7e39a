"""Run each downstream stage, with its upstream dependencies, on a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.cleaning.climate import write_daily_climate
from tilth.cleaning.harvests import clean_yields
from tilth.dashboard.history import baseline_area
from tilth.dashboard.projection import production_outlook
from tilth.features.datasets import GoldDatasets
from tilth.features.yearly import climate_features
from tilth.models.encoding import DepartmentEncoder
from tilth.models.regressors import BoostedTrees
from tilth.models.runs import CANDIDATES, compare_regressors
from tilth.models.yield_model import YieldModel
from tilth.operators.tables import slice_panel
from tilth.plans.forecast import run_forecast_stage
from tilth.plans.gold import run_gold_stage, write_gold
from tilth.plans.handover import reconcile_handover
from tilth.plans.scoring import score_with_stored_run
from tilth.schemas import CLIMATE_READINGS, FORECASTS, HARVESTS, SILVER_YIELD
from tilth.settings import SCENARIO_LABELS
from tilth.sources.parquet import read_table, read_tables, write_table
from tilth.sources.scratch import materialize, create_scratch_folder
from tilth.threads import run_concurrently


def gold_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, run the gold stage, and return its three modelling tables."""
    harvests, readings = read_tables(spark, data_dir, HARVESTS, CLIMATE_READINGS)
    silver_dir = create_scratch_folder(spark, "silver")
    run_concurrently(
        spark,
        [
            lambda: write_table(
                clean_yields(harvests, readings), silver_dir, SILVER_YIELD
            ),
            lambda: write_daily_climate(readings, silver_dir),
        ],
    )
    return run_gold_stage(
        spark, silver_dir, create_scratch_folder(spark, "gold")
    ).stacked()


def train_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold tables, run the forecast stage, and return the published forecasts."""
    gold_dir = create_scratch_folder(spark, "gold")
    _build_gold_from_raw(spark, data_dir, gold_dir)
    return run_forecast_stage(spark, gold_dir, create_scratch_folder(spark, "models"))[
        BoostedTrees.name
    ]


def forecast_production_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast production on the baseline area, using a model trained on all labelled years."""
    gold = _build_gold_from_raw(spark, data_dir, create_scratch_folder(spark, "gold"))
    model = YieldModel.fit(
        gold.labelled(), DepartmentEncoder.learn(gold.labelled()), BoostedTrees()
    )
    baseline = baseline_area(read_table(spark, data_dir, HARVESTS))
    return production_outlook(materialize(model.forecast(gold.scenarios)), baseline)


def best_run_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare and save the candidate runs, then score the scenarios with the best saved model."""
    gold_dir = create_scratch_folder(spark, "gold")
    models_dir = create_scratch_folder(spark, "models")
    compare_regressors(
        _build_gold_from_raw(spark, data_dir, gold_dir), CANDIDATES, models_dir
    )
    return score_with_stored_run(
        spark, models_dir, gold_dir, create_scratch_folder(spark, "forecasts")
    )


def _build_gold_from_raw(
    spark: SparkSession, data_dir: str, gold_dir: str
) -> GoldDatasets:
    harvests, readings = read_tables(spark, data_dir, HARVESTS, CLIMATE_READINGS)
    features = climate_features(
        write_daily_climate(readings, create_scratch_folder(spark, "silver"))
    )
    return write_gold(clean_yields(harvests, readings), features, gold_dir)
