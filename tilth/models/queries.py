"""Queries that build model inputs, predictions and metrics from a directory of raw tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.cleaning.climate import historical, write_daily_climate
from tilth.cleaning.harvests import clean_yields
from tilth.features.datasets import GoldDatasets, label_features, split_datasets
from tilth.features.yearly import climate_features
from tilth.models import metrics, panel
from tilth.models.encoding import DepartmentEncoder
from tilth.models.imputation import impute_missing
from tilth.models.regressors import BoostedTrees
from tilth.models.runs import (
    CANDIDATES,
    DEFAULT_EXPERIMENT,
    Run,
    compare_regressors,
    predictions_match,
)
from tilth.models.yield_model import YieldModel
from tilth.schemas import (
    CLIMATE_FEATURES,
    CLIMATE_READINGS,
    DEPARTMENT_YEAR_KEY,
    FORECASTS,
    HARVESTS,
    MODEL_PANEL,
    PANEL_CATEGORIES,
)
from tilth.sources.parquet import read_table, read_tables
from tilth.sources.scratch import materialize, create_scratch_folder

# A shorter search for the best round; the full one allows 5000 rounds with a patience of 200.
QUICK_PANEL_TREES = replace(panel.PANEL_TREES, n_trees=120)
QUICK_EARLY_STOPPING_ROUNDS = 20


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yield model's labelled feature rows, with departments encoded as numbers."""
    labelled_df = _build_labelled_datasets(spark, data_dir).labelled()
    encoded_df = DepartmentEncoder.learn(labelled_df).encode(labelled_df)
    return encoded_df.select(
        "dataset", *DEPARTMENT_YEAR_KEY, "dep_code", "yield", *CLIMATE_FEATURES
    )


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the years up to 2011 and predict the later labelled years."""
    gold = _build_labelled_datasets(spark, data_dir)
    model = YieldModel.fit(
        gold.training, DepartmentEncoder.learn(gold.labelled()), BoostedTrees()
    )
    return model.check(gold.validation)


def model_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a trained model and its metrics, and check that predictions match after reloading."""
    gold = _build_labelled_datasets(spark, data_dir)
    run = Run(
        create_scratch_folder(spark, "models"), DEFAULT_EXPERIMENT, BoostedTrees()
    )
    trained = run.evaluate(gold, DepartmentEncoder.learn(gold.labelled()))
    reloaded = YieldModel.load(spark, run.evaluated_model_dir)
    matches = predictions_match(trained, reloaded, gold.validation)
    return run.record(spark).withColumn("reload_matches", F.lit(matches))


def experiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank three model types, each in two configurations, by validation RMSE."""
    gold = _build_labelled_datasets(spark, data_dir)
    models_dir = create_scratch_folder(spark, "models")
    return compare_regressors(gold, CANDIDATES, models_dir)


def panel_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel by year and impute missing values from the training years only."""
    df = _load_split_panel(spark, data_dir)
    return impute_missing(
        df, panel.compute_fill_values(panel.filter_splits(df, "train"))
    )


def panel_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's one-hot indices, using an encoder fitted on the training years."""
    df = _load_split_panel(spark, data_dir).select("row_no", "split", *PANEL_CATEGORIES)
    preprocessor = panel.Preprocessor.learn(panel.filter_splits(df, "train"))
    return preprocessor.indicators.with_slots(
        impute_missing(df, preprocessor.fill_values)
    ).select(
        "row_no",
        "split",
        F.col("nom_dep_slot").alias("dep_slot"),
        F.col("soil_class_slot").alias("soil_slot"),
        F.col("sowing_type_slot").alias("sowing_slot"),
        F.lit(preprocessor.indicators.count).cast("long").alias("n_indicators"),
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel model's validation RMSE after each boosting round."""
    curve = panel.validation_curve(
        _load_split_panel(spark, data_dir),
        QUICK_PANEL_TREES,
        QUICK_EARLY_STOPPING_ROUNDS,
    )
    return curve.to_table(spark)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each scenario's stored forecasts against the harvests observed later."""
    return metrics.forecast_metrics(*read_tables(spark, data_dir, FORECASTS, HARVESTS))


def _load_split_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.split_panel(read_table(spark, data_dir, MODEL_PANEL))


def _build_labelled_datasets(spark: SparkSession, data_dir: str) -> GoldDatasets:
    """Build the training and validation datasets, skipping the unneeded future readings."""
    harvests, readings = read_tables(spark, data_dir, HARVESTS, CLIMATE_READINGS)
    daily_df = write_daily_climate(
        historical(readings), create_scratch_folder(spark, "silver")
    )
    features_df = climate_features(daily_df)
    labelled_df = materialize(
        label_features(clean_yields(harvests, readings), features_df)
    )
    return split_datasets(labelled_df, features_df)
