"""Train on a prepared panel file and export predictions for its held-out years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.models.metrics import regression_metrics
from tilth.models.panel import (
    PANEL_TREES,
    EARLY_STOPPING_ROUNDS,
    PanelModel,
    filter_splits,
    split_panel,
)
from tilth.models.regressors import BoostedTrees
from tilth.reporting import log_summary
from tilth.schemas import DOUBLE, INT, LONG, MODEL_PANEL, TEXT, Table
from tilth.sources.csv_files import read_csv, write_csv
from tilth.sources.parquet import write_table
from tilth.sources.scratch import materialize

TEST_PREDICTIONS = Table(
    "test_predictions",
    {"row_no": LONG, "nom_dep": TEXT, "year": INT, "y_true": DOUBLE, "y_pred": DOUBLE},
)


def run_holdout_forecast(
    spark: SparkSession,
    panel_csv: str,
    output_dir: str,
    regressor: BoostedTrees = PANEL_TREES,
    early_stopping_rounds: int = EARLY_STOPPING_ROUNDS,
    layout: Table = MODEL_PANEL,
    multiline: bool = False,
) -> DataFrame:
    """Fit and save the model, write the test predictions as CSV and Parquet, and return them.

    ``layout`` declares the file's schema; its additional numeric and string columns become features.
    """
    panel = materialize(
        split_panel(read_csv(spark, panel_csv, layout, multiline=multiline))
    )
    model = PanelModel.fit(panel, regressor, early_stopping_rounds)
    model.save(f"{output_dir}/panel_model")
    predictions = model.predict(filter_splits(panel, "test")).withColumn(
        "y_true", F.col("yield")
    )
    stored_predictions = write_table(predictions, output_dir, TEST_PREDICTIONS)
    write_csv(stored_predictions, output_dir, TEST_PREDICTIONS.name)
    log_summary("test years", regression_metrics(stored_predictions))
    return stored_predictions
