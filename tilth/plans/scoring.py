"""Batch scoring of the climate scenarios with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.models.runs import load_run
from tilth.models.yield_model import unscored_departments
from tilth.reporting import warn_about
from tilth.schemas import SCENARIOS
from tilth.settings import SCENARIO_LABELS
from tilth.sources.csv_files import read_forecast_csv, write_forecast_csv
from tilth.sources.parquet import read_table
from tilth.sources.scratch import materialize


def score_with_stored_run(
    spark: SparkSession,
    models_dir: str,
    gold_dir: str,
    output_dir: str,
    run_name: str | None = None,
) -> DataFrame:
    """Overwrite the three forecast outputs using the named run, or the lowest-error run by default.

    No model is trained. The returned forecasts include the run name as ``candidate`` and its
    ``validation_rmse``. Departments missing from the model's encoding are listed under ``reports``.
    """
    run_record, model = load_run(spark, models_dir, run_name)
    scenarios = read_table(spark, gold_dir, SCENARIOS)
    labels = SCENARIO_LABELS.values()
    unscored = unscored_departments(scenarios, model.codes)
    warn_about("scenario departments without a code", unscored, f"{output_dir}/reports")
    write_forecast_csv(materialize(model.forecast(scenarios)), output_dir, labels)
    return read_forecast_csv(spark, output_dir, labels).withColumns(
        {
            "candidate": F.lit(run_record.run_name),
            "validation_rmse": F.lit(run_record.rmse).cast("double"),
        }
    )
