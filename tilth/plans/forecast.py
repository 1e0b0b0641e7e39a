"""Stage 3: train and evaluate yield models, refit them and forecast the climate scenarios."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tilth.features.datasets import GoldDatasets
from tilth.models.encoding import DepartmentEncoder
from tilth.models.regressors import BoostedTrees, Regressor, create_regressor
from tilth.models.runs import DEFAULT_EXPERIMENT, Run
from tilth.models.yield_model import YieldModel, unscored_departments
from tilth.plans.gold import read_gold
from tilth.reporting import log_summary, warn_about
from tilth.settings import SCENARIO_LABELS
from tilth.sources.csv_files import read_forecast_csv, write_forecast_csv
from tilth.sources.scratch import materialize
from tilth.threads import run_concurrently

DEFAULT_MODEL_TYPES = (BoostedTrees.name,)


def plan_runs(
    models_dir: str, experiment: str, model_types: Sequence[str | Regressor]
) -> list[Run]:
    """Create one run per model type, given as a name or a ``Regressor``. Raise on unknown types."""
    regressors = [
        create_regressor(spec) if isinstance(spec, str) else spec
        for spec in model_types
    ]
    if not regressors or len({regressor.name for regressor in regressors}) < len(
        regressors
    ):
        raise ValueError(
            "an experiment needs at least one model type, and each only once"
        )
    return [Run(models_dir, experiment, regressor) for regressor in regressors]


def run_forecast_stage(
    spark: SparkSession,
    gold_dir: str,
    models_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    model_types: Sequence[str | Regressor] = DEFAULT_MODEL_TYPES,
) -> dict[str, DataFrame]:
    """Save each model type's run record, both fitted models and forecasts; return the forecasts.

    The evaluation and the refit share no state, so they train concurrently.
    """
    runs = plan_runs(models_dir, experiment, model_types)
    gold = read_gold(spark, gold_dir)
    codes = DepartmentEncoder.learn(gold.labelled())
    unscored = unscored_departments(gold.scenarios, codes)
    warn_about("scenario departments without a code", unscored, f"{models_dir}/reports")
    fit_jobs = [
        partial(step, run, gold, codes)
        for run in runs
        for step in (Run.evaluate, _publish_forecasts)
    ]
    run_concurrently(spark, fit_jobs)
    for run in runs:
        log_summary("validation", run.record(spark))
    return {run.regressor.name: read_forecast_csv(spark, run.model_dir) for run in runs}


def _publish_forecasts(run: Run, gold: GoldDatasets, codes: DepartmentEncoder) -> None:
    model = YieldModel.fit(gold.labelled(), codes, run.regressor)
    model.save(run.final_model_dir)
    forecasts = materialize(model.forecast(gold.scenarios))
    write_forecast_csv(forecasts, run.model_dir, SCENARIO_LABELS.values())
