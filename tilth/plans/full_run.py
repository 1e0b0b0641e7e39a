"""Restartable pipeline that runs all three stages in order, skipping those that are up to date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.models.regressors import Regressor
from tilth.models.runs import DEFAULT_EXPERIMENT
from tilth.operators.tables import explode_records, union_all
from tilth.plans.forecast import DEFAULT_MODEL_TYPES, plan_runs, run_forecast_stage
from tilth.plans.gold import run_gold_stage
from tilth.plans.silver import Bronze, run_silver_stage
from tilth.reporting import log
from tilth.schemas import (
    GOLD_FEATURES,
    SCENARIOS,
    SILVER_CLIMATE,
    SILVER_YIELD,
    TRAINING,
    VALIDATION,
)
from tilth.settings import LAST_TRAINING_YEAR, SCENARIO_LABELS, FeatureSettings
from tilth.sources.csv_files import read_forecast_csv
from tilth.sources.files import compute_fingerprint, read_json, write_json
from tilth.sources.parquet import read_table

_SILVER_TABLES = (SILVER_YIELD, SILVER_CLIMATE)
_GOLD_TABLES = (GOLD_FEATURES, TRAINING, VALIDATION, SCENARIOS)


@dataclass(frozen=True)
class FullRun:
    """End-to-end pipeline that writes ``silver``, ``gold`` and ``models`` under ``output_dir``.

    Each stage writes a manifest to ``receipts`` with its arguments and its input and output file
    fingerprints, and is skipped only if all three still match. Changed input, changed settings or
    partial output therefore trigger a rerun, whose new files in turn invalidate downstream stages.
    """

    bronze: Bronze | str
    output_dir: str
    experiment: str = DEFAULT_EXPERIMENT
    model_types: Sequence[str | Regressor] = DEFAULT_MODEL_TYPES
    last_training_year: int = LAST_TRAINING_YEAR
    settings: FeatureSettings = FeatureSettings()

    def run(self, spark: SparkSession, last_stage: int = 3) -> list[int]:
        """Run any stale stages up to and including ``last_stage``, and return their numbers."""
        bronze = Bronze.of(self.bronze)
        silver_dir, gold_dir, models_dir = self._folders()
        runs = plan_runs(models_dir, self.experiment, self.model_types)
        layer_paths = [
            bronze.paths,
            [table.path(silver_dir) for table in _SILVER_TABLES],
            [table.path(gold_dir) for table in _GOLD_TABLES],
            [path for run in runs for path in (run.run_dir, run.model_dir)],
        ]
        stages = {
            1: (run_silver_stage, (bronze, silver_dir)),
            2: (
                run_gold_stage,
                (silver_dir, gold_dir, self.last_training_year, self.settings),
            ),
            3: (
                run_forecast_stage,
                (gold_dir, models_dir, self.experiment, [r.regressor for r in runs]),
            ),
        }
        return [
            stage_num
            for stage_num, (stage_fn, args) in stages.items()
            if stage_num <= last_stage
            and self._run_if_stale(
                spark,
                stage_fn,
                args,
                layer_paths[stage_num - 1],
                layer_paths[stage_num],
            )
        ]

    def stored_tables(self, spark: SparkSession) -> DataFrame:
        """Return ``table_name``, ``stage`` and ``n_rows`` for each table and the first model's forecasts."""
        silver_dir, gold_dir, models_dir = self._folders()
        table_counts = [
            read_table(spark, layer_dir, table).select(
                explode_records(
                    [
                        {
                            "table_name": table.name,
                            "stage": stage_num,
                            "n_rows": F.count("*"),
                        }
                    ]
                )
            )
            for stage_num, layer_dir, tables in [
                (1, silver_dir, _SILVER_TABLES),
                (2, gold_dir, _GOLD_TABLES),
            ]
            for table in tables
        ]
        first_run = plan_runs(models_dir, self.experiment, self.model_types)[0]
        scenario_counts = explode_records(
            {
                "table_name": label,
                "stage": 3,
                "n_rows": F.count_if(F.col("scenario") == label),
            }
            for label in SCENARIO_LABELS.values()
        )
        forecasts = read_forecast_csv(spark, first_run.model_dir)
        return union_all([*table_counts, forecasts.select(scenario_counts)])

    def _folders(self) -> list[str]:
        return [f"{self.output_dir}/{layer}" for layer in ("silver", "gold", "models")]

    def _run_if_stale(
        self,
        spark: SparkSession,
        stage_fn: Callable[..., object],
        args: tuple,
        input_paths: list[str],
        output_paths: list[str],
    ) -> bool:
        path = f"{self.output_dir}/receipts/{stage_fn.__name__}.json"
        manifest = {
            "arguments": repr(args),
            "inputs": compute_fingerprint(spark, input_paths),
        }
        if read_json(spark, path) == {
            **manifest,
            "outputs": compute_fingerprint(spark, output_paths),
        }:
            log.info("%s is up to date", stage_fn.__name__)
            return False
        stage_fn(spark, *args)
        write_json(
            spark,
            path,
            {**manifest, "outputs": compute_fingerprint(spark, output_paths)},
        )
        return True
