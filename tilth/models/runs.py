"""Experiment tracking that saves each run's model along with parameter and metric tables."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tilth.features.datasets import GoldDatasets
from tilth.models.encoding import DepartmentEncoder
from tilth.models.metrics import METRIC_NAMES, regression_metrics
from tilth.models.regressors import (
    BoostedTrees,
    LinearRegression,
    RandomForest,
    Regressor,
)
from tilth.models.yield_model import TrainingSet, YieldModel
from tilth.operators.ordering import top_k_per_group
from tilth.operators.tables import literal_table, union_all
from tilth.schemas import DOUBLE, LONG, TEXT, Table
from tilth.sources.files import exists, list_names
from tilth.sources.parquet import read_table, write_table
from tilth.threads import run_concurrently

DEFAULT_EXPERIMENT = "baseline"
RELOAD_TOLERANCE = 1e-9

# Every model type with its default parameters, plus a simpler variant of each.
CANDIDATES = (
    LinearRegression(),
    LinearRegression(fit_intercept=False),
    RandomForest(),
    RandomForest(max_depth=5),
    BoostedTrees(),
    BoostedTrees(max_depth=2),
)

RUN_PARAMETERS = Table(
    "parameters", {"run_name": TEXT, "parameter": TEXT, "value": TEXT}
)
RUN_METRICS = Table(
    "metrics",
    {
        "run_name": TEXT,
        "model_name": TEXT,
        "n_training": LONG,
        "n_validation": LONG,
        **dict.fromkeys(METRIC_NAMES, DOUBLE),
    },
)


@dataclass(frozen=True)
class Run:
    """An experiment run for one regressor, with its output paths under ``models_dir``."""

    models_dir: str
    experiment: str
    regressor: Regressor

    @property
    def run_name(self) -> str:
        return f"{self.experiment}_{self.regressor.name}_run"

    @property
    def model_name(self) -> str:
        return f"{self.experiment}_{self.regressor.name}_model"

    @property
    def run_dir(self) -> str:
        return f"{self.models_dir}/{self.run_name}"

    @property
    def model_dir(self) -> str:
        return f"{self.models_dir}/{self.model_name}"

    @property
    def evaluated_model_dir(self) -> str:
        """Path to the model fitted on the training years, which the recorded metrics describe."""
        return f"{self.model_dir}/evaluated"

    @property
    def final_model_dir(self) -> str:
        """Path to the model refitted on all labelled years and used for forecasting."""
        return f"{self.model_dir}/final"

    def evaluate(self, gold: GoldDatasets, encoder: DepartmentEncoder) -> YieldModel:
        """Fit on the training data and save the model, its parameters and validation metrics."""
        return self.evaluate_prepared(gold, TrainingSet.prepare(gold.training, encoder))

    def evaluate_prepared(
        self, gold: GoldDatasets, training_set: TrainingSet
    ) -> YieldModel:
        """Like ``evaluate``, but use a training set already prepared from ``gold``."""
        model = training_set.fit(self.regressor)
        model.save(self.evaluated_model_dir)
        params = {"model_type": self.regressor.name, **asdict(self.regressor)}
        param_rows = [
            {"run_name": self.run_name, "parameter": name, "value": str(value)}
            for name, value in params.items()
        ]
        spark = gold.training.sparkSession
        write_table(literal_table(spark, param_rows), self.run_dir, RUN_PARAMETERS)
        metrics_df = regression_metrics(model.check(gold.validation)).withColumns(
            {
                "run_name": F.lit(self.run_name),
                "model_name": F.lit(self.model_name),
                "n_training": F.lit(gold.training.count()),
                "n_validation": F.lit(gold.validation.count()),
            }
        )
        write_table(metrics_df, self.run_dir, RUN_METRICS)
        return model

    def record(self, spark: SparkSession) -> DataFrame:
        """Read the saved row counts and validation metrics as a single-row DataFrame."""
        return read_table(spark, self.run_dir, RUN_METRICS)


def load_run(
    spark: SparkSession, models_dir: str, run_name: str | None = None
) -> tuple[Row, YieldModel]:
    """Load a run's metrics and evaluated model, defaulting to the run with the lowest ``rmse``."""
    names = [name for name in list_names(spark, models_dir) if run_name in (None, name)]
    paths = [RUN_METRICS.path(f"{models_dir}/{name}") for name in names]
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        raise LookupError(
            f"{models_dir} holds no recorded run {run_name or ''}".rstrip()
        )
    metrics_df = spark.read.schema(RUN_METRICS.schema).parquet(*existing_paths)
    best_run = metrics_df.orderBy(F.asc_nulls_last("rmse"), "run_name").first()
    return best_run, YieldModel.load(
        spark, f"{models_dir}/{best_run.model_name}/evaluated"
    )


def predictions_match(model_a: YieldModel, model_b: YieldModel, df: DataFrame) -> bool:
    """Check whether two models' predictions agree within ``RELOAD_TOLERANCE`` on every row."""
    scored_df = model_b.predict(
        model_a.predict(df).withColumnRenamed("y_pred", "y_first")
    )
    return scored_df.filter(
        F.abs(F.col("y_pred") - F.col("y_first")) > RELOAD_TOLERANCE
    ).isEmpty()


def compare_regressors(
    gold: GoldDatasets,
    candidates: Sequence[Regressor],
    models_dir: str,
    experiment: str = "comparison",
) -> DataFrame:
    """Train and record the candidates concurrently, and rank them by validation ``rmse``."""
    spark = gold.training.sparkSession
    encoder = DepartmentEncoder.learn(gold.labelled())
    runs = [
        Run(models_dir, f"{experiment}_{number}", regressor)
        for number, regressor in enumerate(candidates, start=1)
    ]
    training_set = TrainingSet.prepare(gold.training, encoder)
    run_concurrently(
        spark, [partial(run.evaluate_prepared, gold, training_set) for run in runs]
    )
    metrics_df = union_all(
        run.record(spark).select(
            F.lit(run.regressor.name).alias("model_type"),
            F.lit(json.dumps(asdict(run.regressor))).alias("parameters"),
            "*",
        )
        for run in runs
    )
    ranked_df = top_k_per_group(
        metrics_df, len(runs), [F.asc_nulls_last("rmse"), "run_name"]
    )
    return ranked_df.select("place", *metrics_df.columns)
