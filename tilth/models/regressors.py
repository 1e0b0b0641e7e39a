"""Supported regressors and helpers for reproducible training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, Model, regression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.numbers import finite_or_null, is_finite
from tilth.models.imputation import FillValues
from tilth.settings import SEED
from tilth.sources.scratch import materialize

_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "yield",
    "predictionCol": "y_pred",
}

# Every tree level is a Spark job, so use few tasks on small inputs to limit scheduling overhead.
_MIN_ROWS_PER_TASK, _FEW_TASKS = 5_000, 8

# MLlib's trees store four bytes per feature per row, even for zero values.
_MAX_CELLS_PER_TASK = 8_000_000
_COPIES_PER_BATCH = 1_000


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted regression trees with squared error loss."""

    name: ClassVar[str] = "boosted_trees"
    model_class: ClassVar[type] = regression.GBTRegressionModel

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 5
    max_bins: int = 256
    seed: int = SEED

    def estimator(self) -> Estimator:
        return regression.GBTRegressor(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            # MLlib fits each tree to twice the residual, so its step is half the learning rate.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest that averages regression trees fitted on bootstrap samples."""

    name: ClassVar[str] = "random_forest"
    model_class: ClassVar[type] = regression.RandomForestRegressionModel

    n_trees: int = 100
    max_depth: int = 8
    min_leaf_rows: int = 5
    seed: int = SEED

    def estimator(self) -> Estimator:
        return regression.RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class LinearRegression:
    """Least-squares regression with a small ridge penalty to handle collinear features."""

    name: ClassVar[str] = "linear_regression"
    model_class: ClassVar[type] = regression.LinearRegressionModel

    fit_intercept: bool = True
    ridge: float = 1e-6

    def estimator(self) -> Estimator:
        return regression.LinearRegression(
            fitIntercept=self.fit_intercept, regParam=self.ridge, **_COLUMN_PARAMS
        )


Regressor = BoostedTrees | RandomForest | LinearRegression
MODEL_TYPES = {cls.name: cls for cls in (BoostedTrees, RandomForest, LinearRegression)}


def create_regressor(model_type: str, **parameters: object) -> Regressor:
    """Create a regressor of the given type, using defaults for unspecified parameters."""
    if model_type not in MODEL_TYPES:
        raise ValueError(
            f"unknown model type {model_type!r}; choose from {', '.join(MODEL_TYPES)}"
        )
    return MODEL_TYPES[model_type](**parameters)


def impute_non_finite(
    numeric_cols: Sequence[str], fill_values: FillValues
) -> list[Column]:
    """Return expressions that impute nulls, NaNs and infinities, since models need finite inputs.

    Each column uses its fill value. A column that had no values in training falls back to 0,
    which makes it constant, so it has no effect on the model.
    """
    fill_exprs = {
        name: finite_or_null(F.lit(fill_values.get(name, 0.0))) for name in numeric_cols
    }
    return [
        F.coalesce(finite_or_null(name), fill_exprs[name], F.lit(0.0))
        for name in numeric_cols
    ]


def with_features(
    rows: DataFrame,
    numeric_cols: Sequence[str],
    fill_values: FillValues,
    vector_cols: Sequence[str] = (),
) -> DataFrame:
    """Assemble the ``features`` vector, leaving the source columns unchanged."""
    imputed = dict(
        zip(
            [f"_{name}" for name in numeric_cols],
            impute_non_finite(numeric_cols, fill_values),
        )
    )
    assembler = VectorAssembler(
        inputCols=[*imputed, *vector_cols], outputCol="features"
    )
    return assembler.transform(rows.withColumns(imputed)).drop(*imputed)


def training_examples(rows: DataFrame) -> DataFrame:
    """Checkpoint ``features`` and ``yield`` for reuse across fits, keeping only finite yields.

    Seeded sampling depends on partitioning and row order. Rows are therefore partitioned and
    sorted by a content hash, with a partition count derived only from the data, and checkpointed
    so that neither cluster size nor executor loss changes a model. Duplicate rows are preserved
    and salted in batches to spread them across partitions.
    """
    labelled_df = rows.filter(is_finite("yield"))
    counts_df = materialize(
        labelled_df.groupBy("features", "yield").agg(F.count("*").alias("copies"))
    )
    n_rows, sample_vector = counts_df.agg(F.sum("copies"), F.first("features")).first()
    if not n_rows:
        raise ValueError("there are no labelled rows to train on")
    min_partitions = min(math.ceil(n_rows / _MIN_ROWS_PER_TASK), _FEW_TASKS)
    n_partitions = max(
        min_partitions, math.ceil(n_rows * sample_vector.size / _MAX_CELLS_PER_TASK)
    )
    n_copies = F.col("copies")
    batch_start = F.col("first_copy")
    batch_starts = F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_BATCH))
    copy_indices = F.sequence(
        batch_start, F.least(batch_start + _COPIES_PER_BATCH - 1, n_copies)
    )
    content_hash = F.xxhash64(F.unwrap_udt("features"), "yield", batch_start)
    examples_df = (
        counts_df.withColumn("first_copy", F.explode(batch_starts))
        .repartition(n_partitions, content_hash)
        .sortWithinPartitions(content_hash)
        .withColumn("copy", F.explode(copy_indices))
        .select("features", "yield")
        # Without metadata, all features are treated as continuous, which trees split faster.
        .withMetadata("features", {})
    )
    return examples_df.checkpoint()


def fit_regressor(rows: DataFrame, regressor: Regressor) -> Model:
    """Fit the regressor reproducibly on the ``features`` of rows with a finite ``yield``."""
    return regressor.estimator().fit(training_examples(rows))
