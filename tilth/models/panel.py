"""A yield model for a prepared panel of numeric and categorical features, with early stopping."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tilth.cleaning.climate import historical
from tilth.functions.calendar import period_label
from tilth.functions.numbers import is_finite
from tilth.models.boosting import Tree, boost, rmse_per_round, with_predictions
from tilth.models.encoding import IndicatorEncoder
from tilth.models.imputation import (
    FillValues,
    impute_missing,
    learn_medians,
    compute_modes,
)
from tilth.models.regressors import BoostedTrees, impute_non_finite
from tilth.operators.tables import all_not_null, nan_to_null
from tilth.sources.files import read_json, require_paths, write_json
from tilth.sources.scratch import materialize
from tilth.threads import run_concurrently

# The last year of each split; later years are held out as the test split.
SPLIT_YEARS = {"train": 2012, "validation": 2016}

PANEL_TREES = BoostedTrees(
    n_trees=5000, learning_rate=0.02, row_share=0.8, feature_share=0.8
)
EARLY_STOPPING_ROUNDS = 200
INITIAL_ROUNDS = 1000

_NON_FEATURE_COLUMNS = {"row_no", "split", "scenario", "yield"}


def split_panel(panel: DataFrame, end_years: dict[str, int] = SPLIT_YEARS) -> DataFrame:
    """Keep historical rows with a year and a yield, and assign each a ``split`` by year."""
    if "scenario" in panel.columns:
        panel = historical(panel).drop("scenario")
    labelled_df = nan_to_null(panel).filter(all_not_null(["year", "yield"]))
    split = period_label(F.col("year"), end_years, "test").alias("split")
    return labelled_df.select("row_no", split, *labelled_df.drop("row_no").columns)


def filter_splits(df: DataFrame, *names: str) -> DataFrame:
    """Return the rows in the named splits."""
    return df.filter(F.col("split").isin(*names))


def feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric (including ``year``) and categorical feature column names."""
    fields = [field for field in df.schema if field.name not in _NON_FEATURE_COLUMNS]
    numeric_cols = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    return numeric_cols, [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]


def compute_fill_values(train_df: DataFrame) -> FillValues:
    """Compute medians for numeric features except ``year``, and modes for categorical features."""
    numeric_cols, cat_cols = feature_columns(train_df)
    medians, modes = run_concurrently(
        train_df.sparkSession,
        [
            lambda: learn_medians(train_df, numeric_cols),
            lambda: compute_modes(train_df, cat_cols),
        ],
    )
    return {
        name: value for name, value in {**medians, **modes}.items() if name != "year"
    }


@dataclass(frozen=True)
class Preprocessor:
    """Imputation values and categorical encoding fitted on the training data."""

    numeric: Sequence[str]
    fill_values: FillValues
    indicators: IndicatorEncoder

    @classmethod
    def learn(cls, train_df: DataFrame) -> Preprocessor:
        """Fit the fill values and encoder. Imputed categories always occur in the training data."""
        numeric_cols, cat_cols = feature_columns(train_df)
        fill_values, encoder = run_concurrently(
            train_df.sparkSession,
            [
                lambda: compute_fill_values(train_df),
                lambda: IndicatorEncoder.learn(train_df, cat_cols),
            ],
        )
        return cls(numeric_cols, fill_values, encoder)

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add ``features`` (numeric values and one-hot indices); source columns are not imputed."""
        imputed_df = impute_missing(
            df.withColumn("_stored", F.struct(*df.columns)), self.fill_values
        )
        indices = [
            F.coalesce(f"{name}_slot", F.lit(-1)) for name in self.indicators.sizes
        ]
        features = F.array(*impute_non_finite(self.numeric, self.fill_values), *indices)
        encoded_df = self.indicators.with_slots(imputed_df)
        return encoded_df.select(
            "_stored.*", features.cast("array<double>").alias("features")
        )

    def boost(
        self, train_df: DataFrame, params: BoostedTrees
    ) -> closing[Iterator[Tree]]:
        """Preprocess the data and return a closable iterator that lazily fits one tree per step."""
        cardinalities = list(self.indicators.sizes.values())
        return closing(
            boost(
                self.with_features(train_df), len(self.numeric), cardinalities, params
            )
        )


@dataclass(frozen=True)
class ValidationCurve:
    """The validation RMSE after each boosting round, until training stops."""

    rmse: Sequence[float]
    max_rounds: int
    patience: int

    @classmethod
    def cut(
        cls, rmse: Sequence[float], max_rounds: int, patience: int
    ) -> ValidationCurve:
        """Truncate the curve after ``patience`` consecutive rounds without a new lowest RMSE."""
        best_index = 0
        for index, error in enumerate(rmse):
            best_index = index if error < rmse[best_index] else best_index
            if index - best_index >= patience:
                return cls(rmse[: index + 1], max_rounds, patience)
        return cls(rmse, max_rounds, patience)

    @property
    def best_round(self) -> int:
        return self.rmse.index(min(self.rmse)) + 1

    @property
    def has_ended(self) -> bool:
        return len(self.rmse) >= min(self.max_rounds, self.best_round + self.patience)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per round, flagging the first with the lowest RMSE as ``is_best``."""
        rounds_df = spark.range(1, numPartitions=1).select(
            F.posexplode(F.lit(list(self.rmse)))
        )
        return rounds_df.select(
            (F.col("pos") + 1).alias("round_no"),
            F.col("col").alias("validation_rmse"),
            (F.col("pos") + 1 == self.best_round).alias("is_best"),
            F.lit(self.max_rounds).alias("max_rounds"),
            F.lit(self.patience).alias("patience"),
        )


def validation_curve(
    df: DataFrame,
    params: BoostedTrees = PANEL_TREES,
    patience: int = EARLY_STOPPING_ROUNDS,
    first_budget: int = INITIAL_ROUNDS,
) -> ValidationCurve:
    """Fit boosted trees on the train split until the validation RMSE stops improving.

    The curve is first evaluated after at most ``first_budget`` rounds. Training then resumes up to
    the earliest round at which early stopping could trigger, so no unnecessary trees are fitted.
    """
    *_, curve = _iter_validation_curves(df, params, patience, first_budget)
    return curve


def _iter_validation_curves(
    df: DataFrame,
    params: BoostedTrees,
    patience: int,
    first_budget: int = INITIAL_ROUNDS,
) -> Iterator[ValidationCurve]:
    """Yield the validation curve after each evaluation; the last one is complete."""
    if patience < 1:
        raise ValueError("patience must be at least 1")
    train_df = filter_splits(df, "train")
    val_df = filter_splits(df, "validation")
    val_df = val_df.filter(is_finite("yield"))
    if val_df.isEmpty():
        raise ValueError("there are no validation rows to stop on")
    preprocessor = Preprocessor.learn(train_df)
    val_df = materialize(preprocessor.with_features(val_df).select("features", "yield"))
    trees = []
    target_rounds = min(first_budget, patience + 1)
    with preprocessor.boost(train_df, params) as tree_iter:
        while True:
            trees += islice(tree_iter, min(target_rounds, params.n_trees) - len(trees))
            curve = ValidationCurve.cut(
                rmse_per_round(trees, val_df), params.n_trees, patience
            )
            yield curve
            if curve.has_ended:
                return
            target_rounds = curve.best_round + patience


@dataclass(frozen=True)
class PanelModel:
    """Boosted trees with their preprocessor; ``trees.n_trees`` is the best round found."""

    trees: BoostedTrees
    fitted: Sequence[Tree]
    preprocessing: Preprocessor

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        params: BoostedTrees = PANEL_TREES,
        patience: int = EARLY_STOPPING_ROUNDS,
    ) -> PanelModel:
        """Find the best round, and refit the preprocessor and trees on train and validation data.

        The best round never decreases, so the refit can advance to the current best round
        concurrently with each early stopping step, without fitting unnecessary trees.
        """
        train_val_df = filter_splits(df, "train", "validation")
        preprocessor, trees, best_round = Preprocessor.learn(train_val_df), [], 1
        curves = _iter_validation_curves(df, params, patience)
        with closing(curves), preprocessor.boost(train_val_df, params) as tree_iter:

            def refit_to_best_round() -> None:
                trees.extend(islice(tree_iter, best_round - len(trees)))

            steps = [lambda: next(curves, None), refit_to_best_round]
            while curve := run_concurrently(df.sparkSession, steps)[0]:
                best_round = curve.best_round
        return cls(replace(params, n_trees=best_round), trees, preprocessor)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``y_pred`` to every row, including those with missing values or unseen categories."""
        features_df = self.preprocessing.with_features(df)
        return with_predictions(features_df, self.fitted).drop("features")

    def save(self, folder: str) -> None:
        """Save the preprocessor, model, feature lists, parameters and best round to ``folder``."""
        encoder = self.preprocessing.indicators
        spark = encoder.table.sparkSession
        write_json(
            spark, f"{folder}/trees.json", [tree.tolist() for tree in self.fitted]
        )
        encoder.table.write.mode("overwrite").parquet(f"{folder}/categories.parquet")
        metadata = {
            "parameters": asdict(self.trees),
            "best_round": self.trees.n_trees,
            "numeric_features": self.preprocessing.numeric,
            "text_features": encoder.sizes,
            "fill_values": self.preprocessing.fill_values,
        }
        write_json(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PanelModel:
        """Load a model written by ``save``."""
        require_paths(spark, [f"{folder}/model.json", f"{folder}/trees.json"])
        metadata = read_json(spark, f"{folder}/model.json")
        categories_df = spark.read.parquet(f"{folder}/categories.parquet")
        encoder = IndicatorEncoder(categories_df, metadata["text_features"])
        return cls(
            BoostedTrees(**metadata["parameters"]),
            [np.array(tree) for tree in read_json(spark, f"{folder}/trees.json")],
            Preprocessor(
                metadata["numeric_features"], metadata["fill_values"], encoder
            ),
        )
