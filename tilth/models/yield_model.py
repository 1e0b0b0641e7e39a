"""A model that predicts a department's yield from 16 yearly climate features."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.text import recode
from tilth.models.encoding import DepartmentEncoder
from tilth.models.imputation import FillValues, learn_medians
from tilth.models.regressors import (
    Regressor,
    create_regressor,
    training_examples,
    with_features,
)
from tilth.schemas import CLIMATE_FEATURES, DEPARTMENT_YEAR_KEY
from tilth.settings import SCENARIO_LABELS
from tilth.sources.files import read_json, require_paths, write_json

# The year is not a feature: trees cannot extrapolate a trend beyond the training years.
MODEL_FEATURES = ["dep_code", *CLIMATE_FEATURES]


@dataclass(frozen=True)
class TrainingSet:
    """Labelled gold data, preprocessed once for reuse across fits."""

    examples: DataFrame
    codes: DepartmentEncoder
    fill_values: FillValues

    @classmethod
    def prepare(cls, train_df: DataFrame, encoder: DepartmentEncoder) -> TrainingSet:
        """Encode and checkpoint the training data, imputing null features with the median."""
        fill_values = learn_medians(train_df, CLIMATE_FEATURES)
        features_df = with_features(
            encoder.encode(train_df), MODEL_FEATURES, fill_values
        )
        return cls(training_examples(features_df), encoder, fill_values)

    def fit(self, regressor: Regressor) -> YieldModel:
        """Fit the regressor on this training set."""
        model = regressor.estimator().fit(self.examples)
        return YieldModel(regressor, model, self.codes, self.fill_values)


@dataclass(frozen=True)
class YieldModel:
    """A fitted regressor with the department encoder and fill values used for preprocessing."""

    regressor: Regressor
    fitted: Model
    codes: DepartmentEncoder
    fill_values: FillValues

    @classmethod
    def fit(
        cls, train_df: DataFrame, encoder: DepartmentEncoder, regressor: Regressor
    ) -> YieldModel:
        """Fit on labelled gold data, imputing null features with the median."""
        return TrainingSet.prepare(train_df, encoder).fit(regressor)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``y_pred`` to gold rows. Every department must be known to the encoder."""
        features_df = with_features(
            self.codes.encode(df), MODEL_FEATURES, self.fill_values
        )
        return self.fitted.transform(features_df).select(*df.columns, "y_pred")

    def check(self, labelled_df: DataFrame) -> DataFrame:
        """Return ``nom_dep``, ``year``, ``y_true`` and ``y_pred`` for labelled gold rows."""
        y_true = F.col("yield").alias("y_true")
        return self.predict(labelled_df).select(*DEPARTMENT_YEAR_KEY, y_true, "y_pred")

    def forecast(self, scenarios: DataFrame) -> DataFrame:
        """Predict yields for known departments in the published scenarios, by scenario label."""
        return self.predict(
            self.codes.known(_filter_published_scenarios(scenarios))
        ).select(
            recode("scenario", SCENARIO_LABELS).alias("scenario"),
            *DEPARTMENT_YEAR_KEY,
            F.col("y_pred").alias("predicted_yield"),
        )

    def save(self, folder: str) -> None:
        """Save the model, its preprocessing state and its feature list to ``folder``."""
        self.fitted.write().overwrite().save(f"{folder}/regressor")
        self.codes.table.write.mode("overwrite").parquet(
            f"{folder}/department_codes.parquet"
        )
        metadata = {
            "model_type": self.regressor.name,
            "parameters": asdict(self.regressor),
            "features": MODEL_FEATURES,
            "fill_values": self.fill_values,
        }
        write_json(self.codes.table.sparkSession, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> YieldModel:
        """Load a model written by ``save``."""
        require_paths(spark, [f"{folder}/model.json"])
        metadata = read_json(spark, f"{folder}/model.json")
        regressor = create_regressor(metadata["model_type"], **metadata["parameters"])
        return cls(
            regressor,
            regressor.model_class.load(f"{folder}/regressor"),
            DepartmentEncoder(spark.read.parquet(f"{folder}/department_codes.parquet")),
            metadata["fill_values"],
        )


def unscored_departments(scenarios: DataFrame, encoder: DepartmentEncoder) -> DataFrame:
    """Count the published scenario years of each department missing from the labelled data."""
    unknown_df = encoder.unknown(_filter_published_scenarios(scenarios))
    return unknown_df.groupBy("nom_dep").agg(F.count("*").alias("n_scenario_years"))


def _filter_published_scenarios(scenarios: DataFrame) -> DataFrame:
    return scenarios.filter(F.col("scenario").isin(list(SCENARIO_LABELS)))
