"""Yields joined to yearly climate features, for modelling and exploration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.cleaning.climate import historical
from tilth.cleaning.harvests import with_recovered_yields
from tilth.features.annual import (
    METRIC_FEATURE_COLUMNS,
    annual_features,
    compute_metric_features,
    metric_totals,
    yearly_metric_stats,
)
from tilth.functions.text import strip
from tilth.operators.joins import lookup_join, semi_join
from tilth.operators.tables import (
    all_not_null,
    nan_to_null,
    trimmed_names,
    union_tagged,
)
from tilth.schemas import CLIMATE_FEATURES, DEPARTMENT_YEAR_KEY, YEAR_KEY
from tilth.settings import HISTORICAL, LAST_TRAINING_YEAR
from tilth.sources.scratch import materialize


@dataclass(frozen=True)
class GoldDatasets:
    """Time-based training and validation splits, plus the unlabelled future scenarios."""

    training: DataFrame
    validation: DataFrame
    scenarios: DataFrame

    def labelled(self) -> DataFrame:
        """Return the union of the training and validation rows, tagged by ``dataset``."""
        return union_tagged(
            "dataset", {"training": self.training, "validation": self.validation}
        )

    def stacked(self) -> DataFrame:
        """Return the union of all three tables, tagged by ``dataset``."""
        rows = union_tagged("dataset", vars(self))
        return rows.select("dataset", *YEAR_KEY, "yield", *CLIMATE_FEATURES)


def label_features(yields: DataFrame, features: DataFrame) -> DataFrame:
    """Inner join cleaned yields to historical features on department and year.

    Area and production are excluded to prevent target leakage: together they determine the yield.
    """
    labels = yields.select(*DEPARTMENT_YEAR_KEY, "yield")
    return lookup_join(
        labels, historical(features).drop("scenario"), DEPARTMENT_YEAR_KEY, "inner"
    )


def split_datasets(
    labelled: DataFrame,
    features: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> GoldDatasets:
    """Split the labelled rows chronologically, so that a model is validated on held-out years."""
    return GoldDatasets(
        training=labelled.filter(F.col("year") <= last_training_year),
        validation=labelled.filter(F.col("year") > last_training_year),
        scenarios=features.filter(F.col("scenario") != HISTORICAL),
    )


def annual_model_table(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join reported yields to annual features on department and year."""
    return lookup_join(
        reported_yields(harvests), annual_features(readings), DEPARTMENT_YEAR_KEY
    )


def reported_yields(harvests: DataFrame) -> DataFrame:
    """Return complete (``nom_dep``, ``year``, ``yield``) rows, without recovering missing yields."""
    reported = nan_to_null(harvests).select(
        F.col("department").alias("nom_dep"), "year", "yield"
    )
    return reported.filter(all_not_null(reported.columns))


def select_exploration_yields(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Select reported and recovered yields whose trimmed department is in the historical readings."""
    return _yields_for_departments(
        harvests, trimmed_names(historical(readings), "nom_dep")
    )


def exploration_table(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Join exploration yields to yearly metric means and maxima; ``complete`` if none is null."""
    return with_metric_features(harvests, materialize(metric_totals(readings)))


def with_metric_features(harvests: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the exploration table from materialized ``metric_totals``."""
    joined = lookup_join(
        _yields_for_departments(harvests, totals),
        compute_metric_features(totals),
        DEPARTMENT_YEAR_KEY,
    )
    return joined.withColumn("complete", all_not_null(METRIC_FEATURE_COLUMNS))


def complete_exploration_rows(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the ``complete`` rows of the exploration table using a single join."""
    features = yearly_metric_stats(readings).filter(
        all_not_null(METRIC_FEATURE_COLUMNS)
    )
    return lookup_join(
        _trimmed_yields(harvests), features, DEPARTMENT_YEAR_KEY, "inner"
    )


def _trimmed_yields(harvests: DataFrame) -> DataFrame:
    non_null_yields = with_recovered_yields(harvests).filter(F.isnotnull("yield"))
    return non_null_yields.select(strip("department").alias("nom_dep"), "year", "yield")


def _yields_for_departments(harvests: DataFrame, departments: DataFrame) -> DataFrame:
    return semi_join(_trimmed_yields(harvests), departments, ["nom_dep"])
