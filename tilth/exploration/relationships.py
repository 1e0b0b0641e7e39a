"""Correlations and regressions of yield against time and yearly climate features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.features.annual import TEMPERATURE_SUBSTRING, build_yearly_tables
from tilth.features.datasets import reported_yields, with_metric_features
from tilth.functions.aggregates import is_non_constant
from tilth.functions.numbers import is_finite
from tilth.operators.correlation import (
    correlations_with,
    fit_quadratics,
    evaluate_quadratics,
)
from tilth.operators.joins import lookup_join
from tilth.operators.tables import union_tagged
from tilth.schemas import ANNUAL_FEATURES, DEPARTMENT_YEAR_KEY
from tilth.settings import MEAN_TEMPERATURE, PRECIPITATION, ZERO_CELSIUS_K
from tilth.sources.scratch import materialize

CURVE_FEATURES = tuple(
    f"{metric}_{stat}"
    for metric in (MEAN_TEMPERATURE, PRECIPITATION)
    for stat in ("mean", "max")
)


def target_correlations(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute Pearson's r between yield and features of the annual, exploration and seasonal tables."""
    yearly_tables = build_yearly_tables(readings)
    annual = lookup_join(
        reported_yields(harvests), yearly_tables.annual, DEPARTMENT_YEAR_KEY
    )
    exploration = with_metric_features(harvests, yearly_tables.totals)
    exploration = materialize(
        exploration.select(*DEPARTMENT_YEAR_KEY, "yield", "complete")
    )
    seasonal = lookup_join(
        exploration.filter("complete"),
        yearly_tables.seasons,
        DEPARTMENT_YEAR_KEY,
        "inner",
    )
    correlations_by_source = {
        "annual": correlations_with(annual, "yield", ["year", *ANNUAL_FEATURES]),
        "exploration": correlations_with(exploration, "yield", ["year"]),
        "seasonal": correlations_with(
            seasonal, "yield", ["temp_growing", "temp_winter"]
        ),
    }
    return union_tagged("source", correlations_by_source)


def detrend_yields(yields: DataFrame, min_observations: int = 20) -> DataFrame:
    """Return finite yields with their department's least-squares trend and residual (``anomaly``).

    This separates year-to-year variation from long-term improvements in farming. The trend is null
    for departments with fewer than ``min_observations`` rows or only one distinct year.
    """
    observed = materialize(
        yields.filter(is_finite("yield")).select(*DEPARTMENT_YEAR_KEY, "yield")
    )
    has_trend = (F.count("*") >= min_observations) & is_non_constant("year")
    trend_params = observed.groupBy("nom_dep").agg(
        F.count("*").alias("n_obs"),
        F.when(has_trend, F.regr_slope("yield", "year")).alias("slope"),
        F.avg("year").alias("mean_year"),
        F.avg("yield").alias("mean_yield"),
    )
    trend = F.col("mean_yield") + F.col("slope") * (F.col("year") - F.col("mean_year"))
    trend_columns = {"trend_yield": trend, "anomaly": F.col("yield") - trend}
    return (
        lookup_join(observed, trend_params, ["nom_dep"])
        .withColumns(trend_columns)
        .drop("mean_year", "mean_yield")
    )


def fit_yield_curves(
    exploration: DataFrame,
    features: Sequence[str] = CURVE_FEATURES,
    n_points: int = 100,
) -> DataFrame:
    """Fit and evaluate a quadratic of yield against each feature, with temperatures in Celsius."""
    celsius_columns = {
        name: F.col(name) - ZERO_CELSIUS_K
        for name in features
        if TEMPERATURE_SUBSTRING in name
    }
    observed = materialize(exploration.select(F.col("yield").alias("y"), *features))
    points = observed.withColumns(celsius_columns).unpivot(
        "y", list(features), "feature", "x"
    )
    curves = evaluate_quadratics(fit_quadratics(points, "feature"), n_points)
    fitted = F.col("fitted").alias("fitted_yield")
    return curves.select(
        "feature", "point_no", "x", fitted, "coef_a", "coef_b", "coef_c"
    )
