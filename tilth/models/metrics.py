"""Regression metrics: ``n``, ``rmse``, ``mae``, ``mape``, ``r2`` and ``residual_std``.

``mape`` is a fraction of the true value, so a true value of zero makes it huge. ``r2`` is null if
the true values are constant. ``residual_std`` is the population standard deviation of the errors.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.aggregates import is_non_constant, weighted_mean
from tilth.functions.numbers import is_finite
from tilth.operators.joins import lookup_join, semi_join, join_group_stats
from tilth.operators.ordering import with_running_totals
from tilth.operators.tables import union_all
from tilth.schemas import DEPARTMENT_YEAR_KEY, YEAR_KEY
from tilth.sources.scratch import materialize

METRIC_NAMES = ["rmse", "mae", "mape", "r2", "residual_std"]


def regression_metrics(
    predictions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics over the rows whose ``y_true`` and ``y_pred`` are finite."""
    y_true = F.col("y_true")
    error = y_true - F.col("y_pred")
    mse = F.avg(error * error)
    return (
        predictions.filter(is_finite("y_true") & is_finite("y_pred"))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(F.abs(error) / _mape_denominator(y_true)).alias("mape"),
            F.when(
                is_non_constant(y_true), 1 - F.try_divide(mse, F.var_pop(y_true))
            ).alias("r2"),
            F.stddev_pop(error).alias("residual_std"),
        )
    )


def forecast_metrics(forecasts: DataFrame, harvests: DataFrame) -> DataFrame:
    """Compute metrics per scenario over all forecast-harvest pairs sharing a department and year.

    The pairs are never materialized, because duplicate keys on both sides would cause a join
    explosion. Each observed yield is compared with the moments of its forecasts instead.
    """
    errors = materialize(_errors_per_observed_yield(forecasts, harvests))
    y_true = F.col("value")
    bias = F.col("mean_error")
    n_pairs = F.col("n_pairs")
    scenario_means = errors.groupBy("scenario").agg(
        weighted_mean(y_true, n_pairs).alias("truth_centre"),
        weighted_mean(bias, n_pairs).alias("error_centre"),
    )
    mse = weighted_mean(bias**2 + F.col("variance"), n_pairs)
    y_true_variance = weighted_mean((y_true - F.col("truth_centre")) ** 2, n_pairs)
    error_variance = weighted_mean(
        (bias - F.col("error_centre")) ** 2 + F.col("variance"), n_pairs
    )
    return (
        join_group_stats(errors, scenario_means, ["scenario"])
        .groupBy("scenario")
        .agg(
            F.sum(n_pairs).alias("n"),
            F.sqrt(mse).alias("rmse"),
            weighted_mean("mean_distance", n_pairs).alias("mae"),
            weighted_mean(
                F.col("mean_distance") / _mape_denominator(y_true), n_pairs
            ).alias("mape"),
            F.when(
                is_non_constant(y_true), 1 - F.try_divide(mse, y_true_variance)
            ).alias("r2"),
            F.sqrt(error_variance).alias("residual_std"),
        )
    )


def _errors_per_observed_yield(forecasts: DataFrame, harvests: DataFrame) -> DataFrame:
    """Compute forecast error statistics per scenario, department, year and distinct observed yield.

    Absolute errors require splitting the forecasts at the observed value. Sorting both sides
    together gives the count and sum of the lower forecasts as running totals.
    """
    value = F.col("value")
    observed = (
        harvests.filter(is_finite("yield"))
        .groupBy(
            F.col("department").alias("nom_dep"), "year", F.col("yield").alias("value")
        )
        .agg(F.count("*").alias("times_observed"))
    )
    predicted = (
        forecasts.filter(is_finite("predicted_yield"))
        .groupBy(*YEAR_KEY, F.col("predicted_yield").alias("value"))
        .agg(F.count("*").alias("times_predicted"))
    )
    predicted = semi_join(predicted, observed, DEPARTMENT_YEAR_KEY)
    moments = (
        forecasts.filter(is_finite("predicted_yield"))
        .groupBy(*YEAR_KEY)
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg("predicted_yield").alias("mean"),
            F.var_pop("predicted_yield").alias("variance"),
        )
    )
    combined = union_all(
        [predicted, lookup_join(observed, moments, DEPARTMENT_YEAR_KEY, "inner")]
    )
    running_totals = {
        "n_lower": F.col("times_predicted"),
        "sum_lower": F.col("times_predicted") * value,
    }
    cumulative = with_running_totals(
        combined, running_totals, ["value", "times_observed"], YEAR_KEY
    )

    # |e| = 2 * max(e, 0) - e, and only forecasts below the observed value have a positive error.
    mean_error = value - F.col("mean")
    mean_shortfall = (F.col("n_lower") * value - F.col("sum_lower")) / F.col(
        "n_forecasts"
    )
    return cumulative.filter(F.isnotnull("times_observed")).select(
        "scenario",
        "value",
        "variance",
        (F.col("times_observed") * F.col("n_forecasts")).alias("n_pairs"),
        mean_error.alias("mean_error"),
        F.abs(2 * mean_shortfall - mean_error).alias("mean_distance"),
    )


def _mape_denominator(y_true: Column) -> Column:
    return F.greatest(F.abs(y_true), F.lit(sys.float_info.epsilon))
