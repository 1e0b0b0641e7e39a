"""Aggregates that handle empty and constant groups differently from Spark's built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.numbers import as_column


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum over the rows matching ``condition``, returning zero if there are none."""
    return total(F.when(condition, as_column(value)))


def period_total(in_period: Column, value: Column | str) -> Column:
    """Sum over a period, returning zero if all its values are null and null if it has no rows."""
    return F.sum(F.when(in_period, F.coalesce(value, F.lit(0.0))))


def prevent_pushdown(key_expr: Column) -> Column:
    """Force an expensive expression over grouping keys to be evaluated after aggregation.

    Catalyst would otherwise push it, or a later filter on it, down to every input row.
    """
    return F.when(F.count("*") > 0, key_expr)


def exact_mean(value: Column | str) -> Column:
    """Compute an order-independent mean, so groups with the same values tie exactly.

    Values are summed as decimals. A group falls back to ``avg`` if any of its values cannot be
    represented as a decimal.
    """
    value = as_column(value)
    decimal = value.try_cast("decimal(38, 24)")
    is_lossless = F.count_if(decimal.cast("double") == value) == F.count(value)
    exact = F.try_divide(F.try_sum(decimal).cast("double"), F.count(value))
    return F.coalesce(F.when(is_lossless, exact), F.avg(value))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Compute the frequency-weighted mean, or null if the weights sum to zero."""
    return F.try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def is_non_constant(value: Column | str) -> Column:
    """Check whether the values differ, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson's r for columns with nulls in the same rows; null if either is constant."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), r)


def moments(value: Column | str) -> list[Column]:
    """Return ``n``, ``mean_value``, sample ``std_value``, ``min_value`` and ``max_value``."""
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
