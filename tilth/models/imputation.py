"""Missing value imputation using statistics from the training set only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.ordering import top_k_per_group
from tilth.operators.profiles import value_frequencies
from tilth.operators.quantiles import MEDIAN, describe_groups
from tilth.operators.tables import nan_to_null

FillValues = Mapping[str, float | str]


def learn_medians(training: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the exact median of each numeric column, omitting columns with no values."""
    if not columns:
        return {}
    numeric_df = training.select([F.col(name).cast("double") for name in columns])
    values = numeric_df.unpivot([], None, "column_name", "value").dropna()
    medians = describe_groups(values, ["column_name"], "value", MEDIAN)
    return dict(medians.select("column_name", "median").collect())


def compute_modes(training: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the mode of each categorical column that has values; ties go to the smallest value."""
    if not columns:
        return {}
    order_by = [F.desc("count"), "value"]
    modes = top_k_per_group(
        _non_null_frequencies(training, columns), 1, order_by, ["column_name"]
    )
    return dict(modes.select("column_name", "value").collect())


def impute_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace null and NaN with ``fill_values``; columns without a fill value keep their nulls."""
    imputed = {
        name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()
    }
    return nan_to_null(df).withColumns(imputed)


def _non_null_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return value_frequencies(df, columns).filter(F.isnotnull("value"))
