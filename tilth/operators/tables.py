"""Small DataFrame transformations shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.aggregates import prevent_pushdown
from tilth.functions.numbers import present
from tilth.functions.text import strip


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: present(name) for name in float_cols})


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that no column is null. Unlike ``dropna``, it is pushed down to the scan."""
    return reduce(Column.__and__, [F.isnotnull(name) for name in columns])


def slice_panel(
    df: DataFrame,
    scenarios: Sequence[str] | None = None,
    departments: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Filter by scenario, department and an inclusive (first, last) range of years.

    Filters set to ``None`` are not applied.
    """
    department_col = "department" if "department" in df.columns else "nom_dep"
    for column, allowed_values in {
        "scenario": scenarios,
        department_col: departments,
    }.items():
        if allowed_values is not None:
            df = df.filter(F.col(column).isin(list(allowed_values)))
    return df if years is None else df.filter(F.col("year").between(*years))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's name as a leading ``tag_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def trimmed_names(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate the column's non-null values, then trim them. Trimming can reintroduce duplicates."""
    grouped = df.filter(F.isnotnull(column)).groupBy(F.col(column).alias("_stored"))
    return grouped.agg(prevent_pushdown(strip(column)).alias(column)).drop("_stored")


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that explodes each input row into one row per record.

    Records map output column names to expressions or literals. Use this to unpivot a wide
    aggregate into report rows.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from literals without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records))
