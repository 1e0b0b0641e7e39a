"""Data profiling for any table: row counts, missing values, distributions and frequent values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.aggregates import total, sum_where
from tilth.functions.numbers import finite_or_null, is_finite, percent
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.ordering import IN_TASK_ROWS, top_k_per_group
from tilth.operators.packing import aggregate_packed, short_rows
from tilth.operators.quantiles import QUARTILES, describe_column
from tilth.operators.tables import (
    all_not_null,
    literal_table,
    nan_to_null,
    explode_records,
    union_all,
    union_tagged,
)
from tilth.settings import SEED
from tilth.sources.scratch import materialize
from tilth.threads import run_concurrently

# Series sizes are estimated by sampling about this many rows per ``IN_TASK_ROWS`` rows.
_PROBE_ROW_COUNT = 100


def column_types(df: DataFrame) -> DataFrame:
    """Return the ``column_name`` and ``data_type`` of every column."""
    return literal_table(
        df.sparkSession,
        [{"column_name": name, "data_type": dtype} for name, dtype in df.dtypes],
    )


def profile_table(
    df: DataFrame, measures: Sequence[str], series: Sequence[str] = ()
) -> DataFrame:
    """Return one row with the counts of rows, columns, duplicate rows and incomplete rows.

    Duplicates are detected across all columns. ``series`` optionally names columns whose values
    repeat across many rows; those values are then shuffled once per series.
    """
    normalized = nan_to_null(df)
    if series:
        normalized = _with_salt(normalized, series)
        series = [*series, "_slice"]
    distinct_rows = aggregate_packed(
        normalized, normalized.columns, series, [F.count("*").alias("_copies")]
    )
    all_measures_null = F.coalesce(*measures).isNull()
    stats = distinct_rows.agg(
        total("_copies").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        total(F.col("_copies") - 1).alias("duplicate_rows"),
        sum_where(~all_not_null(df.columns), "_copies").alias("rows_any_missing"),
        sum_where(all_measures_null, "_copies").alias("rows_all_measures_missing"),
    )
    if not series:
        return stats
    with short_rows(df.sparkSession):
        return materialize(stats)


def _with_salt(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add a ``_slice`` salt to split series too large for one task. Duplicates get the same salt."""
    join_key = {"_series": F.xxhash64(*series)}
    sampled = (
        df.select(*series)
        .sample(_PROBE_ROW_COUNT / IN_TASK_ROWS, SEED)
        .withColumns(join_key)
    )
    salt_counts = sampled.groupBy("_series").agg(
        F.ceil(F.count("*") / _PROBE_ROW_COUNT).alias("_slices")
    )
    skewed_series = materialize(salt_counts.filter(F.col("_slices") > 1))
    joined = lookup_join(
        df, broadcast_if_small(skewed_series, skewed_series.count()), join_key
    )
    return joined.select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), "_slices").alias("_slice")
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return the count and percentage of null or NaN values in each column."""
    counts = nan_to_null(df).select(
        explode_records(
            {
                "column_name": name,
                "n_rows": F.count("*"),
                "n_missing": F.count_if(F.isnull(name)),
            }
            for name in df.columns
        )
    )
    return counts.withColumn("pct_missing", percent("n_missing", "n_rows"))


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``count`` for columns of one type, including nulls.

    Each column is counted in a separate scan. Columnar files are still read only once, and
    rows are not exploded before aggregation.
    """
    return union_all(
        df.groupBy(F.col(name).alias("value"))
        .count()
        .select(F.lit(name).alias("column_name"), "value", "count")
        for name in columns
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return one row per numeric column with the moments and exact quantiles of its finite values."""
    numeric_df = df.select(
        [finite_or_null(F.col(name).cast("double")).alias(name) for name in columns]
    )
    describe = partial(
        describe_column, numeric_df, quantiles=quantiles, n_rows=df.count()
    )
    summaries = run_concurrently(
        df.sparkSession, [partial(describe, name) for name in columns]
    )
    return union_tagged("column_name", dict(zip(columns, summaries)))


def frequent_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return each column's ``k`` most frequent values and its exact distinct count."""
    string_df = df.select([F.col(name).cast("string") for name in columns])
    frequencies = materialize(
        value_frequencies(string_df, columns).withColumnRenamed("count", "n")
    )
    order = [F.desc("n"), F.asc_nulls_last("value")]
    cardinality = frequencies.groupBy("column_name").agg(
        F.count("value").alias("n_distinct")
    )
    top_k = lookup_join(
        top_k_per_group(frequencies, k, order, ["column_name"]),
        cardinality,
        ["column_name"],
    )
    return top_k.select("column_name", "place", "value", "n", "n_distinct")


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count a column's finite values in equal-width bins; the last bin includes its upper bound.

    Empty bins are included. A constant column gets a range of width 1 around its value.
    """
    values = df.select(F.col(column).cast("double").alias("value")).filter(
        is_finite("value")
    )
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, n_output_bins = 0.0, 1.0, 0
    else:
        low, high, n_output_bins = (
            (low, high, bins) if low < high else (low - 0.5, high + 0.5, bins)
        )

    bin_index = F.floor((F.col("value") - low) * bins / (high - low))
    binned = values.select(
        F.least(bin_index, F.lit(bins - 1)).alias("bin"), F.lit(1).alias("n")
    )
    zero_counts = df.sparkSession.range(n_output_bins, numPartitions=1).select(
        "id", F.lit(0)
    )
    return (
        binned.union(zero_counts)
        .groupBy(F.col("bin").cast("int").alias("bin"))
        .agg(F.sum("n").alias("n"))
        .select(
            F.lit(column).alias("column_name"),
            "bin",
            (low + F.col("bin") * (high - low) / bins).alias("bin_low"),
            (low + (F.col("bin") + 1) * (high - low) / bins).alias("bin_high"),
            "n",
        )
    )
