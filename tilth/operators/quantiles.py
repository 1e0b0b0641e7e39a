"""Exact, linearly interpolated quantiles without holding a large group in one task."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.aggregates import moments, total
from tilth.functions.numbers import holds
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.ordering import IN_TASK_ROWS, with_running_totals
from tilth.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MEDIAN = {"median": 0.5}

# Values are binned by this many significant bits, giving 2,048 bins per power of two.
_BIN_BITS = 12
_MAX_BINNED_VALUE = 1e290


def describe_groups(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    in_task_rows: int = IN_TASK_ROWS,
) -> DataFrame:
    """Return ``n``, mean, sample standard deviation, min, max and quantiles of ``column`` per group.

    Nulls are ignored. The input is scanned once: each task collects its values into one array per
    group, and the result is materialized. Groups of up to ``in_task_rows`` values are then sorted
    in a single task, while larger groups use a distributed algorithm.
    """
    # Put the hash first because it is far cheaper to sort by than the keys.
    partition_groups = rows.groupBy(F.xxhash64(*keys), *keys, F.spark_partition_id())
    packed = partition_groups.agg(F.collect_list(column).alias("_values"))
    packed = materialize(
        packed.select(*keys, "_values", F.size("_values").alias("_size"))
    )
    sizes = packed.groupBy(*keys).agg(F.sum("_size").alias("_size"))
    large_keys = sizes.filter(F.col("_size") > in_task_rows).select(*keys)
    if large_keys.isEmpty():
        return _describe_small_groups(packed, keys, quantiles)
    large_keys = materialize(large_keys)
    small_groups = lookup_join(packed, large_keys, keys, "left_anti", match_nulls=True)
    large_groups = lookup_join(packed, large_keys, keys, "left_semi", match_nulls=True)
    large_groups = large_groups.select(*keys, F.explode("_values").alias(column))
    large_stats = _describe_large_groups(large_groups, keys, column, quantiles)
    return _describe_small_groups(small_groups, keys, quantiles).unionByName(
        large_stats
    )


def describe_column(
    rows: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row of ``describe_groups`` statistics for a whole column of ``n_rows`` rows."""
    if (rows.count() if n_rows is None else n_rows) > IN_TASK_ROWS:
        return _describe_large_groups(rows, [], column, quantiles)
    stats = rows.agg(*moments(column), _sorted(column)).select(
        "*", *_quantile_columns(quantiles)
    )
    return _select_summary_columns(stats, [], quantiles)


def _sorted(column: str) -> Column:
    return F.sort_array(F.collect_list(column)).alias("_sorted")


def _quantile_columns(quantiles: Mapping[str, float]) -> list[Column]:
    def quantile(q: float) -> Column:
        position = q * (F.size("_sorted") - 1)
        lower, upper = (
            F.get("_sorted", index.cast("int")) for index in _floor_and_ceil(position)
        )
        return _interpolate(lower, upper, position)

    return [quantile(q).alias(name) for name, q in quantiles.items()]


def _select_summary_columns(
    stats: DataFrame, keys: Sequence[str], names: Iterable[str]
) -> DataFrame:
    return stats.select(
        *keys, "n", "mean_value", "std_value", "min_value", *names, "max_value"
    )


def _describe_small_groups(
    packed: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    values = F.sort_array(F.flatten(F.collect_list("_values")))
    n = F.col("n")
    mean = F.col("mean_value")
    zero = F.lit(0.0)
    sum_of_squares = F.aggregate(
        "_sorted", zero, lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return (
        packed.groupBy(*keys)
        .agg(values.alias("_sorted"), F.sum("_size").alias("n"))
        .withColumn(
            "mean_value",
            F.try_divide(F.aggregate("_sorted", zero, lambda acc, x: acc + x), n),
        )
        .select(
            *keys,
            n,
            mean,
            F.when(n > 1, F.sqrt(sum_of_squares / (n - 1))).alias("std_value"),
            F.array_min("_sorted").alias("min_value"),
            *_quantile_columns(quantiles),
            F.array_max("_sorted").alias("max_value"),
        )
    )


def _describe_large_groups(
    rows: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Aggregate values into narrow bins, then sort only the few bins that contain a quantile."""
    value = F.col(column)
    count = F.col("count")
    start = F.col("start")
    binned = rows.select(*keys, value.alias("value"), _round_to_bin(value).alias("bin"))
    bins = materialize(_summarise_bins(binned, keys))
    positions = {name: q * (F.col("group_size") - 1) for name, q in quantiles.items()}

    def bin_contains(index: Column) -> Column:
        return (start <= index) & (index < start + count)

    in_bin = [
        bin_contains(index)
        for position in positions.values()
        for index in _floor_and_ceil(position)
    ]
    needs_split = holds(F.greatest(*in_bin) & (F.col("low") < F.col("high")))
    refined_bins = bins.filter(~needs_split).unionByName(
        _split_bins(bins.filter(needs_split), binned, keys)
    )

    def quantile(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(bin_contains(index), F.col("low")))
            for index in _floor_and_ceil(position)
        )
        return _interpolate(lower, upper, F.max(position))

    sum_of_squares = F.sum(
        count * (F.col("variance") + (F.col("mean") - F.col("group_mean")) ** 2)
    )
    return refined_bins.groupBy(*keys).agg(
        total(count).alias("n"),
        F.max("group_mean").alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(count) - 1)).alias("std_value"),
        F.min("low").alias("min_value"),
        *[quantile(position).alias(name) for name, position in positions.items()],
        F.max("high").alias("max_value"),
    )


def _round_to_bin(value: Column) -> Column:
    """Round to ``_BIN_BITS`` significant bits using Veltkamp splitting, which preserves order."""
    clamped = F.when(
        F.abs(value) > _MAX_BINNED_VALUE, F.signum(value) * _MAX_BINNED_VALUE
    )
    value = clamped.otherwise(value)
    scaled = value * (2.0 ** (sys.float_info.mant_dig - _BIN_BITS) + 1)
    return scaled - (scaled - value)


def _summarise_bins(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each bin's moments, range and start offset within its sorted group."""
    bins = binned.groupBy(*keys, "bin").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window = Window.partitionBy(*keys)
    count = F.col("count")
    group_size = F.sum(count).over(window)
    return bins.withColumns(
        {
            "start": F.sum(count).over(window.orderBy("bin")) - count,
            "group_size": group_size,
            "group_mean": F.try_divide(
                F.sum(count * F.col("mean")).over(window), group_size
            ),
        }
    )


def _split_bins(bins: DataFrame, binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each bin into one row per distinct value. This requires a second scan of the input."""
    n_bins, max_bin_size = bins.agg(F.count("*"), F.max("count")).first()
    if n_bins == 0:
        return bins
    bin_key = [*keys, "bin"]
    bin_lookup = broadcast_if_small(
        bins.select(*bin_key, "start", "group_size", "group_mean"), n_bins
    )
    matched = lookup_join(binned, bin_lookup, bin_key, "inner", match_nulls=True)
    value_counts = matched.groupBy(*matched.columns).count()
    count = F.col("count")
    value = F.col("value")
    cumulative = with_running_totals(
        value_counts, {"end": count}, ["value"], bin_key, max_bin_size
    )
    value_stats = {"mean": value, "variance": F.lit(0.0), "low": value, "high": value}
    start = F.col("start") + F.col("end") - count
    return cumulative.withColumns({**value_stats, "start": start}).select(bins.columns)


def _floor_and_ceil(position: Column) -> tuple[Column, Column]:
    return F.floor(position), F.ceil(position)


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    fraction = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
