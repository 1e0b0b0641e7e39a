"""Ranks, running totals and top-k lists over groups of any size.

A window function processes each group in a single task. These operators instead range-partition
the rows, process each partition independently, and add an offset from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.operators.joins import lookup_join
from tilth.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# The maximum known group size to process in a single task.
IN_TASK_ROWS = 100_000

_RANGE_COLUMN = "_range"
_TOP_K_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    max_group_size: int | None = None,
) -> DataFrame:
    """Add each expression's cumulative sum within the group, including the current row.

    ``order_by`` must have no ties within a group. Pass ``max_group_size`` if it is known, so that
    small groups can skip range partitioning.
    """
    if max_group_size is not None and max_group_size <= IN_TASK_ROWS:
        return df.withColumns(_window_running_totals(group_cols, order_by, totals))
    # Range boundaries are sampled, so materialize the result to keep both reads consistent.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )
    sums = _window_running_totals([*group_cols, _RANGE_COLUMN], order_by, totals)
    if len(partitioned_df.inputFiles()) > 1:
        # Only a partition's first group can need an offset: at most one row each to broadcast.
        offsets_df = F.broadcast(
            _compute_range_offsets(partitioned_df, group_cols, totals)
        )
        partitioned_df = lookup_join(
            partitioned_df, offsets_df, [*group_cols, _RANGE_COLUMN], match_nulls=True
        )
        sums = {
            name: F.coalesce(name, F.lit(0)) + local_sum
            for name, local_sum in sums.items()
        }
    return partitioned_df.withColumns(sums).drop(_RANGE_COLUMN)


def with_row_numbers(
    df: DataFrame, output_col: str, order_by: SortOrder, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number within each group. ``order_by`` must have no ties."""
    return with_running_totals(df, {output_col: F.lit(1)}, order_by, group_cols)


def with_lag(
    df: DataFrame,
    output_col: str,
    input_col: str,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the previous row's ``input_col`` value within each group, or null for the first row."""
    numbered_df = with_row_numbers(df, "_position", order_by, group_cols)
    lagged_df = numbered_df.select(
        *group_cols,
        (F.col("_position") + 1).alias("_position"),
        F.col(input_col).alias(output_col),
    )
    return lookup_join(
        numbered_df, lagged_df, [*group_cols, "_position"], match_nulls=True
    ).drop("_position")


def top_k_per_group(
    df: DataFrame,
    k: int,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based int rank in ``rank_col``."""
    if k <= int(df.sparkSession.conf.get(_TOP_K_SETTING)):
        # Up to this threshold, Spark keeps only each task's top rows before the shuffle.
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked_df = df.withColumn(rank_col, F.row_number().over(window))
    else:
        ranked_df = with_row_numbers(df, rank_col, order_by, group_cols)
    return ranked_df.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def with_top_k_rank(
    df: DataFrame,
    rank_col: str,
    k: int,
    order_by: SortOrder,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    among: Column | None = None,
) -> DataFrame:
    """Rank the top ``k`` rows of each group, keeping all other rows with a null ``rank_col``.

    ``key_cols`` identifies a row within its group, and ``among`` filters the rows to be ranked.
    """
    candidates_df = df if among is None else df.filter(among)
    top_k_df = top_k_per_group(candidates_df, k, order_by, group_cols, rank_col).select(
        *group_cols, *key_cols, rank_col
    )
    return lookup_join(df, top_k_df, [*group_cols, *key_cols], match_nulls=True)


def _window_running_totals(
    partition_cols: Sequence[str], order_by: SortOrder, totals: Mapping[str, Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        name: F.coalesce(F.sum(value).over(frame), F.lit(0))
        for name, value in totals.items()
    }


def _compute_range_offsets(
    partitioned_df: DataFrame, group_cols: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Return each group's totals over preceding partitions, for every partition after its first."""
    sums = [F.sum(value).alias(name) for name, value in totals.items()]
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {name: F.sum(name).over(preceding) for name in totals}
    return (
        partitioned_df.groupBy(*group_cols, _RANGE_COLUMN)
        .agg(*sums)
        .withColumns({**offsets, "_continues": F.count("*").over(preceding) > 0})
        .filter("_continues")
        .drop("_continues")
    )
