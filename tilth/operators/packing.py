"""Time series shuffles that send each series key once instead of once per row.

A reading takes three bytes in Parquet but over a hundred as a row, nearly all of them for the key.
Each task therefore packs bounded chunks of rows into one row of arrays (a "pack") per series. Spark
shuffles and sorts the packs, and each series' packs are merged before being exploded, so no task
holds all its days in a hash table. Row order and file layout affect only the shuffle size, never
the result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 250_000

# Packs are so compact that Spark's own partition sizing would overload a task once they are exploded.
_STORED_BYTES_PER_TASK = 2 << 20
_MIN_STORED_BYTES = 256 << 10
_UNKNOWN_SIZE, _MAX_TASKS = 1 << 50, 100_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED = 2**31 - 1

# For the shuffle, ``time`` is encoded as a small day offset from a per-pack start timestamp.
_TIME, _START = "time", "_start"
_DAY_MICROS, _MAX_DAYS = 86_400_000_000, 1 << 15


@contextmanager
def short_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, unless the session sets a byte limit.

    Otherwise Spark checks the batch size after every row, which dominates the cost for narrow rows.
    """
    is_unset = spark.conf.get(_BATCH_SETTING, None) is None
    if is_unset:
        spark.conf.set(_BATCH_SETTING, _UNLIMITED)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_BATCH_SETTING)


def repartition_packed(
    rows: DataFrame,
    keys: Sequence[str],
    shared_cols: Sequence[str] = (),
    streaks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` and sort each key's rows by ``time`` and ``shared_cols``.

    ``shared_cols`` are columns that rarely vary within a key. Each entry in ``streaks`` adds a
    running count of the key's consecutive rows that meet its condition.
    """
    series, streaks = [*keys, *shared_cols], dict(streaks or {})
    flagged = rows.withColumns(streaks)
    shuffled = (
        _pack(flagged, series)
        .repartition(_estimate_partition_count(rows), *keys)
        .sortWithinPartitions(*series)
        .withColumns({name: F.col(name).cast("array<long>") for name in streaks})
    )
    merge = partial(_order_packs, keys=list(keys), streaks=list(streaks))
    return _merge_packs(shuffled, keys, series, merge).select(flagged.columns)


def aggregate_packed(
    rows: DataFrame,
    keys: Sequence[str],
    series: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*agg_exprs)``, packing by the often repeated ``series`` keys."""
    if not series:
        return rows.groupBy(*keys).agg(*agg_exprs)
    packs = _pack(rows, series)
    packs = packs.withColumn("_task", _series_hash(packs, series))
    shuffled = _unpack(
        packs.repartition(_estimate_partition_count(rows), "_task"), [*series, "_task"]
    )
    return shuffled.groupBy("_task", *keys).agg(*agg_exprs).drop("_task")


def sums_and_counts(
    rows: DataFrame,
    keys: Sequence[str],
    series: Sequence[str],
    folder: Column | None = None,
    n_folders: int = 1,
) -> DataFrame:
    """Return ``<column>_sum`` and ``<column>_n`` per ``keys`` for the other columns (all doubles).

    Rows are pre-aggregated map-side, so a repeated key is shuffled once per chunk. If the output
    is partitioned by ``folder`` into about ``n_folders`` directories, each task gets only a few.
    """
    measures = [name for name in rows.columns if name not in keys]
    packs = _pack(rows, series, measures)
    n_partitions = _estimate_partition_count(rows)
    shuffle_key = _series_hash(packs, series)
    if folder is not None:
        shuffle_key = F.xxhash64(
            folder, F.pmod(shuffle_key, F.lit(math.ceil(n_partitions / n_folders)))
        )
    pack_keys = [name for name in packs.columns if name in (*series, _START)]
    totals = [field.name for field in _total_fields(measures)]
    shuffled = packs.repartition(n_partitions, shuffle_key).sortWithinPartitions(
        *pack_keys
    )
    return _merge_packs(
        shuffled, pack_keys, series, partial(_sum_packs, totals=totals)
    ).select(*keys, *totals)


def _series_hash(packs: DataFrame, series: Sequence[str]) -> Column:
    # Each time of day has its own start timestamp, so a dense sub-daily series spreads across tasks.
    return F.xxhash64(*[name for name in packs.columns if name in (*series, _START)])


def _merge_packs(
    packs: DataFrame,
    keys: Sequence[str],
    series: Sequence[str],
    merge: Callable[..., pa.Table],
) -> DataFrame:
    """Merge each key's packs and explode them into rows. ``packs`` must be sorted by ``keys``."""
    output_template = packs
    if _START in packs.columns:
        output_template = packs.withColumn(_TIME, F.array(_START)).drop(_START)
    merge = partial(
        merge, series=[name for name in packs.columns if name in (*series, _START)]
    )
    merge_partition = partial(
        _merge_chunks, keys=list(keys), merge=merge, names=output_template.columns
    )
    return _unpack(packs.mapInArrow(merge_partition, output_template.schema), series)


def _estimate_partition_count(rows: DataFrame) -> int:
    """Derive a partition count from Spark's size estimate, falling back to the session setting."""
    spark = rows.sparkSession
    plan = rows._jdf.queryExecution().optimizedPlan()
    scans = plan.collectLeaves()
    scan_bytes = sum(
        int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    # Spark estimates a join as the product of its inputs, so cap the estimate at the bytes scanned.
    size_bytes = min(int(plan.stats().sizeInBytes()), scan_bytes)
    if size_bytes > _UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(
        math.ceil(size_bytes / _MIN_STORED_BYTES), spark.sparkContext.defaultParallelism
    )
    return min(
        max(2, parallelism, math.ceil(size_bytes / _STORED_BYTES_PER_TASK)), _MAX_TASKS
    )


def _total_fields(measures: Sequence[str]) -> list[StructField]:
    dtypes = {"sum": DoubleType(), "n": LongType()}
    return [
        StructField(f"{name}_{suffix}", dtype)
        for suffix, dtype in dtypes.items()
        for name in measures
    ]


def _pack(
    rows: DataFrame, series: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    fields = [
        field for field in rows.schema if field.name not in summed
    ] + _total_fields(summed)
    dtypes = {field.name: field.dataType for field in fields}
    if _TIME not in series and dtypes.get(_TIME) == TimestampNTZType():
        series = [*series, _START]
        dtypes = {**dtypes, _START: dtypes[_TIME], _TIME: ShortType()}
    schema = StructType()
    for name, dtype in dtypes.items():
        schema.add(name, dtype if name in series else ArrayType(dtype))
    pack_partition = partial(
        _pack_chunks, series=list(series), summed=list(summed), names=schema.names
    )
    return rows.mapInArrow(pack_partition, schema)


def _unpack(packs: DataFrame, series: Sequence[str]) -> DataFrame:
    first_col, *other_cols = [
        name for name in packs.columns if name not in (*series, _START)
    ]
    df = packs.select("*", F.posexplode(first_col).alias("_place", "_first"))
    values = {name: F.get(name, F.col("_place")) for name in other_cols}
    df = df.withColumns({first_col: F.col("_first"), **values}).drop("_place", "_first")
    if _START in packs.columns:
        return df.withColumn(_TIME, F.col(_START) + F.col(_TIME).cast("interval day"))
    return df


def _pack_chunks(
    batches: Iterable[pa.RecordBatch],
    series: list[str],
    summed: list[str],
    names: list[str],
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        chunk = _with_start(chunk) if _START in series else chunk
        packs, series_ids = _factorize_series(chunk.select(series))
        values = chunk.drop_columns(series).append_column(
            "_series", pa.array(series_ids)
        )
        values = _aggregate_measures(values, summed) if summed else values
        yield from _group_by_series(packs, values).select(
            names
        ).combine_chunks().to_batches()


def _group_by_series(packs: pa.Table, values: pa.Table) -> pa.Table:
    """Collect ``values`` into list columns on ``packs``, using ``_series`` as the pack index."""
    series_ids = values["_series"].to_numpy()
    values = values.drop_columns("_series").take(np.argsort(series_ids, kind="stable"))
    return _with_list_columns(
        packs, values, np.append(0, np.bincount(series_ids).cumsum())
    )


def _with_list_columns(
    packs: pa.Table, values: pa.Table, offsets: np.ndarray
) -> pa.Table:
    for name, column in zip(values.column_names, values.columns):
        list_array = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), column.combine_chunks()
        )
        packs = packs.append_column(name, list_array)
    return packs


def _flatten(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Flatten equal-length list columns, returning the values and their parent row indices."""
    values = pa.table(
        [pc.list_flatten(column) for column in table.columns], table.column_names
    )
    return values, np.repeat(
        np.arange(len(table)), pc.list_value_length(table[0]).to_numpy()
    )


def _merge_chunks(
    batches: Iterable[pa.RecordBatch],
    keys: list[str],
    merge: Callable[[pa.Table], pa.Table],
    names: list[str],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted packs chunk by chunk, carrying each chunk's last key over to the next chunk."""
    carryover = []
    for chunk in _iter_pack_chunks(batches):
        chunk = _with_times(chunk) if _START in chunk.column_names else chunk
        packs = merge(pa.concat_tables([*carryover, chunk]))
        packs = packs.select(chunk.column_names).cast(chunk.schema).combine_chunks()
        _, key_ids = _factorize_series(packs.select(keys))
        n_complete = int(np.argmax(key_ids == key_ids[-1]))
        carryover = [packs.slice(n_complete)]
        if n_complete:
            yield from packs.slice(0, n_complete).select(names).to_batches()
    for packs in carryover:
        yield from packs.select(names).to_batches()


def _iter_pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in filter(len, batches):
        list_array = next(
            column for column in batch.columns if pa.types.is_list(column.type)
        )
        chunk_ids = list_array.value_lengths().to_numpy().cumsum() // CHUNK_ROWS
        for start, end in pairwise(_run_offsets(chunk_ids)):
            yield pa.Table.from_batches([batch.slice(start, end - start)])


def _run_offsets(ids: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal IDs, followed by the end of the last run."""
    return np.flatnonzero(np.diff(ids, prepend=-1, append=-1))


def _sum_packs(packs: pa.Table, series: list[str], totals: list[str]) -> pa.Table:
    """Merge packs into one per series, summing the ``totals`` columns by key."""
    distinct_series, series_ids = _factorize_series(packs.select(series))
    values, pack_indices = _flatten(packs.drop_columns(series))
    keys = ["_series", *values.drop_columns(totals).column_names]
    groups = values.append_column("_series", [series_ids[pack_indices]]).group_by(
        keys, use_threads=False
    )
    sums = groups.aggregate([(name, "sum") for name in totals])
    merged = _group_by_series(
        distinct_series, sums.rename_columns({f"{name}_sum": name for name in totals})
    )
    return merged.take(series_ids[_run_offsets(series_ids)[:-1]])


def _order_packs(
    packs: pa.Table, series: list[str], keys: list[str], streaks: list[str]
) -> pa.Table:
    """Stable-sort each key's rows by time and compute streak lengths, splitting packs as needed."""
    values, pack_indices = _flatten(packs.drop_columns(series))
    _, key_ids = _factorize_series(packs.select(keys))
    key_ranks = np.cumsum(np.diff(key_ids, prepend=-1) != 0)[pack_indices]
    times = values[_TIME].to_numpy()
    order = np.lexsort((times.view(np.int64), key_ranks))
    values = values.take(order)
    pack_indices = pack_indices[order]
    positions = np.arange(len(order))
    key_starts = _run_offsets(key_ranks)[:-1]
    for name in streaks:
        streak_starts = np.where(
            values[name].fill_null(0).to_numpy() > 0, 0, positions + 1
        )
        streak_starts[key_starts] = np.maximum(streak_starts[key_starts], key_starts)
        streak_lengths = positions + 1 - np.maximum.accumulate(streak_starts)
        values = values.drop_columns(name).append_column(name, [streak_lengths])
    offsets = _run_offsets(pack_indices)
    return _with_list_columns(
        packs.select(series).take(pack_indices[offsets[:-1]]), values, offsets
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _factorize_series(keys: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct keys and each row's index into them, with one lookup per run of equal keys."""
    changes = [pc.not_equal(column[1:], column[:-1]) for column in keys.columns]
    is_run_start = np.append(
        True, reduce(pc.or_, changes).fill_null(True).to_numpy()
    ).astype(bool)
    runs = keys.filter(is_run_start)
    runs = runs.append_column("_run", pa.array(np.arange(len(runs))))
    groups = runs.group_by(keys.column_names, use_threads=False).aggregate(
        [("_run", "list")]
    )
    runs_by_key = groups["_run_list"].combine_chunks()
    key_ids = np.empty(len(runs), np.int32)
    key_ids[runs_by_key.flatten().to_numpy()] = (
        runs_by_key.value_parent_indices().to_numpy()
    )
    return groups.drop_columns("_run_list"), key_ids[is_run_start.cumsum() - 1]


def _aggregate_measures(rows: pa.Table, measures: list[str]) -> pa.Table:
    keys = [name for name in rows.column_names if name not in measures]
    aggregations = [(name, func) for func in ("sum", "count") for name in measures]
    totals = rows.group_by(keys, use_threads=False).aggregate(aggregations)
    return totals.rename_columns({f"{name}_count": f"{name}_n" for name in measures})


def _with_start(rows: pa.Table) -> pa.Table:
    micros = rows[_TIME].cast(pa.int64())
    days = pc.divide(micros, _DAY_MICROS)
    days = pc.subtract(days, pc.multiply(pc.divide(days, _MAX_DAYS), _MAX_DAYS))
    start = pc.subtract(micros, pc.multiply(days, _DAY_MICROS)).cast(rows[_TIME].type)
    rows = rows.drop_columns(_TIME).append_column(_TIME, days.cast(pa.int16()))
    return rows.append_column(_START, start)


def _with_times(packs: pa.Table) -> pa.Table:
    days, pack_indices = _flatten(packs.select([_TIME]))
    offset_micros = pc.multiply(days[_TIME].cast(pa.int64()), _DAY_MICROS)
    times = pc.add(
        packs[_START].cast(pa.int64()).take(pack_indices), offset_micros
    ).cast(packs[_START].type)
    return _with_list_columns(
        packs.drop_columns(_TIME), pa.table({_TIME: times}), _run_offsets(pack_indices)
    )
