"""Run vectorised code on size-bounded Arrow chunks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tilth.llm.arrays import make_list_array, lengths_to_offsets, is_run_start
from tilth.llm.columns import columns_except

MB = 1 << 20

# Per-row overhead added to the text size, so chunks of very short texts are also bounded.
_ROW_BYTES = 16

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * MB


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into slices that exceed ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    chunk_starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches so that each holds about ``chunk_bytes`` of ``column``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_chunk_slices(batch[column], chunk_bytes):
            chunk = batch[row_slice]
            if buffer and buffered_bytes + chunk.nbytes > chunk_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table],
    schema: str,
    column: str = "text",
    chunk_bytes: int = 4 * MB,
) -> DataFrame:
    """Apply ``func`` to each chunk and cast the result to ``schema``."""
    _set_default_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, column, chunk_bytes):
            yield from pa.table(func(chunk)).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group and cast the result to ``schema``. Groups must fit in memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return func(group).select(arrow_schema.names).cast(arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    *inputs: Column | str,
    chunk_bytes: int = 2 * MB,
) -> DataFrame:
    """Add or replace the columns in ``schema`` without a shuffle.

    ``func`` receives the inputs in chunks and returns one struct per row. Chunks are sized by the
    first input, which must be a text column. Columns not in ``inputs`` stay in the JVM.
    """
    _set_default_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[column[row_slice] for column in columns]).cast(arrow_type)
            for row_slice in iter_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Wrap the UDF in a generator so it runs once per row even if a later filter uses its result.
    return df.select(
        *columns_except(df, *return_type.names),
        F.inline(F.array(process_batch(*inputs))),
    )


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack small records into one row of lists per ``bucket`` to reduce shuffle overhead."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    starts = np.flatnonzero(is_run_start(buckets))
    offsets = np.append(starts, len(order))
    packed = {
        name: make_list_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.table({"bucket": buckets[starts], **packed})


def flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten the named list columns into NumPy arrays."""
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _set_default_batch_size(spark: SparkSession) -> None:
    """Lower Spark's 64 MB Arrow batch size unless configured, as each task holds several copies."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
