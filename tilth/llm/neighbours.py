"""Nearest-neighbour search by inner product, using a block matrix join on 8-bit quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile. Each
tile multiplies the quantised vectors to get lower and upper bounds on the exact inner products. A
candidate is pruned if its upper bound is below the query's k-th largest lower bound. The remaining
candidates are rescored in double precision, and the per-tile results are merged with a heap.
Pruning never drops a true neighbour, so recall is 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tilth.llm.arrays import make_list_array, lengths_to_offsets, concat_ranges
from tilth.llm.batches import map_groups
from tilth.sources.scratch import materialize

_NEIGHBOUR_LISTS_SCHEMA = "query_id long, vec_id array<long>, score array<double>"
_MAX_CELLS_PER_BATCH = 1 << 19
_MAX_QUANTISED_CODE = 127

# Added to each quantisation error, in code units. Far exceeds the bounds' floating-point error.
_BOUND_TOLERANCE = 1e-6


class QuantisedVectors(NamedTuple):
    """Vectors as ``scales * (codes + e)``, with the code norms and upper bounds on the norms of e."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_values: int = 1 << 20
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product
    of the original vectors. Ties go to the smaller id, and a query never matches its own id.

    A row is skipped if its id is null, or its vector is null, empty, all zeros or has a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate candidates are
    listed separately. Queries with the same id share one result list, and identical queries are
    deduplicated. Each block holds about ``block_values`` components, regardless of the vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = materialize(
        _filter_valid_vectors(queries).distinct()
    ), _filter_valid_vectors(candidates)
    n_query_blocks, n_candidate_blocks = (
        (df.agg(F.sum("width")).first()[0] or 0) // block_values + 1
        for df in (queries, candidates)
    )
    tiled = _replicate_to_tiles(
        queries, "query_block", n_query_blocks, "block", n_candidate_blocks
    ).unionByName(
        _replicate_to_tiles(
            candidates, "block", n_candidate_blocks, "query_block", n_query_blocks
        )
    )
    tile_results = map_groups(
        tiled,
        ["width", "query_block", "block"],
        partial(_search_tile, k=k),
        _NEIGHBOUR_LISTS_SCHEMA,
    )
    merge = partial(_merge_top_k, k=k, layout=to_arrow_schema(tile_results.schema))
    top_k = (
        tile_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, _NEIGHBOUR_LISTS_SCHEMA)
    )
    exploded = top_k.select("query_id", F.posexplode(F.arrays_zip("vec_id", "score")))
    return exploded.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise non-zero vectors to 8 bits with a per-vector scale."""
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * _MAX_QUANTISED_CODE
    codes = np.rint(scaled)
    code_norms = np.linalg.norm(codes, axis=1)
    error_norms = np.linalg.norm(scaled - codes, axis=1)
    return QuantisedVectors(
        codes.astype(np.int8),
        max_abs / _MAX_QUANTISED_CODE,
        code_norms,
        error_norms + _BOUND_TOLERANCE,
    )


def inner_product_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (lower, upper) inner product bounds for each batch of left rows against all right rows.

    Bounds are in units of the left vector's scale. By Cauchy-Schwarz, (a + e)(b + f) differs from
    ab by at most |e| (|b| + |f|) + |a| |f|.
    """
    # BLAS has no 8-bit matrix multiply, but floats represent these integer sums exactly.
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_CODE**2 < 1 << 24
        else np.float64
    )
    right_transposed = right.codes.T.astype(dtype)
    right_norms = np.stack([right.lengths + right.errors, right.errors]) * right.scales
    batch_size = max(_MAX_CELLS_PER_BATCH // len(right.codes), 1)
    for offset in range(0, len(left.codes), batch_size):
        rows = slice(offset, offset + batch_size)
        estimates = (left.codes[rows].astype(dtype) @ right_transposed) * right.scales
        margins = np.column_stack([left.errors[rows], left.lengths[rows]]) @ right_norms
        yield estimates - margins, estimates + margins


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return (
        df.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
        .where(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("vector", lambda value: value != 0)
        )
        .withColumn("width", F.size("vector"))
    )


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash rows into blocks and replicate them for each block on the other side of the join."""
    return df.select(
        "*",
        F.lit(block_col == "query_block").alias("is_query"),
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks)).alias(block_col),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other_blocks - 1))).alias(
            other_block_col
        ),
    )


def _to_ids_and_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(table["vector"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), width)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return one row per query with its top ``k`` candidates in the tile, as sorted lists."""
    width = tile["width"][0].as_py()
    query_ids, queries = _to_ids_and_matrix(tile.filter(tile["is_query"]), width)
    candidate_ids, candidates = _to_ids_and_matrix(
        tile.filter(pc.invert(tile["is_query"])), width
    )
    if not len(query_ids) or not len(candidate_ids):
        return pa.table({"query_id": [], "vec_id": [], "score": []})
    results, offset = [], 0
    for lower, upper in inner_product_bounds(quantise(queries), quantise(candidates)):
        rows = slice(offset, offset + len(lower))
        offset = offset + len(lower)
        ids_differ = query_ids[rows, None] != candidate_ids
        lower[~ids_differ] = -np.inf
        kth = max(len(candidate_ids) - k, 0)
        lower.partition(kth, axis=1)
        query_idx, candidate_idx = np.nonzero(
            (upper >= lower[:, kth, None]) & ids_differ
        )
        shortlist_sizes = np.bincount(query_idx, minlength=len(lower))
        starts, n_neighbours = lengths_to_offsets(shortlist_sizes)[:-1], np.minimum(
            shortlist_sizes, k
        )
        shortlists = zip(queries[rows], np.split(candidate_idx, starts[1:]))
        scores = np.concatenate(
            [(candidates[indices] * query).sum(axis=1) for query, indices in shortlists]
        )
        top_k_idx = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))[
            concat_ranges(starts, n_neighbours)
        ]
        columns = [
            make_list_array(values[top_k_idx], lengths_to_offsets(n_neighbours))
            for values in (candidate_ids[candidate_idx], scores)
        ]
        results.append(
            pa.table([query_ids[rows], *columns], ["query_id", "vec_id", "score"])
        )
    return pa.concat_tables(results)


def _merge_top_k(
    batches: Iterable[pa.RecordBatch], k: int, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge each query's results with a heap of size ``k``. A query's rows must be contiguous."""

    def merge_query_results(query_id: int, rows: Iterable[dict]) -> dict:
        heap = []
        for row in rows:
            for score, vec_id in zip(row["score"], row["vec_id"]):
                entry = score, -vec_id
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif heapq.heappushpop(heap, entry) is entry:
                    break
        heap.sort(reverse=True)
        vec_ids = [-entry[1] for entry in heap]
        scores = [entry[0] for entry in heap]
        return {"query_id": query_id, "vec_id": vec_ids, "score": scores}

    rows = (row for batch in batches for row in batch.to_pylist())
    results = (
        merge_query_results(*group) for group in groupby(rows, itemgetter("query_id"))
    )
    while output_rows := list(islice(results, 1024)):
        yield pa.RecordBatch.from_pylist(output_rows, layout)
