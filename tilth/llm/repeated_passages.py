"""Exact substring deduplication across documents, using one suffix array per shard.

A suffix array only finds duplicates within its shard, so all occurrences of a window (a substring
of the minimum length) must be co-located:

1. ``anchors`` finds candidate passages and gives all occurrences of a window the same partition
   key, ``home``.
2. Keys are hashed to shards. Each shard builds its suffix array by induced sorting. Consecutive
   suffixes with a long enough common prefix are occurrences of the same window.
3. A hot key that exceeds the shard size is split. Each part resolves its local duplicates and emits
   only the earliest occurrence of each window for comparison across parts.

Hashes are only used for partitioning. Matching compares the actual bytes, so the result is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm.anchors import find_shared_anchor_spans
from tilth.llm.arrays import (
    from_bytes,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
    run_starts_and_lengths,
    make_struct_array,
    to_bytes,
)
from tilth.llm.batches import MB, map_groups, with_computed_columns
from tilth.llm.columns import text_column
from tilth.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from tilth.llm.spans import remove_spans
from tilth.operators.joins import lookup_join
from tilth.sources.scratch import materialize

# Per-location overhead added to the passage length, so short passages cannot overfill a shard with rows.
_LOCATION_BYTES = 128
_NO_DOCUMENT = np.iinfo(np.int64).max
_MATCH_SCHEMA = "doc_id long, text_key long, start long, end long, unsettled binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = MB, hot_runs: int = 4096
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that occur in a document with a smaller ``doc_id``.

    Matching runs on the UTF-8 bytes of the original texts and never crosses document boundaries.
    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (half-open) and the remaining bytes in ``kept``. Removal may split a multi-byte
    character.

    Null text is treated as empty. Repeats within a text, or between rows with the same id, are
    kept. Rows with a null id are excluded from matching and keep their text. Other columns are
    ignored. ``shard_bytes`` and ``hot_runs`` control task size and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_column().cast("binary").alias("text")
    )
    locations = _with_shards(
        materialize(find_shared_anchor_spans(texts, min_bytes, hot_runs)), shard_bytes
    )
    matches = map_groups(
        _extract_passages(texts, locations),
        ["shard", "split_home"],
        partial(_find_repeats, width=min_bytes),
        _MATCH_SCHEMA,
    )
    spans = (
        _resolve_repeats(matches)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("text_key", "start", "end")).alias("spans"))
    )
    texts_with_spans = lookup_join(texts, spans, ["doc_id"]).select(
        "*", F.explode(F.array(F.xxhash64("text"))).alias("text_key")
    )
    matching_spans = F.filter(
        "spans", lambda span: span["text_key"] == F.col("text_key")
    )
    return with_computed_columns(
        texts_with_spans, _remove_repeated_spans, _RESULT_SCHEMA, "text", matching_spans
    ).drop("text", "text_key")


def _with_shards(locations: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``shard``, and set ``split_home`` for hot keys that need several dedicated shards."""
    total_bytes = F.sum(F.col("length") + _LOCATION_BYTES)
    n_shards = (locations.agg(total_bytes).first()[0] or 0) // shard_bytes + 1
    part_counts = locations.groupBy("home").agg(
        F.ceil(total_bytes / shard_bytes).alias("n_parts")
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("n_parts"))
    return lookup_join(
        locations, materialize(part_counts.filter("n_parts > 1")), ["home"]
    ).select(
        "doc_id",
        "start",
        "length",
        F.coalesce(salt, F.pmod(F.xxhash64("home"), F.lit(n_shards))).alias("shard"),
        F.when(salt.isNotNull(), F.col("home")).alias("split_home"),
    )


def _extract_passages(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Extract the bytes at each location. ``text_key`` distinguishes texts that share an id."""
    location = F.struct("start", "length", "shard", "split_home")
    locations_by_doc = locations.groupBy("doc_id").agg(
        F.collect_list(location).alias("places")
    )
    return (
        lookup_join(texts, locations_by_doc, ["doc_id"], "inner", match_nulls=True)
        .withColumn("text_key", F.xxhash64("text"))
        .select("doc_id", "text", "text_key", F.inline("places"))
        .withColumn("text", F.substring("text", F.col("start") + 1, F.col("length")))
        .drop("length")
    )


def _resolve_repeats(matches: DataFrame) -> DataFrame:
    """Return the repeats found within shards, plus those across the shards of a split hot key."""
    is_repeat = F.col("unsettled").isNull()
    window_spec = Window.partitionBy("unsettled", F.when(is_repeat, F.col("doc_id")))
    with_first_doc = matches.withColumn("first_doc", F.min("doc_id").over(window_spec))
    return with_first_doc.filter(is_repeat | (F.col("doc_id") > F.col("first_doc")))


def _min_doc_id_per_position(
    data: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """For each position, return the minimum doc id among positions with the same next ``width`` bytes."""
    suffix_array = build_suffix_array(data)
    run_starts, run_lengths = run_starts_and_lengths(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < width
    )
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[suffix_array] = np.repeat(
        np.minimum.reduceat(doc_ids[suffix_array], run_starts), run_lengths
    )
    return min_doc_ids


def _find_repeats(shard: pa.Table, width: int) -> pa.Table:
    """Return a shard's repeated spans, plus its unresolved windows if it belongs to a split key."""
    doc_ids = shard["doc_id"].to_numpy()
    passage_starts = shard["start"].to_numpy()
    encoded = shard["text"].combine_chunks().dictionary_encode()
    passage_ids, (data, offsets) = encoded.indices.to_numpy(), to_bytes(
        encoded.dictionary
    )
    n_windows = np.maximum(np.diff(offsets) - width + 1, 0)

    # Identical passages are indexed once, under their minimum doc id.
    passage_doc_ids = np.full(len(n_windows), _NO_DOCUMENT)
    np.minimum.at(passage_doc_ids, passage_ids, doc_ids)
    position_doc_ids = np.full(len(data), _NO_DOCUMENT)
    position_doc_ids[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        passage_doc_ids, n_windows
    )
    min_doc_ids = _min_doc_id_per_position(data, position_doc_ids, width)

    row_idx = lengths_to_row_indices(n_windows[passage_ids])
    positions = concat_ranges(offsets[passage_ids], n_windows[passage_ids])
    is_repeat = min_doc_ids[positions] < doc_ids[row_idx]

    def build_matches(
        window_idx: np.ndarray, counts: np.ndarray | int, unresolved: pa.Array
    ) -> pa.Table:
        rows = row_idx[window_idx]
        starts = (
            passage_starts[rows] + positions[window_idx] - offsets[passage_ids[rows]]
        )
        keys = {"doc_id": doc_ids[rows], "text_key": shard["text_key"].take(rows)}
        ends = starts + counts + width - 1
        return pa.table({**keys, "start": starts, "end": ends, "unsettled": unresolved})

    run_starts, run_lengths = run_starts_and_lengths(is_run_start(row_idx, is_repeat))
    run_starts, run_lengths = (
        run_starts[is_repeat[run_starts]],
        run_lengths[is_repeat[run_starts]],
    )
    matches = build_matches(
        run_starts, run_lengths, pa.nulls(len(run_starts), pa.large_binary())
    )
    if not shard["split_home"][0].is_valid:
        return matches
    unresolved_idx = np.flatnonzero(~is_repeat)
    padded = np.append(data, np.zeros(width, np.uint8))
    window_bytes = np.lib.stride_tricks.sliding_window_view(padded, width)[
        positions[unresolved_idx]
    ]
    unresolved = from_bytes(
        window_bytes.ravel(), np.arange(len(unresolved_idx) + 1) * width
    )
    return pa.concat_tables([matches, build_matches(unresolved_idx, 1, unresolved)])


def _remove_repeated_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    result = remove_spans(texts, spans)
    return make_struct_array(
        n_bytes=result.n_bytes,
        n_removed=result.n_removed,
        spans=result.spans,
        kept=result.kept,
    )
