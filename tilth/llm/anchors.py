"""Find candidate duplicate spans in a corpus and assign a key that co-locates their copies.

A window is a substring of the minimum duplicate length. Its anchor (minimizer) is the minimum hash
of its substrings of half that length. Identical windows have identical anchors, so a window whose
anchor appears in no other document cannot be a duplicate. Each remaining window gets its anchor's
``home``, a partition key identifying a page of the first document containing that anchor. Adjacent
windows usually share this key and are merged into one span.

Hash collisions can cause false positives, but never false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    is_run_start,
    concat_ranges,
    run_starts_and_lengths,
    to_bytes,
)
from tilth.llm.batches import (
    map_chunks,
    map_groups,
    pack_by_bucket,
    flatten_list_columns,
)
from tilth.llm.words import vocabulary_indices

# Spans and home pages are split at multiples of this size to distribute long texts across shards.
_PAGE_BYTES = 1 << 14
_RUNS_PER_BUCKET = 1_000_000
_HASH_BATCH_SIZE = 1 << 16
_HOT_IN_SAMPLE, _MAX_HOT_ANCHORS = 16, 250_000

_PACKED_RUNS_SCHEMA = "bucket long, doc_id array<long>, start array<int>, size array<short>, home array<int>"


def find_shared_anchor_spans(
    texts: DataFrame, width: int, hot_threshold: int
) -> DataFrame:
    """Return (doc_id, start, length, home) spans of binary ``texts`` that have a shared anchor.

    Runs of windows are shuffled by anchor to assign ``home``. Anchors with about ``hot_threshold``
    runs or more would skew that shuffle, so their ``home`` is precomputed from a sample and their
    runs are partitioned by page instead.
    """
    texts = texts.dropna()
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The anchor changes about four times per window length.
    n_buckets = 4 * n_bytes // (width * _RUNS_PER_BUCKET) + 1
    hot = _find_hot_anchors(texts, width, hot_threshold)
    find_runs = partial(_pack_runs, width=width, n_buckets=n_buckets, hot=hot)
    runs = map_chunks(texts, find_runs, f"{_PACKED_RUNS_SCHEMA}, anchor array<int>")
    shared = map_groups(
        runs,
        ["bucket"],
        partial(_find_shared_runs, n_buckets=n_buckets),
        _PACKED_RUNS_SCHEMA,
    )
    merge_runs = partial(_merge_adjacent_runs, width=width)
    return map_groups(
        shared, ["bucket"], merge_runs, "doc_id long, start int, length int, home int"
    )


def _find_hot_anchors(texts: DataFrame, width: int, hot_threshold: int) -> pa.Table:
    """Return a sample's most frequent anchors, each with one run's ``doc_id`` and ``start``."""
    sample_modulus = F.lit(max(hot_threshold // _HOT_IN_SAMPLE, 1))
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), sample_modulus) == 0)
    runs = map_chunks(
        sample,
        partial(_find_anchor_runs, width=width),
        "anchor long, doc_id long, start long",
    )
    return (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
        .filter(F.col("n") >= _HOT_IN_SAMPLE)
        .orderBy(F.desc("n"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
        .select("anchor", "first.*")
        .toArrow()
    )


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor of every sliding window, doubling the bytes covered at each step."""
    hashes = data.astype(np.uint64)
    covered = 1
    ngram_size = (width + 1) // 2
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        mixed = (hashes[:-step] + np.uint64(covered)) * GOLDEN_GAMMA
        mixed ^= mixed >> np.uint64(29)
        hashes = mixed + hashes[step:]
        covered = covered + step
    hashes *= GOLDEN_GAMMA
    while covered < width:
        step = min(covered - ngram_size + 1, width - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_anchor_runs(chunk: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Find runs of windows with the same anchor within a page; ``size`` is the window count."""
    data, offsets = to_bytes(chunk["text"])
    anchors = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        batch_anchors = _compute_anchors(
            data[start : start + _HASH_BATCH_SIZE + width - 1], width
        )
        anchors[start : start + len(batch_anchors)] = batch_anchors
    n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
    n_pages = -(-n_windows // _PAGE_BYTES)
    is_start = np.append(is_run_start(anchors), True)
    is_start[
        np.repeat(offsets[:-1], n_pages) + concat_ranges(0, n_pages) * _PAGE_BYTES
    ] = True
    is_start[offsets[:-1] + n_windows] = True
    positions, sizes = run_starts_and_lengths(is_start[:-1])
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions - offsets[row_indices] < n_windows[row_indices]
    positions = positions[in_bounds]
    row_indices = row_indices[in_bounds]
    return pa.record_batch(
        {
            "anchor": mix64(anchors[positions]).view(np.int64),
            "doc_id": chunk["doc_id"].take(row_indices),
            "start": positions - offsets[row_indices],
            "size": sizes[in_bounds],
        }
    )


def _hash_pages(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash each page. The low 32 bits are never zero and serve as the page's ``home`` key."""
    hashes = mix64(
        mix64(doc_id.astype(np.uint64)) + (start // _PAGE_BYTES).astype(np.uint64)
    )
    return hashes.view(np.int64) | 1


def _pack_runs(
    chunk: pa.RecordBatch, width: int, n_buckets: int, hot: pa.Table
) -> pa.Table:
    """Bucket a chunk's runs by page if ``home`` is precomputed, else by anchor with ``home`` 0."""
    runs = _find_anchor_runs(chunk, width)
    anchor, doc_id, start, size = (column.to_numpy() for column in runs.columns)
    home_lookup = np.append(
        _hash_pages(hot["doc_id"].to_numpy(), hot["start"].to_numpy()), 0
    )
    home = home_lookup[
        vocabulary_indices(runs["anchor"], hot["anchor"].combine_chunks())
    ].astype(np.int32)
    buckets = (np.where(home, _hash_pages(doc_id, start), anchor) >> 32) % n_buckets
    columns = {"doc_id": doc_id, "start": start, "size": size, "home": home}
    return pack_by_bucket(buckets, **columns, anchor=anchor.astype(np.int32))


def _find_shared_runs(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Return runs with a precomputed ``home`` or a cross-document anchor, bucketed by page."""
    doc_id, start, size, home, anchor = flatten_list_columns(
        bucket, "doc_id", "start", "size", "home", "anchor"
    )
    home, unassigned = home.copy(), np.flatnonzero(home == 0)
    order = unassigned[np.argsort(anchor[unassigned])]
    group_starts, counts = run_starts_and_lengths(is_run_start(anchor[order]))
    docs = doc_id[order]
    is_shared = np.minimum.reduceat(docs, group_starts) < np.maximum.reduceat(
        docs, group_starts
    )
    shared = order[np.repeat(is_shared, counts)]
    shared = shared[np.lexsort((start[shared], doc_id[shared], anchor[shared]))]
    group_starts, counts = run_starts_and_lengths(is_run_start(anchor[shared]))
    home[shared] = np.repeat(
        _hash_pages(doc_id[shared[group_starts]], start[shared[group_starts]]), counts
    )
    doc_id, start, size, home = (
        column[home != 0] for column in (doc_id, start, size, home)
    )
    buckets = (_hash_pages(doc_id, start) >> 32) % n_buckets
    return pack_by_bucket(buckets, doc_id=doc_id, start=start, size=size, home=home)


def _merge_adjacent_runs(bucket: pa.Table, width: int) -> pa.Table:
    """Merge adjacent runs within a page that have the same ``home`` key."""
    columns = flatten_list_columns(bucket, "doc_id", "start", "size", "home")
    order = np.lexsort((columns[1], columns[0]))
    doc_id, start, size, home = (column[order] for column in columns)
    is_start = is_run_start(doc_id, start // _PAGE_BYTES, home)
    is_start[1:] |= start[1:] != (start + size)[:-1]
    indices = np.flatnonzero(is_start)
    length = np.add.reduceat(size, indices, dtype=np.int64) + width - 1
    return pa.table(
        {
            "doc_id": doc_id[indices],
            "start": start[indices],
            "length": length,
            "home": home[indices],
        }
    )
