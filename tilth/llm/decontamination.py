"""Detect benchmark contamination in training documents using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words, runs a backward search for
every benchmark window (word n-gram) and locates the matches. The corpus is read once and is not
shuffled. Words are compared exactly, never by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import (
    distinct,
    make_list_array,
    merge_spans,
    lengths_to_row_indices,
    concat_ranges,
    make_struct_array,
)
from tilth.llm.batches import MB, with_computed_columns
from tilth.llm.columns import columns_except, text_column
from tilth.llm.fm_index import FMIndex
from tilth.llm.spans import remove_spans
from tilth.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    vocabulary_indices,
    split_words,
)
from tilth.operators.ordering import with_running_totals
from tilth.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, end_word: long>>"
_OVERLAPS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)

# Symbol 0 terminates the index and symbol 1 terminates a document, so matches never span documents.
_DOCUMENT_END, _FIRST_WORD = 1, 2


class _BenchmarkWindows(NamedTuple):
    """Sliding windows over a block of benchmark items, stored as slices of the items' words."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def with_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 * MB,
    block_bytes: int = 8 * MB,
) -> DataFrame:
    """Add columns describing how each row's ``text`` overlaps ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    ``window`` consecutive words of an item, or all words of a shorter item. The following columns
    are added, replacing any with the same names:

    - ``n_words``: the total word count;
    - ``n_hit``: the number of words covered by any matching window;
    - ``item_ids``: the distinct IDs of items with a matching window, as sorted strings;
    - ``spans``: the maximal runs of matched words, as half-open UTF-8 byte and word ranges.

    Null and empty texts have no words in either input. Duplicate documents each get a result.
    Items with a null ID produce matches but are omitted from ``item_ids``. The benchmark is sent to
    tasks in blocks of ``block_bytes``; each additional block requires another pass over the corpus,
    from which only the matches are materialized.
    """

    def search_block(
        df: DataFrame, items: DataFrame, *earlier_hits: Column
    ) -> DataFrame:
        search = partial(_search_shard, windows=_build_windows(items.toArrow(), window))
        inputs = text_column(), *earlier_hits
        return with_computed_columns(
            df, search, _OVERLAPS_SCHEMA, *inputs, chunk_bytes=shard_bytes
        )

    final_block, *other_blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    if not other_blocks:
        return search_block(docs, final_block)
    digest = F.sha2(text_column(), 256)
    block_hits = (
        search_block(docs.select("text"), items).filter("n_hit > 0")
        for items in other_blocks
    )
    materialized_hits = [
        materialize(hits.select(digest.alias("digest"), "item_ids", "spans").distinct())
        for hits in block_hits
    ]
    aggregations = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "spans")
    ]
    earlier_hits = (
        reduce(DataFrame.union, materialized_hits).groupBy("digest").agg(*aggregations)
    )
    df = docs.drop("item_ids", "spans")
    df = df.join(earlier_hits, digest.eqNullSafe(earlier_hits["digest"]), "left").drop(
        earlier_hits["digest"]
    )
    return search_block(df, final_block, F.col("item_ids"), F.col("spans"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark window, leaving the other rows unchanged."""
    df = docs.select(F.struct("*").alias("row"), "text")
    return (
        with_benchmark_overlaps(df, benchmark, window)
        .filter("n_hit = 0")
        .select("row.*")
    )


def cut_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove spans that match the benchmark from ``text``, preserving all rows and nulls."""

    def remove_overlaps(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
        return make_struct_array(
            text=pc.if_else(texts.is_valid(), remove_spans(texts, spans).kept, None)
        )

    df = docs.select(F.struct(*columns_except(docs, "text")).alias("row"), "text")
    overlaps = with_benchmark_overlaps(df, benchmark, window)
    cleaned = with_computed_columns(
        overlaps, remove_overlaps, "text string", text_column(), "spans"
    )
    return cleaned.select("row.*", "text").select(*columns_except(docs))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield one or more blocks of items, each at most ``block_bytes`` plus one item in size."""
    items = benchmark.select(F.col("item_id").cast("string"), text_column()).dropna(
        subset="text"
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / block_bytes)
    if n_blocks <= 1:
        yield items
        return
    items = materialize(
        with_running_totals(items.distinct(), {"end": item_bytes}, ["item_id", "text"])
    )
    for block in range(n_blocks):
        yield items.filter(F.ceil(F.col("end") / block_bytes) == block + 1).drop("end")


def _build_windows(items: pa.Table, window: int) -> _BenchmarkWindows:
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    lengths = np.minimum(words.counts, window)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    fields = (
        concat_ranges(words.offsets[:-1], counts),
        np.repeat(lengths, counts),
        lengths_to_row_indices(counts),
    )
    int32_fields = [values.astype(np.int32) for values in fields]
    return _BenchmarkWindows(
        words.vocabulary, words.ids, *int32_fields, items["item_id"].combine_chunks()
    )


def _search_shard(
    texts: pa.Array,
    earlier_items: pa.Array | None = None,
    earlier_spans: pa.Array | None = None,
    *,
    windows: _BenchmarkWindows,
) -> pa.StructArray:
    words = split_words(texts, ALPHANUMERIC)
    starts, ends, items = _find_occurrences(words, windows)
    if earlier_items is not None:
        earlier_columns = [
            earlier_items.value_parent_indices(),
            earlier_items.flatten(),
        ]
        items = pa.concat_tables(
            [items, pa.table(earlier_columns, schema=items.schema)]
        )
        doc_offsets = words.offsets[earlier_spans.value_parent_indices().to_numpy()]
        starts = np.append(
            starts, doc_offsets + earlier_spans.flatten().field("first_word").to_numpy()
        )
        ends = np.append(
            ends, doc_offsets + earlier_spans.flatten().field("end_word").to_numpy()
        )
    items = (
        items.drop_null().group_by(["doc", "item_id"], use_threads=False).aggregate([])
    )
    items = items.sort_by([("doc", "ascending"), ("item_id", "ascending")])
    item_offsets = np.searchsorted(items["doc"].to_numpy(), np.arange(len(texts) + 1))
    spans, n_hit = _merge_hit_spans(words, starts, ends)
    item_ids = make_list_array(items["item_id"].combine_chunks(), item_offsets)
    return make_struct_array(
        n_words=words.counts, n_hit=n_hit, item_ids=item_ids, spans=spans
    )


def _find_occurrences(
    words: TokenizedTexts, windows: _BenchmarkWindows
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the start and end word offsets of a shard's matches, and its (doc, item_id) pairs."""
    index = FMIndex(
        np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
    )
    shard_word_ids = vocabulary_indices(windows.vocabulary, words.vocabulary)
    symbols = np.where(shard_word_ids < 0, 0, shard_word_ids + _FIRST_WORD)[
        windows.words
    ]
    rows, counts = index.search(symbols, windows.starts, windows.lengths)

    # Deduplicate windows by index row and length, so each distinct phrase is located only once.
    matched_windows = np.flatnonzero(counts)
    keys = rows[matched_windows] << 32 | windows.lengths[matched_windows]
    matched_windows = matched_windows[np.argsort(keys)]
    _, first_window, n_windows = np.unique(
        np.sort(keys), return_index=True, return_counts=True
    )
    phrases = matched_windows[first_window]
    phrase_indices = lengths_to_row_indices(counts[phrases])
    positions = index.locate(concat_ranges(rows[phrases], counts[phrases]))
    doc_indices = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )
    starts = positions - doc_indices

    hit_docs, hit_phrases = np.divmod(
        distinct(doc_indices << 32 | phrase_indices), 1 << 32
    )
    hit_items = windows.items[
        matched_windows[
            concat_ranges(first_window[hit_phrases], n_windows[hit_phrases])
        ]
    ]
    hit_docs, hit_items = np.divmod(
        distinct(np.repeat(hit_docs, n_windows[hit_phrases]) << 32 | hit_items), 1 << 32
    )
    items = pa.table({"doc": hit_docs, "item_id": windows.item_ids.take(hit_items)})
    return starts, starts + windows.lengths[phrases][phrase_indices], items


def _merge_hit_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each document's merged match spans and the number of words they cover."""
    n_docs = len(words.counts)
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    starts, ends = merge_spans(doc_indices << 32 | starts, doc_indices << 32 | ends)
    doc_indices = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF
    last_word_bytes = pc.binary_length(
        words.vocabulary.take(words.ids[ends - 1])
    ).to_numpy()
    spans = make_struct_array(
        start=words.starts[starts] - words.text_starts[doc_indices],
        end=words.starts[ends - 1] + last_word_bytes - words.text_starts[doc_indices],
        first_word=starts - words.offsets[doc_indices],
        end_word=ends - words.offsets[doc_indices],
    )
    offsets = np.searchsorted(doc_indices, np.arange(n_docs + 1))
    return make_list_array(spans, offsets), np.bincount(
        doc_indices, ends - starts, n_docs
    ).astype(np.int64)
