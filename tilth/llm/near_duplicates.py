"""Near-duplicate detection using DartMinHash signatures and LSH banding.

Texts with identical shingles are collapsed into one node. Nodes whose signatures match on a full
band share a bucket, and are linked if their exact weighted Jaccard similarity meets the threshold.
Each connected component of the resulting graph is a duplicate class.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import (
    GOLDEN_GAMMA,
    matrix_to_list_array,
    mix64,
    row_sums,
    make_struct_array,
)
from tilth.llm.batches import MB, with_computed_columns
from tilth.llm.buckets import find_similar_components
from tilth.llm.columns import text_column
from tilth.llm.components import with_roots
from tilth.llm.darts import dart_signatures
from tilth.llm.shingles import compute_shingles
from tilth.operators.joins import broadcast_if_small, lookup_join, semi_join
from tilth.sources.scratch import materialize

_SKETCH_SCHEMA = "digest binary, weight long, bands array<long>"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """LSH settings. With 25 bands of 5, about 1 in 20,000 pairs at similarity 0.8 is missed."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_size: int = 5
    tile_bytes: int = 2 * MB


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``keep`` for each document.

    ``class_id`` is the smallest id in the class, and ``keep`` marks one document with that id.
    Words are runs of letters and digits with A-Z lowercased, and shingles are weighted by their
    counts in the full text. A text shorter than one shingle matches only texts with the same words,
    and a text without words matches only identical bytes; null is treated as empty. Rows with the
    same id and text count as one document. Different texts with the same id are separate documents,
    with ties broken by hash. Null ids sort last. Other columns are ignored.
    """
    return _assign_duplicate_classes(docs, settings).select(
        "doc_id", "class_id", "class_size", "keep"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one unchanged row per class, choosing arbitrarily among rows with equal id and text."""
    duplicates = _assign_duplicate_classes(docs, settings).filter(
        "NOT keep OR n_rows > 1"
    )
    duplicate_keys = materialize(duplicates.select(*_row_key(), "keep"))
    unique_rows = _join_on_row_keys(docs, duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.filter("keep")
    if not repeated_keys.count():
        return unique_rows
    repeated_rows = _join_on_row_keys(docs, repeated_keys, "left_semi")
    keyed_rows = repeated_rows.select(
        F.struct("*").alias("row"), F.struct(*_row_key().values()).alias("key")
    )
    return unique_rows.union(keyed_rows.dropDuplicates(["key"]).select("row.*"))


def _row_key() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "text_key": F.xxhash64(text_column())}


def _join_on_row_keys(docs: DataFrame, row_keys: DataFrame, how: str) -> DataFrame:
    """Join documents to materialized row keys, broadcast if small to avoid shuffling the texts."""
    return lookup_join(
        docs, broadcast_if_small(row_keys, row_keys.count()), _row_key(), how, True
    )


def _assign_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    texts = docs.select("doc_id", text_column())
    sketch_batch = partial(_compute_sketches, settings=settings)
    sketches = with_computed_columns(texts, sketch_batch, _SKETCH_SCHEMA, "text")
    grouped = sketches.withColumns(_row_key()).groupBy(
        "digest", "weight", "bands", *_row_key()
    )
    distinct_docs = materialize(grouped.agg(F.count("*").alias("n_rows")))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *_row_key())
    nodes = materialize(
        distinct_docs.groupBy("digest", "weight", "bands")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n_docs"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = with_roots(
        nodes.drop("bands"), _find_similar_components(texts, nodes, settings)
    )
    classes = nodes.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n_docs").alias("class_size")
    )
    docs_with_roots = lookup_join(
        distinct_docs, nodes.select("digest", "root"), ["digest"]
    )
    return lookup_join(docs_with_roots, classes, ["root"]).withColumns(
        {"class_id": F.col("leader.doc_id"), "keep": sort_key == F.col("leader")}
    )


def _find_similar_components(
    texts: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Find connected components of similar nodes, re-shingling only texts that share a bucket."""
    node_buckets = nodes.select("node", "weight", F.explode("bands").alias("bucket"))
    # Among texts that share a passage, the shortest is the most similar to all the others.
    pivot = F.min(F.struct("weight", "node"))["node"].alias("pivot")
    buckets = (
        node_buckets.groupBy("bucket")
        .agg(pivot, F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        lookup_join(node_buckets.drop("weight"), buckets, ["bucket"], "inner")
    )

    candidates = materialize(
        semi_join(nodes, members, ["node"]).select("node", "first.*")
    )
    shingle_batch = partial(_compute_shingle_units, width=settings.shingle_words)
    units = with_computed_columns(
        _join_on_row_keys(texts, candidates, "inner"),
        shingle_batch,
        "units binary",
        "text",
    )
    units = materialize(units.select("node", "units").dropDuplicates(["node"]))
    return find_similar_components(
        members, units, settings.threshold, settings.tile_bytes
    )


def _compute_sketches(
    texts: pa.Array, settings: NearDuplicateSettings
) -> pa.StructArray:
    shingles = compute_shingles(texts, settings.shingle_words)
    n_hashes = settings.n_bands * settings.band_size
    signatures = dart_signatures(*shingles, n_hashes)
    salted = mix64(signatures + np.arange(n_hashes, dtype=np.uint64) * GOLDEN_GAMMA)
    bands = salted.reshape(len(texts), settings.n_bands, -1).sum(axis=2).view(np.int64)
    digests = [xxhash.xxh3_128_digest(units) for units in shingles.units().to_pylist()]
    weights = row_sums(shingles.counts, shingles.offsets)
    return make_struct_array(
        digest=pa.array(digests), weight=weights, bands=matrix_to_list_array(bands)
    )


def _compute_shingle_units(texts: pa.Array, width: int) -> pa.StructArray:
    return make_struct_array(units=compute_shingles(texts, width).units())
