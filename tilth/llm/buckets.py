"""Cluster similar members of each bucket without capping its size or materializing all pairs.

1. Compare every member with one pivot. This resolves most buckets of any size in linear time.
2. Split oversized buckets that still hold multiple clusters, as happens when many texts share a
   passage, using prefix filtering, which never separates a similar pair.
3. Partition the remainder into tiles of bounded size. Each task compares a tile's two blocks and
   returns only the edges that merge clusters. The largest cluster is not compared with itself.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm.arrays import lengths_to_row_indices, to_bytes
from tilth.llm.batches import map_chunks, map_groups
from tilth.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    local_connected_components,
    with_roots,
)
from tilth.llm.shingles import jaccard_matrix, paired_jaccard
from tilth.operators.joins import lookup_join, semi_join, anti_join
from tilth.sources.scratch import materialize

# Fixed overhead added to each member's size, so a tile's byte budget also bounds its row count.
_MEMBER_BYTES = 2048
_MAX_UNSPLIT_BLOCKS = 4


def find_similar_components(
    members: DataFrame, units: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return components (node, root) of nodes that share a bucket and meet the Jaccard threshold.

    ``members`` has ``bucket``, ``node``, and the bucket's ``pivot`` and ``size``. ``units`` has
    each ``node``'s set of ``units``. Both are read several times, so materialize them first.
    """
    pivot_components = connected_components(
        _find_pivot_edges(members, units, threshold)
    )
    remaining = with_roots(
        members.filter("size > 2 AND node != pivot").select("bucket", "node"),
        pivot_components,
    )
    sizes = units.select("node", (F.length("units") + _MEMBER_BYTES).alias("bytes"))
    remaining = _split_oversized_buckets(
        materialize(lookup_join(remaining, sizes, ["node"])),
        units,
        threshold,
        tile_bytes,
    )
    return connected_components(
        pivot_components.union(
            _find_tile_edges(remaining, units, threshold, tile_bytes)
        )
    )


def _find_pivot_edges(
    members: DataFrame, units: DataFrame, threshold: float
) -> DataFrame:
    pairs = (
        members.select("node", F.col("pivot").alias("root"))
        .filter("node != root")
        .distinct()
    )
    pairs = lookup_join(
        lookup_join(pairs, units, ["node"]), units.toDF("root", "root_units"), ["root"]
    )
    return map_chunks(
        pairs, partial(_link_similar_pairs, threshold=threshold), EDGES_SCHEMA, "units"
    )


def _find_multi_cluster_buckets(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return the buckets that contain more than one cluster.

    ``main`` is the root of the largest cluster by bytes, ``n_main`` is its block count, and
    ``n_first`` is the block count of all other clusters combined.
    """
    cluster_sizes = members.groupBy("bucket", "root").agg(F.sum("bytes").alias("bytes"))
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("bytes", "root"))["root"].alias("main"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / tile_bytes).alias("n_first"),
        F.ceil(F.max("bytes") / tile_bytes).alias("n_main"),
    )
    return buckets.filter("n_first > 0")


def _split_oversized_buckets(
    members: DataFrame, units: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    oversized_buckets = _find_multi_cluster_buckets(members, tile_bytes).filter(
        F.col("n_first") > _MAX_UNSPLIT_BLOCKS
    )
    if not oversized_buckets.count():
        return members
    members_to_split = materialize(semi_join(members, oversized_buckets, ["bucket"]))
    groups = _prefix_groups(
        semi_join(units, members_to_split, ["node"]), threshold
    ).toDF("node", "group")
    sub_bucket = F.xxhash64("bucket", F.coalesce("group", "node"))
    rebucketed = (
        lookup_join(members_to_split, groups, ["node"])
        .withColumn("bucket", sub_bucket)
        .drop("group")
    )
    return materialize(
        anti_join(members, members_to_split, ["bucket"]).unionByName(rebucketed)
    )


def _prefix_groups(units: DataFrame, threshold: float) -> DataFrame:
    """Group nodes by prefix filtering, keeping every similar pair in the same component.

    Each set's units are ranked by descending frequency. If the rarest unit that two sets share has
    rank k in one of them, their overlap is at most k, and their union contains that set and all
    rarer units of the other (Xiao et al., 2008). Sets are linked through each unit for which this
    upper bound meets the threshold. The cost is linear in the number of units.
    """
    node_units = map_chunks(
        units, _explode_units, "node long, size long, unit long", "units"
    )
    shared_units = lookup_join(
        node_units,
        node_units.groupBy("unit").count().filter("count > 1"),
        ["unit"],
        "inner",
    )
    rank, size = F.col("rank"), F.col("size")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "unit")
    ranked = shared_units.withColumn("rank", F.row_number().over(frequency_window))
    prefixes = materialize(ranked.filter(rank / size >= threshold))
    unit_stats = prefixes.groupBy("unit").agg(
        F.min("node").alias("root"), F.min(size - rank).alias("fewest_rarer")
    )
    candidates = lookup_join(prefixes, unit_stats, ["unit"])
    candidates = candidates.filter(rank / (size + F.col("fewest_rarer")) >= threshold)
    return connected_components(candidates.select("node", "root").distinct())


def _find_tile_edges(
    members: DataFrame, units: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return edges between clusters that have similar members in the same bucket.

    Members outside the bucket's largest cluster are hashed into the first ``n_first`` blocks, and
    the largest cluster into the rest. A tile pairs one of the first blocks with itself or with a
    later block.
    """
    in_main_cluster = F.col("root") == F.col("main")
    n_first = F.col("n_first")
    node_hash = F.xxhash64("node")
    block = F.when(in_main_cluster, n_first + F.pmod(node_hash, "n_main")).otherwise(
        F.pmod(node_hash, n_first)
    )
    n_partners = F.when(in_main_cluster, n_first).otherwise(n_first + F.col("n_main"))
    candidates = lookup_join(
        members, _find_multi_cluster_buckets(members, tile_bytes), ["bucket"], "inner"
    )
    tiled = (
        lookup_join(candidates, units, ["node"])
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("bucket", "low", "high", "block", "root", "units")
    )
    link_clusters = partial(_link_clusters, threshold=threshold)
    return map_groups(tiled, ["bucket", "low", "high"], link_clusters, EDGES_SCHEMA)


def _explode_units(sets: pa.RecordBatch) -> pa.Table:
    data, offsets = to_bytes(sets["units"])
    sizes = np.diff(offsets) // 8
    exploded = pa.table({"node": sets["node"], "size": sizes}).take(
        lengths_to_row_indices(sizes)
    )
    return exploded.append_column("unit", pa.array(np.frombuffer(data, np.int64)))


def _link_similar_pairs(pairs: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    is_similar = paired_jaccard(pairs["units"], pairs["root_units"]) >= threshold
    return local_connected_components(
        pairs["node"].to_numpy()[is_similar], pairs["root"].to_numpy()[is_similar]
    )


def _link_clusters(tile: pa.Table, threshold: float) -> pa.Table:
    sides = [
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    ]
    similarities = jaccard_matrix(*(side["units"].combine_chunks() for side in sides))
    match_indices = np.nonzero(similarities >= threshold)
    return pa.table(
        local_connected_components(
            *(
                side["root"].to_numpy()[indices]
                for side, indices in zip(sides, match_indices)
            )
        )
    )
