"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import lookup_join
from tilth.sources.scratch import materialize

EDGES_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node in ``edges`` (node, root) to the minimum node ID in its component.

    The root itself has no output row. Each iteration contracts edges within partitions, then runs
    one large-star and one small-star step (Kiveris et al., 2014), which bounds the number of
    iterations. To handle skew, high-degree nodes only go through partial aggregations and
    splittable joins.
    """
    edges = materialize(edges.filter("node != root"))
    while True:
        partitioned = edges.repartition(edges.count() // links_per_task + 1)
        edges = materialize(partitioned.mapInArrow(_contract_block, EDGES_SCHEMA))
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(_large_star(edges)))


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return lookup_join(df, components, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )


def local_connected_components(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Compute ``connected_components`` for an edge list that fits in memory."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    (left, right), parents = endpoints.reshape(2, len(left)), np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    leaves = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "root": nodes[parents[leaves]]})


def _contract_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        block = pa.concat_batches(batches)
        yield local_connected_components(
            block["node"].to_numpy(), block["root"].to_numpy()
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    sources = edges.select("node", F.lit(True).alias("points"))
    endpoints = sources.union(edges.select("root", F.lit(False)))
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0


def _with_parent(edges: DataFrame, join_key: str) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    return lookup_join(edges, parents, {"node": join_key})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node to the minimum neighbour of each of its smaller neighbours."""
    return _with_parent(edges, "root").select(
        "node", F.coalesce("parent", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the minimum among them."""
    new_source = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_parent(edges, "node")
        .select(new_source, "parent")
        .toDF("node", "root")
        .distinct()
    )
