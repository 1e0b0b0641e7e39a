"""Gradient-boosted trees over numeric features and any number of one-hot indicators.

MLlib's trees store and scan every indicator of every row, so their cost is rows times departments.
Here a row stores only the slots (one-hot indices) of its active indicators, and every indicator is
still a candidate for every split. Each tree level is one Spark job that sums residuals per node
and bin. Rows are partitioned by the highest-cardinality categorical column, so each task evaluates
that column's indicators locally; only the frequent ones are spread across tasks and aggregated
like the bins.

``features`` is an array of finite numeric values, followed by one slot per categorical column
(-1 if no indicator is set).
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict
from functools import partial
from itertools import accumulate, count, pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.numbers import is_finite
from tilth.operators.ordering import with_running_totals
from tilth.sources.scratch import materialize

if TYPE_CHECKING:
    from tilth.models.regressors import BoostedTrees

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree is a four-row array of each node's feature index, low, high and value. The root is node 1.
# From node n, a row goes to 2n + 1 if low <= feature <= high, else to 2n. Leaves always go to 2n.
Tree = np.ndarray

_MIN_ROWS_PER_TASK = 40_000
_MAX_ROWS_PER_TASK = 500_000
_ROUNDS_PER_CHECKPOINT = 20
_COPIES_PER_BATCH = 1_000
_SUMS_PER_BATCH = 64


def boost(
    rows: DataFrame,
    n_numbers: int,
    cardinalities: Sequence[int],
    settings: BoostedTrees,
) -> Iterator[Tree]:
    """Yield one tree per boosting round, fit to the ``features`` and finite ``yield`` of ``rows``.

    ``cardinalities`` is the number of indicators of each categorical column. The learning rate is
    not applied to the first tree. Rows are sampled by content hash and residuals are quantized so
    that their sums are exact, making the trees independent of row order, partitioning and the
    cluster. Close the iterator after use to unpersist its RDDs.
    """
    examples = materialize(_with_sampling_hash(rows.filter(is_finite("yield"))))
    n_rows, max_abs_label = examples.agg(F.count("*"), F.max(F.abs("yield"))).first()
    if not n_rows:
        raise ValueError("there are no labelled rows to train on")
    spark = rows.sparkSession
    parallelism = min(
        math.ceil(n_rows / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    n_tasks = parallelism * math.ceil(n_rows / parallelism / _MAX_ROWS_PER_TASK)
    partitioned, shared_slots, partition_feature = _partition_examples(
        examples, n_numbers, cardinalities, n_rows, n_tasks
    )
    layout = {
        **asdict(settings),
        "n_numbers": n_numbers,
        "bins": [
            *_compute_bin_edges(examples, n_numbers, n_rows, settings.max_bins),
            *shared_slots,
        ],
        "widest": partition_feature,
        "unit": math.ulp(max_abs_label) * 2.0 ** (n_rows.bit_length() + 3),
    }
    binned = _as_matrices(partitioned, "draw").mapPartitions(
        partial(_build_binned_block, layout=layout)
    )
    reduce_depth = max(1, math.ceil(math.log(n_tasks, _SUMS_PER_BATCH)))
    persisted = [binned.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        for round_no in count():
            blocks = persisted[-1]
            if round_no % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            tree = _grow(blocks, layout, round_no, reduce_depth)
            while len(persisted) > 1:
                persisted.pop(0).unpersist()
            yield tree
            updated_blocks = blocks.map(
                partial(_update_residuals, tree=tree, layout=layout)
            )
            persisted.append(updated_blocks.persist(StorageLevel.MEMORY_AND_DISK))
    finally:
        for blocks in persisted:
            blocks.unpersist()


def with_predictions(rows: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Add ``y_pred``, the sum of the trees' predictions for each row's ``features``."""

    @F.arrow_udf("double")
    def predict(features: pa.Array) -> pa.Array:
        matrix = _feature_matrix(features)
        return pa.array(sum(_values(tree, matrix) for tree in trees))

    return rows.withColumn("y_pred", predict("features"))


def rmse_per_round(trees: Sequence[Tree], rows: DataFrame) -> list[float]:
    """Compute the RMSE on labelled ``rows`` after each boosting round, in a single pass."""

    def sum_squared_errors(batch: tuple) -> np.ndarray:
        matrix, labels = batch
        errors = accumulate(
            trees,
            lambda residuals, tree: residuals - _values(tree, matrix),
            initial=labels,
        )
        return np.array([len(labels), *(np.square(error).sum() for error in errors)])

    n_rows, _, *totals = _as_matrices(rows).map(sum_squared_errors).reduce(np.add)
    return [math.sqrt(total / n_rows) for total in totals]


def _with_sampling_hash(rows: DataFrame) -> DataFrame:
    """Add ``draw``, a deterministic hash of the row's content that differs between duplicates."""
    n_copies = F.col("count")
    first_copy = F.col("first_copy")
    copy_numbers = F.sequence(
        first_copy, F.least(first_copy + _COPIES_PER_BATCH - 1, n_copies)
    )
    return (
        rows.groupBy("features", F.col("yield").cast("double").alias("yield"))
        .count()
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_BATCH))),
        )
        .hint("rebalance")
        .withColumn("copy", F.explode(copy_numbers))
        .select(
            "features", "yield", F.xxhash64("features", "yield", "copy").alias("draw")
        )
    )


def _compute_bin_edges(
    examples: DataFrame, n_numbers: int, n_rows: int, n_bins: int
) -> list[np.ndarray]:
    """Return each numeric feature's interior quantile bin edges, midway between adjacent values."""
    values = examples.select(
        F.posexplode(F.slice("features", 1, n_numbers)).alias("no", "value")
    )
    value_counts = materialize(values.groupBy("no", "value").count())
    cumulative = with_running_totals(
        value_counts, {"end": F.col("count")}, ["value"], ["no"]
    )
    low_cardinality = (
        value_counts.groupBy("no").count().filter(F.col("count") <= n_bins).collect()
    )
    quantile = F.floor((F.col("end") - F.col("count") / 2) * n_bins / n_rows)
    bin_key = F.when(
        F.col("no").isin([row.no for row in low_cardinality]), F.col("value")
    ).otherwise(quantile)
    bins = sorted(
        cumulative.groupBy("no", bin_key).agg(F.min("value"), F.max("value")).collect()
    )
    ranges = [
        [row[2:] for row in bins if row.no == feature_idx]
        for feature_idx in range(n_numbers)
    ]
    return [
        np.array([_midpoint(a[1], b[0]) for a, b in pairwise(bin_ranges)])
        for bin_ranges in ranges
    ]


def _midpoint(lower: float, upper: float) -> float:
    return max(lower / 2 + upper / 2, math.nextafter(lower, upper))


def _partition_examples(
    examples: DataFrame,
    n_numbers: int,
    cardinalities: Sequence[int],
    n_rows: int,
    n_tasks: int,
) -> tuple[DataFrame, list[np.ndarray], int | None]:
    """Repartition by the highest-cardinality categorical column, spreading out skewed values.

    Returns the repartitioned rows, each categorical column's slots that are shared across
    partitions, and the feature index of the partition column, if any.
    """
    shared_slots = [
        np.arange(*bounds) for bounds in pairwise(accumulate(cardinalities, initial=0))
    ]
    if not any(cardinalities):
        return examples.repartition(n_tasks, "draw"), shared_slots, None
    partition_feature = n_numbers + int(np.argmax(cardinalities))
    slot = F.col("features")[partition_feature]
    slot_counts = examples.filter(slot >= 0).groupBy(slot).count()
    frequent = sorted(
        slot_id
        for slot_id, _ in slot_counts.filter(
            F.col("count") > n_rows / n_tasks / 8
        ).collect()
    )
    shared_slots[partition_feature - n_numbers] = np.array(frequent)
    partition_key = F.when(slot.isin([-1.0, *frequent]), F.col("draw")).otherwise(
        slot.cast("long")
    )
    return examples.repartition(n_tasks, partition_key), shared_slots, partition_feature


def _feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1).T.copy()


def _as_matrices(rows: DataFrame, *extra_columns: str) -> RDD:
    """Return an RDD with one (feature matrix, labels, *extra columns) tuple per Arrow batch."""

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write(batch)
            yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})

    def deserialize(row: tuple) -> tuple:
        features, *columns = pa.ipc.open_stream(row[0]).read_next_batch().columns
        return _feature_matrix(features), *(column.to_numpy() for column in columns)

    selected = rows.select("features", "yield", *extra_columns)
    return selected.mapInArrow(serialize, "batch binary").rdd.map(deserialize)


def _build_binned_block(batches: Iterable[tuple], layout: dict) -> Iterator[dict]:
    """Bin a partition's rows into one block. Bin 0 of a categorical column means no indicator."""
    columns = [np.concatenate(parts, axis=-1) for parts in zip(*batches)]
    if not columns:
        return
    matrix, labels, sampling_hashes = columns
    codes, local_slots = [], np.zeros(0)
    for feature_idx, (values, bins) in enumerate(zip(matrix, layout["bins"])):
        if feature_idx < layout["n_numbers"]:
            codes.append(np.searchsorted(bins, values, side="right"))
            continue
        if feature_idx == layout["widest"]:
            local_slots = np.setdiff1d(values, [-1, *bins])
            bins = np.concatenate([bins, local_slots])
        slots = np.concatenate([[-1], bins])
        order = np.argsort(slots)
        codes.append(order[np.searchsorted(slots, values, sorter=order)])
    codes = np.array(codes)
    codes = codes.astype(np.min_scalar_type(codes.max()))
    yield {
        "codes": codes,
        "slots": local_slots,
        "residuals": labels,
        "draws": sampling_hashes.astype("u4"),
    }


def _to_binned_tree(tree: Tree, block: dict, layout: dict) -> Tree:
    """Return a copy of the tree with its split thresholds converted to the block's bin indices."""
    tree = tree.copy()
    for node in np.flatnonzero(tree[1] <= tree[2]):
        feature_idx = int(tree[0, node])
        matches = np.flatnonzero(
            _get_column_bins(feature_idx, block, layout) == tree[1, node]
        )
        tree[1, node] = matches[0] + 1 if len(matches) else -1
        tree[2, node] = (
            len(layout["bins"][feature_idx])
            if feature_idx < layout["n_numbers"]
            else tree[1, node]
        )
    return tree


def _get_column_bins(feature_idx: int, block: dict, layout: dict) -> np.ndarray:
    bins = layout["bins"][feature_idx]
    return (
        np.concatenate([bins, block["slots"]])
        if feature_idx == layout["widest"]
        else bins
    )


def _assign_nodes(tree: Tree, matrix: np.ndarray, depth: int) -> np.ndarray:
    n_rows = matrix.shape[1]
    dtype = np.promote_types(matrix.dtype, np.int32)
    feature_offsets, (low, high) = tree[0].astype(np.intp) * n_rows, tree[1:3].astype(
        dtype
    )
    nodes = np.ones(n_rows, np.intp)
    row_indices = np.arange(n_rows)
    for _ in range(depth):
        values = matrix.take(feature_offsets.take(nodes) + row_indices)
        nodes += nodes + ((low.take(nodes) <= values) & (values <= high.take(nodes)))
    return nodes


def _values(tree: Tree, matrix: np.ndarray) -> np.ndarray:
    return tree[3].take(_assign_nodes(tree, matrix, tree.shape[1].bit_length() - 2))


def _update_residuals(block: dict, tree: Tree, layout: dict) -> dict:
    predictions = _values(_to_binned_tree(tree, block, layout), block["codes"])
    return {**block, "residuals": block["residuals"] - predictions}


def _sample_mask(keys: np.ndarray, fraction: float, *seeds: int) -> np.ndarray:
    """Return a mask that samples about ``fraction`` of the keys by a seeded multiplicative hash."""
    salt = np.random.SeedSequence([seed % 2**64 for seed in seeds]).generate_state(
        1, "u8"
    )
    hashes = (keys.astype("u8") ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return (hashes >> np.uint64(32)) < np.uint64(fraction * 2**32)


def _subsample_rows(
    block: dict, layout: dict, round_no: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and quantized residuals of the rows sampled for a boosting round."""
    sampled = np.flatnonzero(
        _sample_mask(block["draws"], layout["row_share"], layout["seed"], round_no)
    )
    return (
        sampled,
        np.rint(block["residuals"].take(sampled) / layout["unit"]) * layout["unit"],
    )


def _grow(blocks: RDD, layout: dict, round_no: int, reduce_depth: int) -> Tree:
    tree = np.zeros((4, 2 << layout["max_depth"]))
    tree[1] = 1
    partial_sums = blocks.map(partial(_root_sums, layout=layout, round_no=round_no))
    (totals, *histograms), candidates = partial_sums.treeReduce(
        _add_root_sums, reduce_depth
    )
    for level in range(layout["max_depth"]):
        level_kwargs = {
            "totals": totals,
            "layout": layout,
            "round_no": round_no,
            "level": level,
        }
        if level:
            partial_sums = blocks.map(partial(_level_sums, tree=tree, **level_kwargs))
            histograms, best = partial_sums.treeReduce(_add_level_sums, reduce_depth)
        else:
            best = _best_splits(
                candidates[1:, None],
                layout["widest"] or 0,
                candidates[0],
                **level_kwargs,
            )
        for feature_idx, histogram in enumerate(histograms):
            if feature_idx < layout["n_numbers"]:
                histogram = histogram[..., ::-1].cumsum(axis=-1)[..., ::-1]
            best = _pick_better_splits(
                best,
                _best_splits(
                    histogram, feature_idx, layout["bins"][feature_idx], **level_kwargs
                ),
            )
        split_nodes = np.flatnonzero(best[0] > 0)
        if not len(split_nodes):
            break
        feature_idx, low = best[1:3, split_nodes]
        high = np.where(feature_idx < layout["n_numbers"], sys.float_info.max, low)
        tree[:3, (1 << level) + split_nodes] = feature_idx, low, high
        right_totals = np.where(best[0] > 0, best[3:], 0)
        totals = np.stack([totals - right_totals, right_totals], axis=-1).reshape(2, -1)
    leaves = tree[3, tree.shape[1] // 2 :]
    learning_rate = layout["learning_rate"] if round_no else 1
    leaves[:: len(leaves) // totals.shape[1]] = (
        learning_rate * totals[1] / totals[0].clip(1)
    )
    return tree


def _root_sums(block: dict, layout: dict, round_no: int) -> tuple:
    """Return the block's root totals, shared-bin histograms and local split candidates."""
    # Workers run GC after each task, and scanning loaded modules takes longer than the task itself.
    if not gc.get_freeze_count():
        gc.freeze()
    sampled, residuals = _subsample_rows(block, layout, round_no)
    codes = block["codes"].take(sampled, axis=1)
    nodes = np.zeros_like(sampled)
    histograms, local_histogram = _histograms(block, layout, codes, residuals, nodes, 1)
    totals = np.array([[len(residuals)], [residuals.sum()]])
    seeds = layout["seed"], round_no, 1, layout["widest"] or 0
    feature_mask = _sample_mask(block["slots"], layout["feature_share"], *seeds)
    return [totals, *histograms], _select_split_candidates(
        np.vstack([block["slots"], local_histogram[:, 0]])[:, feature_mask]
    )


def _select_split_candidates(slot_stats: np.ndarray) -> np.ndarray:
    """Keep the slots with the lowest or highest residual sum for each distinct row count.

    No other slot can be the best split, whatever the totals are, so no separate job is needed.
    """
    slots, counts, sums = slot_stats
    orders = [np.lexsort((slots, signed_sums, counts)) for signed_sums in (sums, -sums)]
    candidates = np.union1d(
        *(order[np.unique(counts[order], return_index=True)[1]] for order in orders)
    )
    return slot_stats[:, candidates[np.argsort(slots[candidates])]]


def _level_sums(
    block: dict, tree: Tree, totals: np.ndarray, layout: dict, round_no: int, level: int
) -> tuple:
    """Return the block's shared-bin histograms and best local splits for one tree level."""
    sampled, residuals = _subsample_rows(block, layout, round_no)
    codes = block["codes"].take(sampled, axis=1)
    n_nodes = 1 << level
    nodes = _assign_nodes(_to_binned_tree(tree, block, layout), codes, level) - n_nodes
    histograms, local_histogram = _histograms(
        block, layout, codes, residuals, nodes, n_nodes
    )
    partition_feature = layout["widest"] or 0
    return histograms, _best_splits(
        local_histogram,
        partition_feature,
        block["slots"],
        totals,
        layout,
        round_no,
        level,
    )


def _histograms(
    block: dict,
    layout: dict,
    codes: np.ndarray,
    residuals: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Count rows and sum residuals per node, for each feature's shared bins and the local slots."""
    histograms = []
    local_histogram = np.zeros((2, n_nodes, 0))
    for feature_idx, shared_bins in enumerate(layout["bins"]):
        n_bins = len(_get_column_bins(feature_idx, block, layout)) + 1
        flat_indices = nodes * n_bins + codes[feature_idx]
        sums = [
            np.bincount(flat_indices, weights, n_nodes * n_bins)
            for weights in (None, residuals)
        ]
        sums = np.array(sums, float).reshape(2, n_nodes, n_bins)
        histograms.append(sums[..., 1 : len(shared_bins) + 1])
        if feature_idx == layout["widest"]:
            local_histogram = sums[..., len(shared_bins) + 1 :]
    return histograms, local_histogram


def _add_root_sums(a: tuple, b: tuple) -> tuple:
    return [x + y for x, y in zip(a[0], b[0])], _select_split_candidates(
        np.hstack([a[1], b[1]])
    )


def _add_level_sums(a: tuple, b: tuple) -> tuple:
    return [x + y for x, y in zip(a[0], b[0])], _pick_better_splits(a[1], b[1])


def _best_splits(
    right_totals: np.ndarray,
    feature_idx: int,
    thresholds: np.ndarray,
    totals: np.ndarray,
    layout: dict,
    round_no: int,
    level: int,
) -> np.ndarray:
    """Return a feature's best split per node: gain, feature, threshold, right count, right sum."""
    min_rows = max(1, layout["min_leaf_rows"])
    best = np.zeros((5, totals.shape[1]))
    nodes, splits = np.nonzero(
        (right_totals[0] >= min_rows)
        & (right_totals[0] <= totals[0, :, None] - min_rows)
    )
    slots = (
        thresholds[splits].astype(np.int64) if feature_idx >= layout["n_numbers"] else 0
    )
    seeds = layout["seed"], round_no, level + 1, feature_idx
    feature_mask = _sample_mask(
        (slots << level) + nodes, layout["feature_share"], *seeds
    )
    nodes = nodes[feature_mask]
    splits = splits[feature_mask]
    (n_right, sum_right), (n_parent, sum_parent) = (
        right_totals[:, nodes, splits],
        totals[:, nodes],
    )
    mean_diff = sum_right / n_right - (sum_parent - sum_right) / (n_parent - n_right)
    gains = np.abs(mean_diff) * np.sqrt(n_right * (n_parent - n_right) / n_parent)
    for node, (start, end) in enumerate(
        pairwise(np.searchsorted(nodes, range(len(best.T) + 1)))
    ):
        if start < end:
            best_idx = start + gains[start:end].argmax()
            best[:, node] = (
                gains[best_idx],
                feature_idx,
                thresholds[splits[best_idx]],
                n_right[best_idx],
                sum_right[best_idx],
            )
    return best


def _pick_better_splits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pick the higher-gain split per node; break ties by lowest feature index, then threshold."""
    is_earlier = (b[1] < a[1]) | ((b[1] == a[1]) & (b[2] < a[2]))
    return np.where((b[0] > a[0]) | ((b[0] == a[0]) & is_earlier), b, a)
