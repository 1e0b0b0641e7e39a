"""Count-weighted word shingles and exact weighted Jaccard similarity."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tilth.llm.arrays import (
    GOLDEN_GAMMA,
    from_bytes,
    mix64,
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
    run_starts_and_lengths,
    to_bytes,
)
from tilth.llm.words import ALPHANUMERIC, split_words

_COLUMNS_PER_BATCH = 2048


class Shingles(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes and their counts for each text in a batch."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def units(self) -> pa.Array:
        """Return a binary-encoded set per text, with one distinct element per shingle occurrence.

        The Jaccard similarity of these sets equals the weighted Jaccard similarity of the shingles.
        """
        values = np.repeat(self.hashes, self.counts) + concat_ranges(
            0, self.counts
        ).view(np.uint64)
        return from_bytes(
            values.view(np.uint8), lengths_to_offsets(self.counts)[self.offsets] * 8
        )


def compute_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash and count shingles of ``width`` words. A text with fewer words, or none, is one shingle."""
    words = split_words(texts, ALPHANUMERIC)
    word_hashes = _hash_values(words.vocabulary)[words.ids]
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width), 0)
    n_windows = len(padded) - width + 1
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift + n_windows]
    n_shingles = np.maximum(words.counts - width + 1, 1)
    hashes = mix64(
        window_hashes[
            concat_ranges(
                words.offsets[:-1] + np.arange(len(texts)) * width, n_shingles
            )
        ]
    )
    offsets = lengths_to_offsets(n_shingles)
    wordless_idx = np.flatnonzero(words.counts == 0)
    hashes[offsets[wordless_idx]] = _hash_values(
        texts.take(wordless_idx).cast(pa.binary()).fill_null(b"")
    )
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    run_start_mask = is_run_start(hashes)
    run_start_mask[offsets[:-1]] = True
    run_starts, counts = run_starts_and_lengths(run_start_mask)
    return Shingles(hashes[run_starts], counts, np.searchsorted(run_starts, offsets))


def paired_jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the row-wise Jaccard similarity of two arrays of sets from ``Shingles.units``."""
    similarities = np.empty(len(left))
    for row, pair in enumerate(zip(left.to_pylist(), right.to_pylist())):
        elements = np.sort(np.frombuffer(b"".join(pair), np.uint64))
        intersection_size = np.count_nonzero(elements[1:] == elements[:-1])
        similarities[row] = intersection_size / (len(elements) - intersection_size)
    return similarities


def jaccard_matrix(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the all-pairs Jaccard similarity of two arrays of sets from ``Shingles.units``.

    Intersection sizes come from multiplying incidence matrices over the elements present on both
    sides. Elements that occur in exactly one set on each side are counted directly.
    """
    data, offsets = to_bytes(pa.concat_arrays([left, right]))
    elements = np.frombuffer(data, np.uint64)
    set_sizes = np.diff(offsets) // 8
    order = np.argsort(elements)
    set_ids = lengths_to_row_indices(set_sizes)[order]
    run_starts, run_lengths = run_starts_and_lengths(is_run_start(elements[order]))
    min_set_ids = np.minimum.reduceat(set_ids, run_starts)
    max_set_ids = np.maximum.reduceat(set_ids, run_starts)
    on_both_sides = (min_set_ids < len(left)) & (max_set_ids >= len(left))
    in_one_pair = on_both_sides & (run_lengths == 2)
    in_many_pairs = on_both_sides & (run_lengths > 2)

    intersection_sizes = np.zeros((len(left), len(right)))
    np.add.at(
        intersection_sizes.reshape(-1),
        min_set_ids[in_one_pair] * len(right) + max_set_ids[in_one_pair] - len(left),
        1.0,
    )
    run_starts = run_starts[in_many_pairs]
    run_lengths = run_lengths[in_many_pairs]
    for offset in range(0, len(run_starts), _COLUMNS_PER_BATCH):
        starts = run_starts[offset : offset + _COLUMNS_PER_BATCH]
        counts = run_lengths[offset : offset + _COLUMNS_PER_BATCH]
        incidence = np.zeros((len(set_sizes), len(starts)), np.float32)
        incidence[
            set_ids[concat_ranges(starts, counts)], lengths_to_row_indices(counts)
        ] = 1
        intersection_sizes += incidence[: len(left)] @ incidence[len(left) :].T
    return intersection_sizes / (
        set_sizes[: len(left), None] + set_sizes[len(left) :] - intersection_sizes
    )


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values)
    )
