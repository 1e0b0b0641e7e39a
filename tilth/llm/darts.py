"""DartMinHash signatures of weighted sets (Christiani, 2020).

For each element, a hash-seeded Poisson process generates points ("darts") in the positive
(weight, rank) quadrant. A dart hits a set if its weight is below the element's weight in that set.
Each dart is assigned to one signature coordinate, and each coordinate keeps the hit with the
minimum rank. Two sets then agree in a coordinate with probability equal to their weighted Jaccard
similarity.

Only low-rank darts are generated, so a signature of k coordinates costs about k log k steps plus
one per element, whereas one hash function per coordinate would cost k per element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from tilth.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)

# Poisson(1) CDF scaled to 64 bits. A unit-area cell has one dart per threshold its hash reaches.
_POISSON_CDF_THRESHOLDS = np.array(
    [
        int(sum(math.exp(-1) / math.factorial(j) for j in range(n + 1)) * 2**64)
        for n in range(14)
    ],
    np.uint64,
)
_SETS_PER_BATCH = 64


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Compute one signature of 64-bit values per set from hashed elements and positive weights."""
    min_ranks = np.full((len(offsets) - 1, n_coordinates), np.inf)
    sizes = np.diff(offsets)
    norms = row_sums(weights, offsets)
    pending = np.flatnonzero(sizes)
    n_darts = n_coordinates * (math.log(n_coordinates) + 2.5)
    while len(pending):
        for start in range(0, len(pending), _SETS_PER_BATCH):
            batch = pending[start : start + _SETS_PER_BATCH]
            element_indices = concat_ranges(offsets[batch], sizes[batch])
            set_indices = np.repeat(batch, sizes[batch])
            darts = _generate_darts(
                elements[element_indices],
                weights[element_indices],
                n_darts / norms[set_indices],
            )
            for hit_elements, ranks, labels in darts:
                flat_indices = set_indices[hit_elements] * n_coordinates + (
                    labels * n_coordinates >> 32
                )
                np.minimum.at(min_ranks.reshape(-1), flat_indices, ranks)
        pending = pending[np.isinf(min_ranks[pending]).any(axis=1)]
        n_darts = n_darts * 2
    # A rank has 53 random bits, so it also serves as the dart's fingerprint.
    return min_ranks.view(np.uint64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield element indices, ranks and 32-bit labels of darts below the weight and rank limits.

    Both axes are split at 2^n - 1. Region (nu, rho) is a grid of unit-area cells with 2^rho columns
    and 2^nu rows, so few cells are visited whether weights are large or small.
    """
    for nu in range(math.ceil(math.log2(1 + weights.max())) + 1):
        active = np.flatnonzero(weights > 2**nu - 1)
        for rho in count():
            active = active[rank_limits[active] > 2**rho - 1]
            if not len(active):
                break
            width = 2.0 ** (nu - rho)
            height = 2.0 ** (rho - nu)
            n_columns = np.minimum(
                np.ceil((weights[active] - (2**nu - 1)) / width), 2**rho
            )
            n_rows = np.minimum(
                np.ceil((rank_limits[active] - (2**rho - 1)) / height), 2**nu
            )
            n_cells = (n_columns * n_rows).astype(np.int64)
            element_indices = np.repeat(active, n_cells)
            column, row = np.divmod(
                concat_ranges(0, n_cells), np.repeat(n_rows.astype(np.int64), n_cells)
            )
            cell_key = ((column << nu | row) << 12 | nu << 6 | rho).view(np.uint64)
            cell_hash = mix64(elements[element_indices] + cell_key * GOLDEN_GAMMA)

            n_darts = sum(
                (cell_hash >= threshold).view(np.int8)
                for threshold in _POISSON_CDF_THRESHOLDS
            )
            cell = lengths_to_row_indices(n_darts)
            rank_hash = mix64(
                cell_hash[cell]
                + concat_ranges(1, n_darts).view(np.uint64) * GOLDEN_GAMMA
            )
            weight_hash = mix64(rank_hash)
            element_indices = element_indices[cell]
            dart_ranks = (
                2**rho - 1 + (row[cell] + _hash_to_uniform(rank_hash, 53)) * height
            )
            dart_weights = (
                2**nu - 1 + (column[cell] + _hash_to_uniform(weight_hash, 32)) * width
            )
            hits = np.flatnonzero(
                (dart_ranks < rank_limits[element_indices])
                & (dart_weights < weights[element_indices])
            )
            yield element_indices[hits], dart_ranks[hits], weight_hash[hits].view(
                np.int64
            ) & 0xFFFFFFFF


def _hash_to_uniform(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64) * 2.0**-bits
