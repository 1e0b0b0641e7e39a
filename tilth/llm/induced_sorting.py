"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and their LCP arrays."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

from tilth.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges

# Minimum number of suffixes for which vectorized induction is faster than a Python loop.
_MIN_VECTORIZED_SLOTS = 192


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int16)
    np.add(data, 1, out=symbols[:-1], dtype=np.int16)
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute the permuted longest common prefix (LCP) array, indexed by text position.

    Each value is the number of leading bytes a suffix shares with its lexicographic predecessor.
    If both are preceded by the same byte, the value is one less than at the previous position. Only
    the remaining, irreducible positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    n = len(data)
    previous = np.full(n, n, np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data[previous[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(n, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    limits = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        offset += 8
        active = active[(diff_bits == 0) & (limits[active] > offset)]
    return np.minimum(lengths, limits)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of ``symbols``, which must end with a unique zero sentinel."""
    bucket_offsets = lengths_to_offsets(np.bincount(symbols))
    if np.diff(bucket_offsets).max() == 1:
        suffix_array = np.empty(len(symbols), np.int32)
        suffix_array[bucket_offsets[symbols]] = np.arange(len(symbols))
        return suffix_array
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.append(True, is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) positions in any order sorts the LMS substrings.
    seeds = lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    suffix_array = _induced_sort(symbols, is_s_type, bucket_offsets, seeds)
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        suffix_array[is_lms[suffix_array]]
    ]
    lms_ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    return _induced_sort(
        symbols, is_s_type, bucket_offsets, lms_positions[_sort_suffixes(lms_ranks)]
    )


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which are smaller than the next suffix.

    All positions in a run of equal symbols take the type of the run's last position.
    """
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    is_new = is_run_start(lengths, symbols[starts])
    candidates = np.flatnonzero(~is_new)
    sizes = lengths[candidates]
    mismatches = (
        symbols[concat_ranges(starts[candidates], sizes)]
        != symbols[concat_ranges(starts[candidates - 1], sizes)]
    )
    is_new[candidates] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(sizes)[:-1]
    )
    ranks = np.empty(len(lms_order), np.int16 if is_new.sum() < 1 << 15 else np.int32)
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    bucket_offsets: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Place the LMS seeds at their bucket tails, then induce the L-type and S-type suffixes."""
    n = len(symbols)
    max_symbol = len(bucket_offsets) - 2
    suffix_array = np.zeros(n, np.int32)
    n_seeds = np.bincount(symbols[seeds], minlength=max_symbol + 1)
    suffix_array[concat_ranges(bucket_offsets[1:] - n_seeds, n_seeds)] = seeds
    targets = np.full(n, -1, symbols.dtype)
    targets[1:] = np.where(is_s_type[:-1], -1, symbols[:-1])
    _induce_pass(suffix_array, targets, bucket_offsets)
    # The right-to-left pass reuses the same scan with the array and alphabet reversed.
    reversed_array = suffix_array[::-1].copy()
    targets[1:] = np.where(is_s_type[:-1], max_symbol - symbols[:-1], -1)
    _induce_pass(reversed_array, targets, n - bucket_offsets[::-1])
    return reversed_array[::-1]


def _induce_pass(
    suffix_array: np.ndarray, targets: np.ndarray, bucket_offsets: np.ndarray
) -> None:
    """Scan left to right, appending each suffix's predecessor to its target bucket, if any.

    Long ranges of slots that will receive no further writes are processed in one vectorized step.
    """
    heads = bucket_offsets[:-1].copy()
    limits = heads + np.bincount(targets + 1, minlength=len(bucket_offsets))[1:]
    suffixes_view, targets_view, heads_view, limits_view, offsets_view = map(
        memoryview, (suffix_array, targets, heads, limits, bucket_offsets)
    )
    position = 0
    while position < len(suffix_array):
        bucket = bisect_right(offsets_view, position) - 1
        ready_end = (
            heads_view[bucket]
            if heads_view[bucket] < limits_view[bucket]
            else offsets_view[bucket + 1]
        )
        if ready_end - position >= _MIN_VECTORIZED_SLOTS:
            _append_to_buckets(
                suffix_array, suffix_array[position:ready_end], targets, heads
            )
            position = ready_end
            continue
        for suffix in suffixes_view[position : position + _MIN_VECTORIZED_SLOTS]:
            target = targets_view[suffix]
            if target >= 0:
                slot = heads_view[target]
                suffixes_view[slot] = suffix - 1
                heads_view[target] = slot + 1
        position += _MIN_VECTORIZED_SLOTS


def _append_to_buckets(
    suffix_array: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    heads: np.ndarray,
) -> None:
    buckets = targets.take(suffixes)
    sort_order = buckets.argsort(kind="stable")[np.count_nonzero(buckets < 0) :]
    buckets = buckets.take(sort_order)
    indices = np.arange(len(sort_order))
    slots = (
        heads.take(buckets)
        + indices
        - np.maximum.accumulate(indices * is_run_start(buckets))
    )
    suffix_array[slots] = suffixes.take(sort_order) - 1
    np.add.at(heads, buckets, 1)
