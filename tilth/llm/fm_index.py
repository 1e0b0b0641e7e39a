"""An FM-index over integer symbols with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from tilth.llm.arrays import is_run_start
from tilth.llm.bit_vector import BitVector


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, zeros partitioned before ones.

    Levels split on the least significant bit first, so the leaves are in symbol order. Tracing a
    position down to its leaf therefore gives its symbol's rank plus the count of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            left = symbols.compress(~is_set)
            self._levels.append((BitVector(is_set), len(left)))
            symbols = np.concatenate([left, symbols.compress(is_set)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for level, (bits, n_zeros) in enumerate(self._levels):
            is_set = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            n_ones = bits.rank(positions)
            positions = np.where(is_set, n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """An index of positive symbols using a Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = _build_suffix_array(symbols)
        is_sampled = suffix_array % sample_every == 0
        self._n_rows = len(symbols)
        self._largest = symbols.max()
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search slices of ``symbols``, returning each one's first row and match count."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._n_rows)
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (low[active] < high[active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - n_matched]
            in_alphabet = (symbol > 0) & (symbol <= self._largest)
            low[active] = self._preceding.sorted_rank(low[active], symbol) * in_alphabet
            high[active] = (
                self._preceding.sorted_rank(high[active], symbol) * in_alphabet
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by stepping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    Only tied suffixes are re-sorted, which is cheap because few share even a four-word prefix.
    """
    n = len(symbols)
    suffix_array = np.arange(n)
    tied = np.arange(n)
    ranks = symbols.astype(np.int64)
    step = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + step, mode="clip")
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        suffix_array[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.roll(is_group_start, -1)))
        step = step * 2
    return suffix_array
