"""A keyed permutation of ``range(size)``, computed on demand without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from tilth.llm.arrays import mix64


class FeistelPermutation:
    """An eight-round Feistel network over the smallest even bit width covering ``range(size)``.

    Out-of-range results are re-encrypted until they are in range (cycle-walking, Black and
    Rogaway, 2002), which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half = np.uint64(max((size - 1).bit_length() + 1, 2) // 2)
        self._mask = (np.uint64(1) << self._half) - np.uint64(1)
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        """Apply the permutation, returning the slot for each number."""
        return self._walk(numbers, self._encipher)

    def numbers(self, slots: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation, returning the number for each slot."""
        return self._walk(slots, self._decipher)

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = values.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._round_keys:
            left, right = right, left ^ (mix64(right + key) & self._mask)
        return left << self._half | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._round_keys[::-1]:
            left, right = right ^ (mix64(left + key) & self._mask), left
        return left << self._half | right
