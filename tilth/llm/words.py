"""Batched word splitting, dictionary-encoded so downstream work runs once per distinct word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilth.llm.arrays import from_bytes, to_bytes


def byte_classes(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching pattern, or 0."""

    def classify(byte: bytes) -> int:
        return next(
            (n for n, pattern in enumerate(patterns, 1) if re.match(pattern, byte)), 0
        )

    return bytes(classify(bytes([value])) for value in range(256))


# Byte class tables that define word characters. All non-ASCII characters count as letters.
LETTERS = byte_classes(rb"[A-Za-z\x80-\xff]")
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xff]")
ALPHANUMERIC_OR_SYMBOLS = byte_classes(rb"[0-9A-Za-z\x80-\xff]", rb"\S")
NON_SPACE = byte_classes(rb"\S")


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    vocabulary: pa.Array  # distinct words, as bytes
    ids: np.ndarray  # vocabulary index of each word
    offsets: np.ndarray  # offset of each text's first word in ids
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    text_starts: np.ndarray  # byte offset of each text in the concatenated texts

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array, class_table: bytes) -> TokenizedTexts:
    """Split into maximal runs of one nonzero byte class, lowercasing A-Z. Nulls have no words."""
    data, text_offsets = to_bytes(texts)
    lowercased = data.tobytes().lower()
    classes = np.frombuffer(lowercased.translate(class_table), np.uint8)
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]] > 0)
    words = from_bytes(lowercased, boundaries).take(word_runs).dictionary_encode()
    starts = boundaries[word_runs]
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), offsets, starts, text_offsets[:-1]
    )


def vocabulary_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in the vocabulary, or -1 if it is absent."""
    return pc.index_in(values, vocabulary.cast(values.type)).fill_null(-1).to_numpy()
