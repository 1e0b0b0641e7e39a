"""Batched byte-level BPE tokenization."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tilth.llm.arrays import from_bytes, concat_ranges, to_bytes
from tilth.llm.words import byte_classes

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern used to build the rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Whitespace (class 1) followed by a non-whitespace character (class 3) always starts a new token.
# Class 2 holds the UTF-8 lead bytes of non-ASCII whitespace.
_BYTE_CLASSES = byte_classes(rb"\s", rb"[\xc2\xe1-\xe3]", rb"\S")
_MAX_SEGMENT_BYTES = 1 << 13

# This string spans a segment boundary, so it can never occur inside a segment.
_SEPARATOR = " < |"


def tokenizer_file(name: str) -> Path:
    """Return the path of ``name`` in the folder set by the ``TOKENIZER_DIR`` env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass a tokenizer's path, or set TOKENIZER_DIR to the folder of {name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """BPE tokenizer with a rank file's vocabulary, then three special ids no text can produce."""

    def __init__(self, path: str | Path | None = None):
        self._ranks = Path(path or tokenizer_file(DEFAULT_RANKS)).read_bytes()
        self._encoding = None
        self.end_of_text = max(map(int, self._ranks.split()[1::2])) + 1
        self.message_start, self.message_end = (
            self.end_of_text + 1,
            self.end_of_text + 2,
        )
        self.dtype = np.dtype("<u2" if self.message_end < 1 << 16 else "<u4")

    def ranks(self) -> dict[bytes, int]:
        """Return the mapping from token bytes to id, excluding special tokens."""
        fields = self._ranks.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens.

        BPE merges run only once per distinct word. A segment of over 8 kB without a word break is
        encoded in chunks to bound the merge time; it still decodes to the same bytes.
        """
        data, text_offsets = to_bytes(texts)
        if not len(data):
            return np.zeros(0, self.dtype), text_offsets
        boundaries = _segment_boundaries(data, text_offsets)
        segments = from_bytes(data, boundaries).dictionary_encode()
        ids, offsets = to_bytes(
            self._encode_each(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(self.dtype),
            offsets[np.searchsorted(boundaries, text_offsets)] // self.dtype.itemsize,
        )

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, packed as bytes."""
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "ranks",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self.ranks(),
                special_tokens={_SEPARATOR: self.end_of_text},
            )
        joined = (
            _SEPARATOR.encode()
            .join([*segments.to_pylist(), b""])
            .decode(errors="replace")
        )
        ids = self._encoding.encode_to_numpy(joined, allowed_special="all")
        ends = np.flatnonzero(ids == self.end_of_text)
        offsets = np.append(0, ends - np.arange(len(ends))) * self.dtype.itemsize
        return from_bytes(
            np.delete(ids, ends).astype(self.dtype).view(np.uint8), offsets
        )


def _segment_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (classes[:-1] == 1) & (classes[1:] == 3)
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    oversized = np.flatnonzero(np.diff(boundaries) > _MAX_SEGMENT_BYTES)
    if not len(oversized):
        return boundaries
    n_splits = (
        boundaries[oversized + 1] - boundaries[oversized] - 1
    ) // _MAX_SEGMENT_BYTES
    splits = (
        np.repeat(boundaries[oversized], n_splits)
        + concat_ranges(1, n_splits) * _MAX_SEGMENT_BYTES
    )
    for _ in range(3):
        splits -= data[splits] & 0xC0 == 0x80
    return np.insert(boundaries, np.repeat(oversized + 1, n_splits), splits)
