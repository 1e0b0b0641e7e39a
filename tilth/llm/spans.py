"""Remove byte spans from texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tilth.llm.arrays import (
    from_bytes,
    make_list_array,
    merge_spans,
    lengths_to_offsets,
    row_sums,
    make_struct_array,
    to_bytes,
)


class SpanRemovalResult(NamedTuple):
    """The remaining bytes of each text and the merged spans that were removed."""

    kept: pa.Array
    spans: pa.Array
    n_bytes: np.ndarray
    n_removed: np.ndarray


def remove_spans(texts: pa.Array, spans: pa.Array) -> SpanRemovalResult:
    """Remove each text's half-open (start, end) spans, which may overlap. Null is treated as empty."""
    data, text_offsets = to_bytes(texts)
    text_idx, flat_spans = spans.value_parent_indices().to_numpy(), spans.flatten()
    starts, ends = (
        text_idx << 32 | flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    starts, ends = merge_spans(starts, ends)
    text_idx, starts, ends = starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
    span_offsets = np.searchsorted(text_idx, np.arange(len(text_offsets)))
    n_removed = row_sums(ends - starts, span_offsets)

    boundaries = np.column_stack(
        [text_offsets[text_idx] + starts, text_offsets[text_idx] + ends]
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    remaining = from_bytes(
        data[keep_mask], text_offsets - lengths_to_offsets(n_removed)
    )
    merged_spans = make_list_array(
        make_struct_array(start=starts, end=ends), span_offsets
    )
    return SpanRemovalResult(remaining, merged_spans, np.diff(text_offsets), n_removed)
