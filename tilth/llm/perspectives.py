"""Build training samples from multi-party dialogues, one from each participant's perspective.

In each sample, the participant's own messages get the assistant role and contribute to the loss.
Other speakers become named users, and system messages keep their role. Messages are formatted as

    <|im_start|>user name=ada
    Hello.<|im_end|>
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilth.llm.batches import MB
from tilth.llm.columns import text_column
from tilth.llm.tokens import Tokenizer
from tilth.operators.joins import broadcast_if_small, lookup_join, join_group_stats
from tilth.operators.ordering import with_running_totals
from tilth.sources.scratch import materialize

SYSTEM, UNKNOWN = "system", "unknown"
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

# Per-message overhead added to the text size, so that a part of empty messages is still bounded.
_MESSAGE_BYTES = 64
# Approximate limit on the bytes of one dialogue a task renders at once. Does not affect results.
_CHUNK_BYTES = MB
_MESSAGE_ORDER = ["unplaced", "turn", "speaker", "text"]
_SAMPLE_SCHEMA = (
    "part long, perspective string, n_messages int, text string, "
    "loss_spans array<struct<start: int, end: int>>, input_ids array<int>, loss_mask array<boolean>"
)


def render_perspectives(
    turns: DataFrame,
    tokenizer: Tokenizer,
    speaker: str = "role",
    part_bytes: int | None = None,
) -> DataFrame:
    """Render (conv_id, turn, ``speaker``, text) rows into training samples for each participant.

    Each sample has ``conv_id``, ``part``, ``perspective`` (the participant), ``n_messages``, the
    rendered ``text``, ``loss_spans`` (half-open character ranges), ``input_ids`` and ``loss_mask``.
    The loss covers the participant's message texts and their end markers. The markers use reserved
    token ids, so message text cannot inject one.

    By default, a sample contains the whole dialogue as part 0, regardless of length. If
    ``part_bytes`` is set, it is split at message boundaries into parts of about that size. The
    parts concatenate to the full sample, so they include those where the participant does not speak.

    Messages are ordered by ``turn`` (nulls last), then speaker and text. Duplicate rows are kept.
    Null text is treated as empty. A null speaker is rendered as the user ``unknown`` and, like
    ``system``, gets no sample. Rows with a null ``conv_id`` form one dialogue. Other columns are
    ignored.
    """
    messages = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unplaced"),
        "turn",
        F.col(speaker).cast("string").alias("speaker"),
        F.coalesce(F.make_valid_utf8(text_column()), F.lit("")).alias("text"),
    ).withColumn("size", F.octet_length("text") + _MESSAGE_BYTES)
    small_df, large_df = _split_by_size(messages, part_bytes or _CHUNK_BYTES)
    small_dialogues = _group_messages(
        small_df.withColumn("part", F.lit(0).cast("long"))
    )
    samples = _samples(
        small_dialogues.withColumn("participants", F.array_distinct("speaker")),
        tokenizer,
    )
    if large_df is None:
        return samples
    participants = large_df.groupBy("conv_id").agg(
        F.collect_set("speaker").alias("participants")
    )
    parts = _group_messages(_with_parts(large_df, part_bytes or _CHUNK_BYTES))
    rendered_parts = _samples(
        join_group_stats(parts, participants, ["conv_id"]), tokenizer
    )
    return samples.unionByName(
        rendered_parts if part_bytes else _merge_parts(rendered_parts)
    )


def _split_by_size(
    messages: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split messages into dialogues of up to ``max_bytes`` and larger ones (None if there are none)."""
    sizes = messages.groupBy("conv_id").agg(F.sum("size").alias("size"))
    large_ids = materialize(sizes.where(F.col("size") > max_bytes).select("conv_id"))
    n_large = large_ids.count()
    if not n_large:
        return messages, None
    large_ids = broadcast_if_small(large_ids, n_large)
    large_df = lookup_join(
        messages, large_ids, ["conv_id"], "left_semi", match_nulls=True
    )
    large_df = materialize(large_df.withColumn("copy", F.monotonically_increasing_id()))
    return (
        lookup_join(messages, large_ids, ["conv_id"], "left_anti", match_nulls=True),
        large_df,
    )


def _with_parts(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Add a ``part`` column, using a range-partitioned sort to spread messages across tasks."""
    with_offsets = with_running_totals(
        messages, {"end": F.col("size")}, [*_MESSAGE_ORDER, "copy"], ["conv_id"]
    )
    return with_offsets.withColumn(
        "part", F.floor((F.col("end") - F.col("size")) / part_bytes)
    )


def _group_messages(messages: DataFrame) -> DataFrame:
    sorted_messages = F.sort_array(F.collect_list(F.struct(*_MESSAGE_ORDER)))
    return (
        messages.groupBy("conv_id", "part")
        .agg(sorted_messages.alias("messages"), F.sum("size").alias("size"))
        .select("conv_id", "part", "size", "messages.speaker", "messages.text")
    )


def _samples(dialogues: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    schema = StructType(
        [dialogues.schema["conv_id"], *StructType.fromDDL(_SAMPLE_SCHEMA)]
    )
    render = partial(
        _render_batches, tokenizer=tokenizer, layout=to_arrow_schema(schema)
    )
    return dialogues.mapInArrow(render, schema)


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Concatenate rendered ``parts`` into one sample per dialogue and perspective."""
    group_keys = ["conv_id", "perspective"]
    text_length = F.length("text")
    char_offset = (
        F.sum(text_length).over(Window.partitionBy(*group_keys).orderBy("part"))
        - text_length
    )

    def shift_span(span: Column) -> Column:
        return F.struct(
            *[
                (span[field] + F.col("before")).alias(field)
                for field in ("start", "end")
            ]
        )

    part_struct = F.struct("part", "text", "loss_spans", "input_ids", "loss_mask")
    array_columns = ["loss_spans", "input_ids", "loss_mask"]
    return (
        parts.withColumn("before", char_offset.cast("int"))
        .withColumn("loss_spans", F.transform("loss_spans", shift_span))
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_list(part_struct)).alias("pieces"),
            F.sum("n_messages").alias("n"),
        )
        .select(
            *group_keys,
            F.lit(0).cast("long").alias("part"),
            F.col("n").cast("int").alias("n_messages"),
            F.array_join("pieces.text", "").alias("text"),
            *[F.flatten(f"pieces.{name}").alias(name) for name in array_columns],
        )
    )


def _render_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for batch in batches:
        chunk_ids = np.cumsum(batch["size"].to_numpy()) // (2 * MB)
        for chunk_id in np.unique(chunk_ids):
            for sample in _render_dialogues(
                batch.filter(chunk_ids == chunk_id).to_pylist(), tokenizer
            ):
                buffer.append(sample)
                buffer_size += len(sample["text"])
                if buffer_size >= 2 * MB:
                    yield pa.RecordBatch.from_pylist(buffer, layout)
                    buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, layout)


def _format_header(speaker: str | None, is_own: bool = False) -> str:
    if is_own or speaker == SYSTEM:
        return "assistant\n" if is_own else f"{SYSTEM}\n"
    name = re.sub(r"\s", "_", UNKNOWN if speaker is None else speaker)
    return f"user name={name}\n"


def _render_dialogues(dialogues: list[dict], tokenizer: Tokenizer) -> Iterator[dict]:
    """Yield samples for a batch of dialogues, tokenising the texts once for all perspectives."""
    speakers = {speaker for dialogue in dialogues for speaker in dialogue["speaker"]}
    texts = ["\n", _format_header(None, True), *map(_format_header, speakers)]
    texts += [text for dialogue in dialogues for text in dialogue["text"]]
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.large_string()))
    tokens_by_text = dict(zip(texts, np.split(token_ids, offsets[1:-1])))
    for dialogue in dialogues:
        for perspective in sorted(set(dialogue["participants"]) - {None, SYSTEM}):
            yield _build_sample(dialogue, perspective, tokens_by_text, tokenizer)


def _build_sample(
    dialogue: dict,
    perspective: str,
    tokens_by_text: dict[str, np.ndarray],
    tokenizer: Tokenizer,
) -> dict:
    rendered, loss_spans, segments, segment_mask, n_characters = [], [], [], [], 0
    for speaker, text in zip(dialogue["speaker"], dialogue["text"]):
        is_own = speaker == perspective
        header = _format_header(speaker, is_own)
        rendered.append(f"{MESSAGE_START}{header}{text}{MESSAGE_END}\n")
        start = n_characters + len(MESSAGE_START) + len(header)
        n_characters += len(rendered[-1])
        if is_own:
            loss_spans.append({"start": start, "end": n_characters - 1})
        segments += [[tokenizer.message_start], tokens_by_text[header]]
        segments += [
            tokens_by_text[text],
            [tokenizer.message_end],
            tokens_by_text["\n"],
        ]
        segment_mask += [False, False, is_own, is_own, False]
    return {
        "conv_id": dialogue["conv_id"],
        "part": dialogue["part"],
        "perspective": perspective,
        "n_messages": len(rendered),
        "text": "".join(rendered),
        "loss_spans": loss_spans,
        "input_ids": np.concatenate(segments).astype(np.int32),
        "loss_mask": np.repeat(segment_mask, [len(segment) for segment in segments]),
    }
