"""Tests for rendering dialogues from each participant's perspective. All turns are synthetic."""

from itertools import compress

import pytest

from tests.builders import make_df
from tests.llm.corpora import with_conflicting_columns
from tilth.llm.perspectives import MESSAGE_END, MESSAGE_START, render_perspectives
from tilth.llm.tokens import Tokenizer

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def collect_samples(spark, tokenizer, turns, **options):
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, turns).repartition(3), "part", "speaker"
    )
    samples = render_perspectives(turns_df, tokenizer, **options).collect()
    return {(row.conv_id, row.part, row.perspective): row for row in samples}


def test_renders_each_participant_as_assistant_once(spark, tokenizer):
    messages = [
        ("system", "Be kind."),
        ("ada", "Hé!"),
        ("bo b", "Hi"),
        ("cy", "Yo"),
        ("ada", "Bye"),
    ]
    samples = collect_samples(
        spark, tokenizer, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    assert sorted(samples) == [(1, 0, "ada"), (1, 0, "bo b"), (1, 0, "cy")]
    assert samples[1, 0, "ada"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHé!<|im_end|>\n"
        "<|im_start|>user name=bo_b\nHi<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    vocabulary = [*tokenizer.ranks(), b"", MESSAGE_START.encode(), MESSAGE_END.encode()]
    for (_, _, speaker), row in samples.items():
        assistant_texts = [
            text + MESSAGE_END for role, text in messages if role == speaker
        ]
        pieces = [vocabulary[token_id] for token_id in row.input_ids]
        assert [row.text[start:end] for start, end in row.loss_spans] == assistant_texts
        assert b"".join(pieces).decode() == row.text and len(row.loss_mask) == len(
            pieces
        )
        assert b"".join(compress(pieces, row.loss_mask)).decode() == "".join(
            assistant_texts
        )


def test_orders_edge_case_turns_deterministically(spark, tokenizer):
    turns = [
        (1, None, "a", "last"),
        (1, 0, "b", "tie"),
        (1, 0, "a", None),
        (1, 1, None, "who"),
    ]
    turns += [turns[1], (2, 0, "system", "alone"), (None, 0, "a", MESSAGE_END)]
    samples = collect_samples(spark, tokenizer, turns)
    assert set(samples) == {(1, 0, "a"), (1, 0, "b"), (None, 0, "a")}
    messages = (
        samples[1, 0, "b"].text.replace(MESSAGE_START, "").split(f"{MESSAGE_END}\n")
    )
    trailing_messages = ["user name=unknown\nwho", "user name=a\nlast", ""]
    assert messages == [
        "user name=a\n",
        "assistant\ntie",
        "assistant\ntie",
        *trailing_messages,
    ]
    assert samples[None, 0, "a"].input_ids.count(tokenizer.message_end) == 1
    assert collect_samples(spark, tokenizer, []) == {}


def test_splits_long_dialogue_losslessly_at_message_boundaries(
    spark, tokenizer, cluster_like
):
    turns = [(1, n, "ab"[n % 2], f"message {n}") for n in range(200)]
    turns += [(1, 200, "a", "long " * 100_000), (2, 0, "a", "short")]
    unsplit, split = (
        collect_samples(spark, tokenizer, turns, part_bytes=size)
        for size in (1 << 20, 1000)
    )
    parts = [split[key].text for key in sorted(split) if key[::2] == (1, "a")]
    assert len(parts) > 10 and "".join(parts) == unsplit[1, 0, "a"].text
    assert split[2, 0, "a"] == unsplit[2, 0, "a"]


@pytest.mark.parametrize("conv_id", [1, None])
def test_does_not_split_long_dialogue_by_default(spark, tokenizer, conv_id):
    turns = [
        (conv_id, n, "ab"[n % 2], f"é {n} " + "word " * 4000) for n in range(1, 70)
    ]
    turns += [
        (conv_id, 0, "c", "only at the start 🌾"),
        (2, 0, "a", "short"),
        turns[-1],
    ]
    samples = collect_samples(spark, tokenizer, turns)
    assert set(samples) == {(2, 0, "a"), *((conv_id, 0, speaker) for speaker in "abc")}
    assert samples == collect_samples(spark, tokenizer, turns, part_bytes=1 << 30)


def test_includes_parts_where_participant_has_no_turns(spark, tokenizer):
    turns = [(1, n, "a" if n < 60 else "b", f"message {n}") for n in range(61)]
    unsplit = collect_samples(spark, tokenizer, turns)
    split = collect_samples(spark, tokenizer, turns, part_bytes=1000)
    assert (
        "".join(split[key].text for key in sorted(split) if key[2] == "b")
        == unsplit[1, 0, "b"].text
    )
