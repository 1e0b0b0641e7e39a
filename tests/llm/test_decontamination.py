"""Tests for the FM-index and benchmark overlap detection, checked against brute-force search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tilth.llm.decontamination import (
    cut_contaminated,
    drop_contaminated,
    with_benchmark_overlaps,
)
from tilth.llm.fm_index import FMIndex

BENCHMARK_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), max_size=200), st.lists(st.integers(0, 9), min_size=1)
)
def test_fm_index_locates_all_occurrences(text, pattern):
    index, pattern = FMIndex(np.array(text, int), sample_every=4), pattern[:3]
    (row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(text, items, ngram_size):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(ngram_size, len(item))
        ngrams = {
            tuple(item[pos : pos + size]) for pos in range(len(item) - size + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + size]) in ngrams:
                matched_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 600}])
def test_overlaps_match_brute_force_search(spark, sizes):
    rng = random.Random(3)
    items = [(n, generate_text(rng, 16)) for n in range(12)]
    items += [
        (20, "Grüße, Welt"),
        (21, None),
        (22, "?!"),
        (None, "no id"),
        (30, items[2][1]),
    ]
    texts = [
        f"{generate_text(rng, 9)} {rng.choice(items[:12])[1][rng.randrange(70) :].upper()}. {generate_text(rng, 5)}"
        for _ in range(40)
    ]
    texts += [
        None,
        "",
        "grüße\nWELT",
        "GRÜSSE welt",
        "grüße",
        "welt",
        "no id",
        "er " * 60_000,
    ]
    texts += [
        f"{items[2][1]} {items[10][1]}",
        f"{generate_text(rng, 30_000)} {items[4][1]}",
    ]
    rows = [*enumerate(texts), (0, texts[0])]
    docs = with_conflicting_columns(documents(spark, rows), "spans", "n_hit", "digest")
    overlaps_df = with_benchmark_overlaps(
        docs, make_df(spark, BENCHMARK_SCHEMA, [*items, items[0]]), **sizes
    )
    expected = sorted(
        (doc_id, *reference_overlap(text, items, 10)) for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(overlaps_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_merges_spans_and_removes_contaminated_spans_or_documents(spark):
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(1, "one two three"), (2, "three four")]
    )
    docs = documents(
        spark, [(1, "é One, two three four! ok"), (None, "one four"), (3, None)]
    )
    docs = with_conflicting_columns(docs, "row")
    spans = (
        with_benchmark_overlaps(docs, benchmark_df, 2)
        .filter("doc_id = 1")
        .first()
        .spans
    )
    assert [tuple(span) for span in spans] == [(3, 22, 1, 5)]
    redacted_df = cut_contaminated(docs, benchmark_df, 2)
    filtered_df = drop_contaminated(docs, benchmark_df, 2)
    assert redacted_df.columns == filtered_df.columns == docs.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == [
        (None, "one four"),
        (1, "é ! ok"),
        (3, None),
    ]
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [
        (None, "one four"),
        (3, None),
    ]


def test_handles_empty_input(spark):
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    assert with_benchmark_overlaps(documents(spark, []), benchmark_df).count() == 0
    overlaps_df = with_benchmark_overlaps(
        documents(spark, [(1, "a b")]), benchmark_df.limit(0)
    )
    assert collect_sorted_tuples(overlaps_df) == [(1, "a b", 2, 0, [], [])]
