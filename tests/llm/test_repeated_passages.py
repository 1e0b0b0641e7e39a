"""Tests for induced suffix sorting and repeated passage removal, checked against brute force."""

import os
import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tilth.llm import queries
from tilth.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from tilth.llm.repeated_passages import remove_repeated_passages


@settings(deadline=None, database=None)
@given(st.binary() | st.lists(st.sampled_from(b"\x00a\xff"), max_size=300).map(bytes))
@example(b"a" * 900 + b"b" + b"a" * 900)
@example(b"abc" * 700)
@example(generate_text(random.Random(4), 3000).encode())
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    pairs = zip([len(text), *suffixes], suffixes)
    expected = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairs]
    assert compute_permuted_lcp(data, suffixes)[suffixes].tolist() == expected


def reference_passage_removal(rows, width):
    """Return the expected (doc_id, n_bytes, n_removed, n_spans, kept) for each row."""
    rows, first_doc_by_window, results = (
        sorted((n, (text or "").encode()) for n, text in rows),
        {},
        [],
    )
    for doc_id, data in rows:
        removal_mask = [False] * len(data)
        for pos in range(len(data) - width + 1):
            if first_doc_by_window.setdefault(data[pos : pos + width], doc_id) < doc_id:
                removal_mask[pos : pos + width] = [True] * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                sum(key for key, _ in groupby(removal_mask)),
                retained_bytes,
            )
        )
    return sorted(results)


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (50, {}),
        (50, {"shard_bytes": 2000, "hot_runs": 32}),
        (7, {"shard_bytes": 20_000}),
    ],
)
def test_removal_matches_reference_regardless_of_sharding(
    spark, cluster_like, width, sizes
):
    rng = random.Random(5)
    shared_text = generate_text(rng, 30, "de")
    long_text = generate_text(rng, 7000)
    texts = [
        f"{generate_text(rng, 8)} {shared_text[rng.randrange(90) :]} {generate_text(rng, 8)}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        long_text[:20_000] + "x" + long_text[20_000:],
        long_text[16_360:16_410],
        long_text[:49],
    ]
    texts += [None, "", "a" * 300, "a" * 50, "a" * 49, generate_text(rng, 20, "ru") * 3]
    rng.shuffle(texts)
    rows = [(n - 5, text) for n, text in enumerate(texts)]
    same_id_text = generate_text(rng, 30, "ru")
    rows += [
        rows[7],
        (100, same_id_text),
        (100, same_id_text),
        (100, f"{shared_text} {same_id_text}"),
        (101, same_id_text[10:]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "spans", "start", "text_key"
    )
    deduplicated_df = remove_repeated_passages(docs, width, **sizes).withColumn(
        "spans", F.size("spans")
    )
    assert collect_sorted_tuples(deduplicated_df) == reference_passage_removal(
        rows, width
    )


def test_matching_respects_document_boundaries_and_skips_null_ids(spark):
    rows = [(1, "abc"), (2, "def"), (3, "xcdey"), (None, "abcde"), (4, "-abcdef-")]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), 3)
    expected = [(None, b"abcde"), (1, b"abc"), (2, b"def"), (3, b"xcdey"), (4, b"--")]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == expected


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_removal_matches_reference_on_sample_data(spark, small_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (*row[:4], sha256(row[4]).hexdigest())
        for row in reference_passage_removal(rows, 50)
    ]
    assert collect_sorted_tuples(queries.repeated_bytes(spark, small_dir)) == expected
