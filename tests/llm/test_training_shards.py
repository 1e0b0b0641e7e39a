"""Tests for tokenization, the keyed permutation, and the training shard write/read round trip."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tilth.llm.feistel import FeistelPermutation
from tilth.llm.tokens import SPLIT_PATTERN, Tokenizer
from tilth.llm.training_shards import ShardLayout, read_sequences, write_training_shards

EDGE_CASE_STRINGS = [*" \n\t  　\x1c\0<|aé漢1", "'s", " < |", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def plain(tokenizer):
    ranks = tokenizer.ranks()
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join)
    )
)
def test_batch_encoding_matches_per_text_encoding(tokenizer, plain, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [plain.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert (
        sorted(permutation.slots(indices))
        == permutation.numbers(permutation.slots(indices)).tolist()
    )
    assert sorted(permutation.slots(indices)) == indices.tolist()
    with pytest.raises(ValueError):
        permutation.slots(np.array([size]))


def test_permutations_are_uncorrelated_with_input_and_each_other():
    indices = np.arange(10_000)
    permutations = [
        FeistelPermutation(len(indices), key).slots(indices) for key in "ab"
    ]
    assert np.abs(np.corrcoef([indices, *permutations]) - np.eye(3)).max() < 0.04


def test_shards_contain_all_tokens_in_permuted_order(
    spark, tokenizer, plain, tmp_path, cluster_like
):
    rng = random.Random(13)
    layout = ShardLayout(64, 100, "seven")
    rows = [(None, "first"), (0, "é" * 20_000), (1, None), (2, ""), (3, "twice")]
    rows += [
        (n, generate_text(rng, rng.randint(1, 90), "de")) for n in range(4, 60)
    ] + [(3, "twice")]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens", "end", "spool")
    index = write_training_shards(docs, f"{tmp_path}/a b", tokenizer, layout).toPandas()
    index = index.sort_values("slot")
    stored = np.stack(list(read_sequences(f"{tmp_path}/a b")))

    expected_tokens = [
        [*plain.encode_ordinary(text), tokenizer.end_of_text]
        for _, text in rows
        if text
    ]
    stream = stored[
        FeistelPermutation(len(stored), "seven").slots(np.arange(len(stored)))
    ].ravel()
    doc_tokens = np.split(stream, np.flatnonzero(stream == tokenizer.end_of_text) + 1)[
        : len(expected_tokens)
    ]
    assert [plain.decode(ids[:-1].tolist()) for ids in doc_tokens] == [
        text for _, text in rows if text
    ]
    assert [ids.tolist() for ids in doc_tokens[2:]] == expected_tokens[2:]
    assert index.slot.tolist() == list(range(len(stored))) != index.sequence_no.tolist()
    assert (
        index.n_tokens.sum() == sum(map(len, doc_tokens))
        and (index.n_tokens < 64).sum() <= 1
    )
    assert index.xxh64.tolist() == [
        xxhash.xxh64_hexdigest(sequence) for sequence in stored
    ]
    assert list(index.query("sequence_no == 1").doc_ids.item()) == [0]
    assert np.array_equal(
        np.stack(list(read_sequences(f"{tmp_path}/a b", 150))), stored[150:]
    )

    write_training_shards(docs.repartition(5), f"{tmp_path}/again", tokenizer, layout)
    assert np.array_equal(np.stack(list(read_sequences(f"{tmp_path}/again"))), stored)


def test_duplicates_are_packed_in_separate_passes_and_sequences(
    spark, tokenizer, tmp_path, cluster_like
):
    passes = [[None, *range(12)], [None, *range(0, 12, 2)], [*range(0, 12, 2)]]
    rows = [(doc_id, "a") for ids in passes for doc_id in ids]
    index = write_training_shards(
        documents(spark, rows), str(tmp_path), tokenizer, ShardLayout(8)
    )
    sequences = [
        ids for _, ids in collect_sorted_tuples(index, "sequence_no", "doc_ids")
    ]
    assert sum(sequences, []) == sum(passes, [])
    assert all(len(set(ids)) == len(ids) for ids in sequences)


def test_empty_input_writes_no_shards_and_existing_output_raises(
    spark, tokenizer, tmp_path
):
    assert (
        collect_sorted_tuples(
            write_training_shards(documents(spark, []), str(tmp_path), tokenizer)
        )
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, []), str(tmp_path), tokenizer)
