"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpora import generate_text, with_conflicting_columns
from tilth.llm.tokens import Tokenizer
from tilth.llm.training_shards import read_sequences
from tilth.sources.scratch import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def write_corpus(spark, folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        df = make_df(spark, schema, tables.get(name, []))
        df = with_conflicting_columns(
            df, "row", "score", "keep", "n_hit", "rate", "domain"
        )
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    rng = random.Random(14)
    benchmark_text = generate_text(rng, 12)
    texts = [generate_text(rng, 80) + " insult" * (n >= 30) for n in range(40)]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    edge_cases = [
        None,
        "",
        "12345",
        f"{texts[0]} more",
        texts[1],
        f"{generate_text(rng, 40)} {benchmark_text}",
    ]
    rows += [(n, text, None, None, None) for n, text in enumerate(edge_cases, 100)]
    rows += [
        rows[2],
        (None, generate_text(rng, 80) + " " * 3_000_000, None, None, None),
    ]
    labels = [(n, 1, int(n >= 30)) for n in range(40)] + [(100, None, None)]
    return write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, benchmark_text)], labels=labels
    )


def test_each_stage_produces_expected_output(spark, corpus_dir, tmp_path):
    docs, ids_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.columns == columns
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")
        ]
    assert ids_by_stage["language_id"] == [None, 0, 1, 2, *range(2, 40), 103, 104, 105]
    assert ids_by_stage["near_dedup"] == [None, *range(40), 105]
    assert ids_by_stage["decontamination"] == [None, *range(40)]
    assert set(range(30)) <= set(ids_by_stage["mixing"])
    assert len(set(range(30, 40)) & set(ids_by_stage["mixing"])) < 5

    session = spark.newSession()
    session.conf.set("spark.tilth.shards.dir", f"{tmp_path}/shards")
    index = corpus_pipeline.write_shards(session, docs, corpus_dir).toPandas()
    tokenizer = Tokenizer()
    texts = [text for (text,) in collect_sorted_tuples(docs, "text")]
    stored_ids = np.concatenate(list(read_sequences(f"{tmp_path}/shards")))
    expected_ids, _ = tokenizer.encode(pa.array(texts))
    assert np.array_equal(
        np.sort(stored_ids[stored_ids != tokenizer.end_of_text]), np.sort(expected_ids)
    )
    assert index.n_tokens.sum() == len(expected_ids) + len(texts)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0
