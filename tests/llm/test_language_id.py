"""Tests for word-based language identification with character n-gram backoff."""

import math
import random

import pytest

from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tilth.llm import queries
from tilth.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    filter_by_language_score,
    with_language,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 60, lang)) for lang in SYLLABLES for _ in range(5)
    ]
    edge_cases = [
        (None, "unlabelled"),
        ("en", None),
        ("xx", "123"),
        ("en", ""),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, LABELLED_SCHEMA, rows + edge_cases), "n"
        )
    )


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    langs = [*SYLLABLES] * 20
    docs = documents(
        spark,
        [(n, generate_text(rng, 4, lang).title()) for n, lang in enumerate(langs)],
    )
    assert collect_sorted_tuples(
        with_language(docs, model), "doc_id", "lang_pred"
    ) == list(enumerate(langs))


def test_prefers_whole_words_and_backs_off_to_ngrams(spark):
    settings = LanguageSettings(longest_ngram=2, unseen_frequency=0.01)
    rows = [("a", "xy zz zz zz"), ("b", "xyx")]
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows), settings)
    docs = documents(spark, enumerate(["xy", "yx", "qzq", "xy qq"]))
    # "xy" is a whole word in language a. " yx " backs off to the bigrams "yx" and "x ", seen only
    # in language b. "qzq" backs off to its only known unigram, "z".
    odds = [0.25 / 0.01, math.sqrt(0.25 * 0.25) / 0.01, 0.75 / 0.01]
    scores = [value / (value + 1) for value in odds]
    assert collect_sorted_tuples(
        with_language(docs, model), "doc_id", "lang_pred", "score"
    ) == [
        (0, "a", pytest.approx(scores[0])),
        (1, "b", pytest.approx(scores[1])),
        (2, "a", pytest.approx(scores[2])),
        (3, "a", pytest.approx(scores[0] / 2)),
    ]


def test_handles_edge_case_texts(spark, model):
    long_text = "ing " * 1000 + "keit " * 600_000
    rows = [
        (0, None),
        (1, ""),
        (2, "12 — €…́"),
        (3, "漢字"),
        (4, long_text),
        (None, "«ова»"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[1]]), "Score")
    predictions_df = with_language(docs, model)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "odd.name",
        "lang_pred",
        "score",
    ]
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score") == [
        (None, "ru", pytest.approx(1, abs=1e-3)),
        *[(n, "und", 0.0) for n in (0, 1, 1, 2)],
        (3, "de", 0.0),
        (4, "de", 1.0),
    ]


def test_filter_drops_low_scoring_rows_and_preserves_others(spark, model):
    docs = documents(spark, [(1, "thing ander"), (2, "42"), (3, None), (4, "漢字")])
    filtered_df = filter_by_language_score(
        with_conflicting_columns(docs, "score", "row"), model
    )
    assert collect_sorted_tuples(filtered_df) == [
        (1, "thing ander", "mine", "mine", "mine")
    ]


def test_handles_empty_input(spark, model):
    assert with_language(documents(spark, []), model).count() == 0
    untrained = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, [(1, "word"), (2, "42")])
    assert (
        collect_sorted_tuples(with_language(docs, untrained), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_tuples(filter_by_language_score(docs, untrained)) == [
        (1, "word")
    ]


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    predictions = (
        queries.document_languages(spark, medium_dir).join(docs, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
