"""Tests for column expressions against hand-computed cases and Python's text functions."""

import csv
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tilth.functions import names, numbers, text


def evaluate(spark, column_func, values, data_type="string"):
    df = make_df(
        spark, f"position int, value {data_type}", enumerate(values)
    ).repartition(2)
    return [
        row[0]
        for row in df.orderBy("position").select(column_func(F.col("value"))).collect()
    ]


def check(spark, column_func, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_func, cases, data_type))) == cases


def test_clipping_preserves_null(spark):
    check(spark, numbers.not_negative, {-1e-25: 0, 2.0: 2, None: None}, "double")


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    cases = {"\t a  b\n\u0085\u3000": "a  b", " ": "", "": "", "\ufeffa": "\ufeffa"}
    check(spark, text.strip, cases | {None: None, "a\nb ": "a\nb", " 🌾 ": "🌾"})


def test_strip_handles_long_strings(spark):
    inner = "a" + " " * 200_000 + "b"
    assert evaluate(spark, text.strip, [f" {inner} ", " " * 200_000]) == [inner, ""]


def test_unaccent_matches_unicode_decomposition(spark):
    blocks = [
        (0xA0, 0x530),
        (0x1E00, 0x2190),
        (0xAC00, 0xAC40),
        (0xFB00, 0xFB07),
        (0xFF01, 0xFF60),
    ]
    samples = ["".join(map(chr, range(*block))) for block in blocks] + ["plain", "été"]
    decomposed = [unicodedata.normalize("NFKD", sample) for sample in samples]
    expected = [
        "".join(c for c in s if unicodedata.category(c)[0] != "M") for s in decomposed
    ]
    assert evaluate(spark, text.unaccent, [*samples, None]) == [*expected, None]


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            names.app_spelling,
            {
                "Côte-d’Or": "cote d or",
                "Seine_Saint_Denis": "seine st denis",
                " SAINTE--Foy ": "ste foy",
                "Toussaint le Saint": "tousst le saint",
            },
        ),
        (
            names.map_spelling,
            {"Côte-d’Or": "cote d'or", "Cote_d_Or": "cote d or", "d‘Or": "d‘or"},
        ),
        (
            names.audit_spelling,
            {"_Côte--d'Or\t": "côte  d or", "d’Or": "d’or", None: None},
        ),
    ],
)
def test_name_normalization_rules(spark, rule, cases):
    check(spark, rule, cases)
