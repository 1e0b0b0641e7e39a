"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = {
    "en": ["th", "er", "ing", "and", "wh", "ly", "ou", "st"],
    "de": ["sch", "ung", "ein", "keit", "ü", "ver", "ß", "ge"],
    "ru": ["ст", "ова", "ни", "пре", "ж", "ый", "ко", "ла"],
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from the syllables of a language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three partitions."""
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's, plus one that needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in [*names, "odd.name"]})
