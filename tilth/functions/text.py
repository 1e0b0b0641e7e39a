"""Unicode-aware text cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.numbers import as_column

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace. Spark's ``trim`` leaves tabs and non-breaking spaces in place."""
    return F.regexp_extract(
        text, rf"(?s)\A{_WHITESPACE_PATTERN}*+(.*[^{_WHITESPACE_PATTERN}])", 1
    )


def collapse_whitespace(text: Column | str, replacement: str = " ") -> Column:
    """Trim the text and replace each internal run of whitespace with ``replacement``."""
    return F.regexp_replace(strip(text), f"{_WHITESPACE_PATTERN}+", replacement)


def unaccent(text: Column | str) -> Column:
    """Apply Unicode NFKD normalisation and remove combining marks.

    Spark has no normalisation function, so this calls its bundled ICU library.
    Spark treats such calls as non-deterministic, so project the result in a ``select`` before
    grouping or joining on it.
    """
    text = as_column(text)
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(has_non_ascii, F.regexp_replace(decomposed, r"\p{M}+", "")).otherwise(
        text
    )


def recode(value: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map values using a small dictionary. Unmapped values become null."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), as_column(value))
