"""Three rules for normalising department names into join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.text import collapse_whitespace, strip, unaccent

# Abbreviations for the dashboard join key, applied in order.
_ABBREVIATIONS = {"saint ": "st ", "sainte ": "ste "}


def app_spelling(name: Column | str) -> Column:
    """Apply the loosest rule: lowercase, strip accents and punctuation, abbreviate "saint(e)"."""
    key = collapse_whitespace(_replace_with_spaces(unaccent(F.lower(name)), "_-'‘’"))
    for word, abbreviation in _ABBREVIATIONS.items():
        key = F.replace(key, F.lit(word), F.lit(abbreviation))
    return key


def map_spelling(name: Column | str) -> Column:
    """Lowercase, strip accents, hyphens and underscores, and convert apostrophes to ASCII."""
    return collapse_whitespace(
        _replace_with_spaces(F.translate(unaccent(F.lower(name)), "’", "'"), "_-")
    )


def audit_spelling(name: Column | str) -> Column:
    """Apply the strictest rule: lowercase and strip punctuation; keep accents and inner spacing."""
    return strip(_replace_with_spaces(F.lower(name), "_-'"))


def _replace_with_spaces(text: Column, characters: str) -> Column:
    return F.translate(text, characters, " " * len(characters))
