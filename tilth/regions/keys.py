"""Canonical join keys: name normalization followed by manually maintained corrections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.names import app_spelling, audit_spelling, map_spelling
from tilth.operators.joins import lookup_join
from tilth.operators.tables import literal_table, union_all

NAME_NORMALIZERS = {"app": app_spelling, "map": map_spelling}

# Corrections for former and punctuated French department names, by normalization profile.
FRENCH_NAME_FIXES = {
    "app": {
        "seine seineoise": "yvelines",
        "seine et oise": "yvelines",
    },
    "map": {
        "cotes d armor": "cotes d'armor",
        "cote d or": "cote d'or",
        "corse du sud": "corse-du-sud",
        "haute corse": "haute-corse",
    },
}


def french_name_fixes(spark: SparkSession) -> DataFrame:
    """Return the built-in ``name_fixes`` table for the French departments."""
    fixes = [
        {"profile": profile, "spelling": spelling, "canonical": canonical}
        for profile, corrections in FRENCH_NAME_FIXES.items()
        for spelling, canonical in corrections.items()
    ]
    return literal_table(spark, fixes)


def with_normalized_key(
    df: DataFrame, key_col: str, name_col: str, profile: str, fixes: DataFrame
) -> DataFrame:
    """Add ``key_col``, the canonical key for ``name_col`` under the ``app`` or ``map`` profile.

    Normalization runs several regular expressions per row, so pass distinct names where possible.
    """
    corrections = fixes.filter(F.col("profile") == profile).select(
        "spelling", "canonical"
    )
    normalized_df = df.withColumn(key_col, NAME_NORMALIZERS[profile](name_col))
    joined_df = lookup_join(normalized_df, corrections, {"spelling": key_col})
    return joined_df.withColumn(key_col, F.coalesce("canonical", key_col)).drop(
        "canonical"
    )


def canonical_names(sources: Iterable[DataFrame], fixes: DataFrame) -> DataFrame:
    """Return each distinct name in the single-column ``sources`` with its three normalized keys."""
    names = union_all(source.toDF("name") for source in sources).dropna().distinct()
    for profile in NAME_NORMALIZERS:
        names = with_normalized_key(names, f"{profile}_key", "name", profile, fixes)
    return names.withColumn("audit_key", audit_spelling("name"))
