"""Column selection helpers for DataFrames with arbitrary column names and types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names`` (case-insensitive), escaping special characters."""
    excluded = {name.lower() for name in names}
    selected = [name for name in df.columns if name.lower() not in excluded]
    return [F.col("`" + name.replace("`", "``") + "`") for name in selected]


def text_column() -> Column:
    """Return the ``text`` column cast to string, even if it was stored as untyped nulls."""
    return F.col("text").cast("string").alias("text")
