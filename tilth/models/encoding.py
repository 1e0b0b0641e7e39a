"""Ordinal and one-hot encoding of categorical columns.

Encodings are lookup tables applied with joins, because MLlib's ``StringIndexer`` would hold every
department in the memory of each process.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import broadcast_if_small, lookup_join, semi_join, anti_join
from tilth.operators.ordering import with_row_numbers
from tilth.operators.profiles import value_frequencies
from tilth.sources.scratch import materialize


@dataclass(frozen=True)
class DepartmentEncoder:
    """Ordinal encoder from ``nom_dep`` to a 0-based ``dep_code``, in code point order."""

    table: DataFrame

    @classmethod
    def learn(cls, df: DataFrame) -> DepartmentEncoder:
        """Fit the encoder on the distinct non-null department names in ``df``."""
        names = df.select("nom_dep").filter(F.isnotnull("nom_dep")).distinct()
        numbered = with_row_numbers(names, "dep_code", ["nom_dep"])
        return cls(materialize(numbered.withColumn("dep_code", F.col("dep_code") - 1)))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``dep_code``. An unknown department raises an error when the column is evaluated."""
        unknown_error = F.raise_error(
            F.format_string("department has no code: %s", "nom_dep")
        )
        encoded = lookup_join(df, self.table, ["nom_dep"])
        return encoded.withColumn("dep_code", F.coalesce("dep_code", unknown_error))

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``nom_dep`` by looking up each ``dep_code``."""
        return lookup_join(df, self.table, ["dep_code"])

    def known(self, df: DataFrame) -> DataFrame:
        """Return the rows whose department has a code."""
        return semi_join(df, self.table, ["nom_dep"])

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose department has no code."""
        return anti_join(df, self.table, ["nom_dep"])


@dataclass(frozen=True)
class IndicatorEncoder:
    """One-hot encoder with one indicator per training category, ordered by column, then value.

    ``table`` holds ``column_name``, ``value`` and the value's 0-based ``index`` within its column.
    """

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def learn(cls, training: DataFrame, columns: Sequence[str]) -> IndicatorEncoder:
        """Fit the encoder on the distinct non-null values of each column."""
        categories = (
            value_frequencies(training, columns)
            .filter(F.isnotnull("value"))
            .drop("count")
        )
        numbered = with_row_numbers(categories, "index", ["value"], ["column_name"])
        table = materialize(numbered.withColumn("index", F.col("index") - 1))
        counts = dict(table.groupBy("column_name").count().collect())
        return cls(table, {name: counts.get(name, 0) for name in columns})

    @property
    def count(self) -> int:
        return sum(self.sizes.values())

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_slot``, the index of the active indicator, or null for unseen values."""
        offsets = zip(self.sizes, accumulate(self.sizes.values(), initial=0))
        slots = {
            f"{name}_slot": F.col(f"{name}_index") + offset for name, offset in offsets
        }
        return self._with_indexes(df).withColumns(slots).select(*df.columns, *slots)

    def with_vectors(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add a sparse one-hot vector per column; return the DataFrame and the new column names.

        Concatenated in that order, the vectors have length ``count`` and are 1 exactly at the
        row's slots. A value not seen in training sets no indicator.
        """
        encoded = self._with_indexes(df)
        vector_columns = []
        for name, size in self.sizes.items():
            if size > 0:
                vector_columns.append(f"{name}_indicators")
                encoded = _with_one_hot(
                    encoded, vector_columns[-1], F.col(f"{name}_index"), size
                )
        return encoded.select(*df.columns, *vector_columns), vector_columns

    def _with_indexes(self, df: DataFrame) -> DataFrame:
        for name, size in self.sizes.items():
            categories = self.table.filter(F.col("column_name") == name)
            lookup = categories.select("value", F.col("index").alias(f"{name}_index"))
            df = lookup_join(df, broadcast_if_small(lookup, size), {"value": name})
        return df


def _with_one_hot(
    df: DataFrame, output_column: str, index: Column, width: int
) -> DataFrame:
    """Add a sparse vector that is 1 at ``index``, or all zeros if ``index`` is null."""
    # OneHotEncoder reads the vector size from this metadata, which avoids a pass over the data.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": width}}
    filled_index = (
        F.coalesce(index, F.lit(width))
        .cast("double")
        .alias("_position", metadata=metadata)
    )
    df = df.select("*", filled_index)
    encoder = OneHotEncoder(
        inputCol="_position", outputCol=output_column, handleInvalid="keep"
    )
    return encoder.fit(df).transform(df).drop("_position")
