"""Helpers for building and inspecting small test tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import RAW_TABLES
from tilth.schemas import Table

NAN, INF = float("nan"), float("inf")


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, layout: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame whose schema comes from a table definition or a DDL string."""
    schema = layout.schema if isinstance(layout, Table) else StructType.fromDDL(layout)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_raw_tables(
    folder: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in RAW_TABLES:
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table.name, [])),
            table.path(folder),
        )
    return str(folder)


def make_noon_timestamp(day: str, offset_days: int = 0) -> datetime:
    return datetime.fromisoformat(f"{day}T12:00") + timedelta(offset_days)


def make_reading(
    day, metric, value, name="Ain", scenario="historical", code="01"
) -> tuple:
    """Build one row of the raw climate table."""
    timestamp = make_noon_timestamp(day) if isinstance(day, str) else day
    return (scenario, name, code, timestamp, timestamp.year, metric, value)


def daily(
    day, precip=None, temp_max=None, temp_mean=None, name="Ain", scenario="historical"
):
    """Build one row of the cleaned daily table."""
    timestamp = make_noon_timestamp(day) if isinstance(day, str) else day
    return (
        scenario,
        name,
        "01",
        timestamp.year,
        timestamp,
        precip,
        temp_max,
        temp_mean,
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.collect()
    return row.asDict()


def approx_row(row: Sequence, tolerance: float) -> tuple:
    """Return a tuple that compares strings exactly and numbers within a relative tolerance."""
    return tuple(
        v if isinstance(v, str) else pytest.approx(v, rel=tolerance) for v in row
    )
