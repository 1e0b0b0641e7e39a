"""Read and write Parquet tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.delimited import clean_header
from tilth.functions.parsing import parse_as
from tilth.schemas import Table, conform
from tilth.sources.files import require_paths

ROW_ADDRESS = ["row_hash", "source_row"]
SOURCE_FILE = "source_file"


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas, raising an error naming missing tables or columns.

    The stored schema is validated first: applying the declared schema directly would silently
    fill a missing column with nulls.
    """
    require_paths(spark, [table.path(folder) for table in tables])
    return [conform(spark.read.parquet(table.path(folder)), table) for table in tables]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table with the same validation as ``read_tables``."""
    return read_tables(spark, folder, table)[0]


def read_raw_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read external Parquet into a declared schema, cleaning column names and parsing strings."""
    rows = spark.read.parquet(path)
    if not table.columns.keys() <= set(rows.columns):
        rows = rows.toDF(
            *spark.range(1).select(clean_header(F.lit(rows.columns))).first()[0]
        )
    string_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name in table.columns
    ]
    parsed_cols = {name: parse_as(name, table.columns[name]) for name in string_cols}
    return conform(rows.withColumns(parsed_cols), table)


def write_table(rows: DataFrame, folder: str, table: Table) -> DataFrame:
    """Overwrite a table with the declared columns of ``rows`` and return a scan of it."""
    conform(rows, table).write.mode("overwrite").parquet(table.path(folder))
    return rows.sparkSession.read.schema(table.schema).parquet(table.path(folder))


def read_with_row_id(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table and add ``ROW_ADDRESS`` and ``SOURCE_FILE`` to distinguish even duplicate rows.

    ``ROW_ADDRESS`` consists of a row hash and the row's index within its file. It is stable
    regardless of file names and of how the files are split across tasks.
    """
    rows = read_table(spark, folder, table)
    id_exprs = [
        F.xxhash64(*rows.columns),
        F.col("_metadata.row_index"),
        F.col("_metadata.file_path"),
    ]
    return rows.withColumns(dict(zip([*ROW_ADDRESS, SOURCE_FILE], id_exprs)))
