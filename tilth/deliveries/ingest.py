"""Ingest delivered CSV files whose headers can differ from file to file.

The input is a DataFrame of ``file_name``, ``line_no`` and ``line``, as returned by ``read_lines``.
Headers are aggregated to one row per file and joined back, so a large file's lines can be
parsed without moving them to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.delimited import (
    clean_header,
    has_unclosed_quote,
    raw_cells,
    unquote,
)
from tilth.functions.parsing import parse_number, whole_number
from tilth.functions.text import recode, strip
from tilth.operators.joins import lookup_join
from tilth.operators.tables import all_not_null, union_all
from tilth.reporting import warn_about
from tilth.schemas import HARVEST_MEASURES
from tilth.settings import SCENARIO_LABELS
from tilth.sources.csv_files import FORECAST_SUFFIX
from tilth.sources.scratch import materialize
from tilth.threads import run_concurrently

HARVEST_SEPARATOR = ";"
HARVEST_COLUMNS = ["department", "year", *HARVEST_MEASURES]

FORECAST_SEPARATOR = ","
FORECAST_COLUMNS = ["department", "year", "yield_pred"]
FORECAST_COLUMN_ALIASES = {"nom_dep": "department", "predicted_yield": "yield_pred"}
FORECAST_FILES = {label + FORECAST_SUFFIX: label for label in SCENARIO_LABELS.values()}


@dataclass(frozen=True)
class IngestResult:
    """A delivery's typed ``rows``, plus its rejected files and lines with rejection reasons."""

    rows: DataFrame
    refused_files: DataFrame
    rejected_lines: DataFrame

    def left_out(self) -> DataFrame:
        """Return the union of rejected lines and files; ``line_no`` is null for files."""
        return union_all([self.rejected_lines, self.refused_files])

    def warn(self, reports_dir: str | None = None) -> None:
        """Write full reports of the rejected files and lines, and log their paths."""
        reports = {
            "refused files": self.refused_files,
            "rejected lines": self.rejected_lines,
        }
        report_tasks = [
            partial(warn_about, title, rows, reports_dir)
            for title, rows in reports.items()
        ]
        run_concurrently(self.rows.sparkSession, report_tasks)


def check_harvest_headers(lines: DataFrame) -> DataFrame:
    """Return each harvest file's normalized header, missing columns and validation status."""
    return _validate_harvest_files(lines).select(
        "file_name",
        F.array_join("names", ",").alias("header"),
        _missing_columns(HARVEST_COLUMNS).alias("missing"),
        _has_duplicates(F.col("names")).alias("has_collision"),
        F.isnull("reason").alias("accepted"),
    )


def ingest_harvests(lines: DataFrame) -> IngestResult:
    """Ingest harvest files. Each line requires an integer year; other fields are nullable."""
    return _ingest(
        lines,
        _validate_harvest_files(lines),
        HARVEST_SEPARATOR,
        HARVEST_COLUMNS,
        ["year"],
    )


def ingest_forecasts(lines: DataFrame) -> IngestResult:
    """Ingest forecast files, tagged with the scenario in their path. All columns are required."""
    files = _validate_forecast_files(lines)
    result = _ingest(
        lines, files, FORECAST_SEPARATOR, FORECAST_COLUMNS, FORECAST_COLUMNS
    )
    scenario = _scenario_from_path().alias("scenario")
    tagged = result.rows.select("file_name", "line_no", scenario, *FORECAST_COLUMNS)
    return replace(result, rows=tagged)


def _parse_headers(lines: DataFrame, separator: str) -> DataFrame:
    """Parse each file's first line into ``header_no`` and the unquoted column ``names``."""
    header_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"), F.min_by("line", "line_no").alias("line")
    )
    cells = raw_cells(F.coalesce("line", F.lit("")), separator)
    return header_lines.select(
        "file_name", "header_no", F.transform(cells, unquote).alias("names")
    )


def _validate_harvest_files(lines: DataFrame) -> DataFrame:
    files = _parse_headers(lines, HARVEST_SEPARATOR).withColumn(
        "names", clean_header(F.col("names"))
    )
    return files.withColumn("reason", _header_error(HARVEST_COLUMNS, F.col("names")))


def _validate_forecast_files(lines: DataFrame) -> DataFrame:
    canonical_names = F.transform(
        "names", lambda name: F.coalesce(recode(name, FORECAST_COLUMN_ALIASES), name)
    )
    files = _parse_headers(lines, FORECAST_SEPARATOR).withColumn(
        "names", canonical_names
    )
    selected_names = F.filter("names", lambda name: name.isin(FORECAST_COLUMNS))
    scenario_error = F.when(
        _scenario_from_path().isNull(), "the file name gives no known scenario"
    )
    return files.withColumn(
        "reason",
        F.coalesce(scenario_error, _header_error(FORECAST_COLUMNS, selected_names)),
    )


def _scenario_from_path() -> Column:
    """Derive the scenario from the file name, or from the parent directory of a part file."""
    output_path = F.regexp_replace("file_name", r"/part-[^/]*\.csv\z", "")
    return recode(F.substring_index(output_path, "/", -1), FORECAST_FILES)


def _missing_columns(required_columns: Sequence[str]) -> Column:
    return F.array_join(F.array_except(F.lit(sorted(required_columns)), "names"), ",")


def _has_duplicates(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)


def _header_error(required_columns: Sequence[str], names_to_check: Column) -> Column:
    missing = _missing_columns(required_columns)
    error = F.when(missing != "", F.concat(F.lit("missing columns: "), missing))
    return error.when(_has_duplicates(names_to_check), "a column name is repeated")


def _ingest(
    lines: DataFrame,
    files: DataFrame,
    separator: str,
    columns: Sequence[str],
    non_null_columns: Sequence[str],
) -> IngestResult:
    """Parse the lines of accepted files once and split them into valid and rejected rows."""
    files = materialize(files)
    accepted_files = files.filter(F.isnull("reason")).select(
        "file_name",
        "header_no",
        F.size("names").alias("width"),
        *[
            F.array_position("names", name).cast("int").alias(f"{name}_at")
            for name in columns
        ],
    )
    cells = F.col("cells")
    reason = (
        F.when(has_unclosed_quote(cells), "a quote is not closed")
        .when(F.size(cells) > F.col("width"), "more cells than the header")
        .when(
            ~all_not_null(non_null_columns),
            F.concat(F.lit("no usable "), _first_null_column(non_null_columns)),
        )
    )
    parsed = materialize(
        lookup_join(
            lines.filter(F.col("line") != ""), accepted_files, ["file_name"], "inner"
        )
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("cells", raw_cells(F.col("line"), separator))
        .withColumns({name: _cell_text(name) for name in columns})
        .withColumns(
            {
                name: parse_number(F.col(name))
                for name in columns
                if name != "department"
            }
        )
        .withColumn("year", whole_number(F.col("year")))
        .select("file_name", "line_no", *columns, reason.alias("reason"))
    )
    return IngestResult(
        rows=parsed.filter(F.isnull("reason")).drop("reason"),
        refused_files=files.filter(F.isnotnull("reason")).select("file_name", "reason"),
        rejected_lines=parsed.filter(F.isnotnull("reason")).select(
            "file_name", "line_no", "reason"
        ),
    )


def _cell_text(name: str) -> Column:
    """Return the trimmed cell for column ``name``, or null if empty or the line is too short."""
    cell = F.try_element_at("cells", f"{name}_at")
    return F.nullif(strip(unquote(cell)), F.lit(""))


def _first_null_column(columns: Sequence[str]) -> Column:
    return F.coalesce(*[F.when(F.isnull(name), name) for name in columns])
