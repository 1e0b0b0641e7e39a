"""Log job summaries and report data quality issues."""

from __future__ import annotations

import logging
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tilth.sources.scratch import create_scratch_folder

log = logging.getLogger("tilth")

REPORTS_DIR_CONF_KEY = "spark.tilth.reports.dir"


class Findings(NamedTuple):
    """The path and row count of a stored data quality report."""

    path: str
    count: int


def log_summary(title: str, summary: DataFrame) -> None:
    """Log every row of a summary table."""
    for row in summary.toLocalIterator():
        log.info("%s: %s", title, _format_row(row))


def warn_about(title: str, findings: DataFrame, folder: str | None = None) -> Findings:
    """Write findings to a table named after ``title`` and log a warning with the count and path.

    The table is written to ``folder``, falling back to ``spark.tilth.reports.dir`` and then to a
    scratch folder. If there are no findings, the table is empty and nothing is logged.
    """
    spark = findings.sparkSession
    folder = (
        folder
        or spark.conf.get(REPORTS_DIR_CONF_KEY, None)
        or create_scratch_folder(spark, "reports")
    )
    path = f"{folder}/{re.sub('[^0-9a-z]+', '_', title)}.parquet"
    findings.write.mode("overwrite").parquet(path)
    count = spark.read.schema(findings.schema).parquet(path).count()
    if count:
        log.warning("%s (%d): listed in %s", title, count, path)
    return Findings(path, count)


def _format_row(row: Row) -> str:
    if len(row) == 1:
        return repr(row[0])
    return ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
