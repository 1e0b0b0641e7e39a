"""Incrementally updatable store for the cleaned daily climate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.cleaning.climate import select_valid_readings, clip_negative_precip
from tilth.operators.packing import sums_and_counts
from tilth.schemas import (
    DAY_KEY,
    DOUBLE,
    LONG,
    SERIES_KEY,
    SILVER_CLIMATE,
    YEAR_KEY,
    Table,
)
from tilth.settings import DAILY_MEASURES
from tilth.sources.keyed_table import (
    FIRST_COMMIT,
    LAST_COMMIT,
    KeyedTable,
    Partitioning,
)
from tilth.sources.scratch import materialize

BUCKETS_CONF_KEY = "spark.tilth.store.buckets"

_MEASURES = list(DAILY_MEASURES.values())

# A batch with fewer years than this gets larger tasks, and one with more gets smaller files.
_TYPICAL_YEAR_COUNT = 16

DAILY_TOTALS = Table(
    "daily_climate",
    {
        **{name: SILVER_CLIMATE.columns[name] for name in DAY_KEY},
        **{f"{name}_sum": DOUBLE for name in _MEASURES},
        **{f"{name}_n": LONG for name in _MEASURES},
    },
)


class DailyClimateStore:
    """Daily sums and counts of readings per measure, stored under ``folder``.

    A mean cannot be updated once negative precipitation has been clipped to zero, so averaging
    and clipping happen on read. The cost of a merge then depends on batch size, not table size.

    Rows are partitioned by year and split into ``n_buckets`` buckets by scenario and department
    (default: ``spark.tilth.store.buckets``). For a new store, use about one bucket per gigabyte
    of daily data per year; an existing store keeps its bucket count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int | None = None
    ) -> None:
        n_buckets = n_buckets or int(spark.conf.get(BUCKETS_CONF_KEY, "1"))
        partitioning = Partitioning("year", ["scenario", "nom_dep"], n_buckets)
        self.totals = KeyedTable(
            spark,
            folder,
            DAILY_TOTALS,
            DAY_KEY,
            additive=True,
            partitioning=partitioning,
            series=SERIES_KEY,
        )

    def add(self, readings: DataFrame, label: str) -> bool:
        """Aggregate readings by day and upsert the totals. Idempotent per ``label``."""
        partitioning = self.totals.partitioning
        partition_args = (
            partitioning.number(),
            _TYPICAL_YEAR_COUNT * partitioning.n_buckets,
        )
        daily_totals = sums_and_counts(
            select_valid_readings(readings), DAY_KEY, SERIES_KEY, *partition_args
        )
        return self.totals.merge(daily_totals, label, gathered=True)

    def days(self) -> DataFrame:
        """Return the full daily table, equivalent to cleaning all readings in a single batch."""
        return _compute_daily_means(self.totals.read()).select(*SILVER_CLIMATE.columns)

    def days_with_status(self, since: str) -> DataFrame:
        """Return daily rows marked ``inserted``, ``updated`` or ``unchanged`` since a label."""
        baseline_commit = self.totals.commit_number(since)
        if baseline_commit is None:
            raise ValueError(f"nothing was added under the label {since!r}")
        status = (
            F.when(F.col(FIRST_COMMIT) > baseline_commit, "inserted")
            .when(F.col(LAST_COMMIT) > baseline_commit, "updated")
            .otherwise("unchanged")
        )
        return _compute_daily_means(self.totals.read()).select(
            *SILVER_CLIMATE.columns, status.alias("status")
        )

    def days_touched_by(self, label: str) -> DataFrame:
        """Return the day keys upserted under ``label``, which must be the latest batch."""
        return self.totals.merged_rows(label).select(*DAY_KEY)

    def days_in(self, year_keys: DataFrame) -> DataFrame:
        """Read current daily rows by (``scenario``, ``nom_dep``, ``year``), pruning partitions."""
        totals = self.totals.read_matching(
            materialize(year_keys.select(*YEAR_KEY).distinct())
        )
        return _compute_daily_means(totals).select(*SILVER_CLIMATE.columns)


def _compute_daily_means(totals: DataFrame) -> DataFrame:
    means = {name: F.try_divide(f"{name}_sum", f"{name}_n") for name in _MEASURES}
    return clip_negative_precip(totals.withColumns(means))
