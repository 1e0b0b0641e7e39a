"""Incremental merge of late-arriving deliveries into the stored daily and yearly tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.features.yearly import climate_features
from tilth.functions.calendar import harvest_year
from tilth.operators.joins import semi_join
from tilth.schemas import GOLD_FEATURES, YEAR_KEY
from tilth.settings import FeatureSettings
from tilth.sources.keyed_table import LAST_COMMIT, KeyedTable
from tilth.sources.scratch import materialize, create_scratch_folder
from tilth.streaming.daily_store import DailyClimateStore

# Commit label for a store's initial load.
INITIAL = "initial"


def merge_deliveries(store: DailyClimateStore, late_readings: DataFrame) -> list[int]:
    """Merge deliveries in ``delivery_no`` order and return the newly merged delivery numbers.

    Late readings are scanned once and partitioned by delivery, so each merge reads one partition.
    """
    spark = late_readings.sparkSession
    delivery_col = F.col("delivery_no")
    staging_path = f"{create_scratch_folder(spark, 'deliveries')}/readings"
    late_readings.write.partitionBy("delivery_no").parquet(staging_path)
    staged = spark.read.schema(late_readings.schema).parquet(staging_path)
    deliveries = (
        staged.select(delivery_col).distinct().orderBy(delivery_col).toLocalIterator()
    )
    return [
        n
        for (n,) in deliveries
        if store.add(staged.filter(delivery_col == n), f"delivery_{n}")
    ]


class FeatureStore:
    """Yearly features kept in sync with the daily table, both stored under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: FeatureSettings = FeatureSettings(),
    ) -> None:
        self.daily = DailyClimateStore(spark, folder)
        self.yearly = KeyedTable(spark, folder, GOLD_FEATURES, YEAR_KEY)
        self.settings = settings

    def start(self, readings: DataFrame) -> None:
        """Load the initial readings and store the features for every year they cover."""
        self.daily.add(readings, INITIAL)
        self.yearly.merge(climate_features(self.daily.days(), self.settings), INITIAL)

    def refresh(self, readings: DataFrame, label: str) -> bool:
        """Merge late readings and recompute only the affected years. Idempotent per ``label``.

        An autumn reading also counts toward the next year's winter precipitation. For the same
        reason, recomputing a year also requires the previous year's daily rows.
        """
        if self.yearly.has_merged(label):
            return False
        self.daily.add(readings, label)
        upserted_days = self.daily.days_touched_by(label)
        affected_years = materialize(
            _affected_year_keys(upserted_days, harvest_year(self.settings))
        )
        daily_df = self.daily.days_in(
            _affected_year_keys(affected_years, F.try_subtract("year", F.lit(1)))
        )
        recomputed = semi_join(
            climate_features(daily_df, self.settings), affected_years, YEAR_KEY
        )
        return self.yearly.merge(recomputed, label)

    def features(self) -> DataFrame:
        """Return the current features; ``refreshed`` flags rows written after the initial load."""
        refreshed = F.col(LAST_COMMIT) > (self.yearly.commit_number(INITIAL) or 0)
        return self.yearly.read().select(
            *GOLD_FEATURES.columns, refreshed.alias("refreshed")
        )


def _affected_year_keys(df: DataFrame, other_year: Column) -> DataFrame:
    year_col = F.explode(F.array("year", other_year)).alias("year")
    return df.select("scenario", "nom_dep", year_col).distinct()
