"""Build normalized name keys and map tables from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.regions import boundaries, keys, matching
from tilth.reporting import warn_about
from tilth.schemas import BOUNDARIES, CLIMATE_READINGS, FORECASTS, HARVESTS, NAME_FIXES
from tilth.sources.parquet import read_table, read_tables
from tilth.sources.scratch import materialize

MAP_YEAR = 2018


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct department name in the data with its three join keys."""
    harvests, readings, forecasts, fixes = read_tables(
        spark, data_dir, HARVESTS, CLIMATE_READINGS, FORECASTS, NAME_FIXES
    )
    name_dfs = [
        harvests.select("department"),
        readings.select("nom_dep"),
        forecasts.select("nom_dep"),
    ]
    return keys.canonical_names(name_dfs, fixes)


def region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the official name of every boundary feature, inferring the name property."""
    return boundaries.region_table(read_table(spark, data_dir, BOUNDARIES))


def region_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from canonical key to official name, and report name collisions."""
    lagged_regions = materialize(_load_regions_with_previous_name(spark, data_dir))
    warn_about(
        "region names that collide", matching.find_name_collisions(lagged_regions)
    )
    return matching.build_region_lookup(lagged_regions)


def region_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features whose name differs from the previous name with the same key."""
    return matching.find_name_collisions(
        _load_regions_with_previous_name(spark, data_dir)
    )


def region_year_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean production and yield in 2018 for every map region."""
    harvests, fixes = read_tables(spark, data_dir, HARVESTS, NAME_FIXES)
    return matching.aggregate_harvests_by_region(
        harvests, region_table(spark, data_dir), fixes, MAP_YEAR
    )


def _load_regions_with_previous_name(spark: SparkSession, data_dir: str) -> DataFrame:
    fixes = read_table(spark, data_dir, NAME_FIXES)
    return matching.with_previous_name(region_table(spark, data_dir), fixes)
