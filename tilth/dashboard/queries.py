"""Named queries that build the dashboard tables from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.dashboard import history, projection, tables
from tilth.regions.boundaries import region_table
from tilth.schemas import BOUNDARIES, FORECASTS, HARVESTS, NAME_FIXES
from tilth.sources.parquet import read_table, read_tables

DASHBOARD_GROWTH_PCT = 2.0


def history_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed harvests matched to the official department names used on the map."""
    harvests, boundaries, fixes = read_tables(
        spark, data_dir, HARVESTS, BOUNDARIES, NAME_FIXES
    )
    return tables.build_history_table(harvests, region_table(boundaries), fixes)


def projection_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project area and production per department, assuming 2 percent annual area growth."""
    forecasts, harvests, boundaries, fixes = read_tables(
        spark, data_dir, FORECASTS, HARVESTS, BOUNDARIES, NAME_FIXES
    )
    baseline = history.baseline_area(harvests)
    regions = region_table(boundaries)
    return tables.build_projection_table(
        forecasts, baseline, regions, fixes, DASHBOARD_GROWTH_PCT
    )


def dashboard_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments that the dashboard cannot map or project."""
    harvests, forecasts, boundaries, fixes = read_tables(
        spark, data_dir, HARVESTS, FORECASTS, BOUNDARIES, NAME_FIXES
    )
    return tables.dashboard_warnings(
        harvests, forecasts, region_table(boundaries), fixes
    )


def historical_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national production, area and area-weighted yield for each observed year."""
    return history.historical_kpis(read_table(spark, data_dir, HARVESTS))


def baseline_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's 2014 area, the baseline for all projections."""
    return history.baseline_area(read_table(spark, data_dir, HARVESTS))


def department_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's yield, area and production time series for trend charts."""
    return history.department_series(read_table(spark, data_dir, HARVESTS))


def predicted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute projected production, area and weighted yield across the mapped departments."""
    return projection.predicted_kpis(projection_dashboard(spark, data_dir))


def scenario_growth_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national area and production per scenario, year and supported growth rate."""
    forecasts, harvests = read_tables(spark, data_dir, FORECASTS, HARVESTS)
    predictions = projection.select_valid_forecasts(forecasts)
    return projection.scenario_growth_totals(
        predictions, history.baseline_area(harvests)
    )
