"""Impact queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.cleaning.harvests import clean_yields
from tilth.impact import land, money
from tilth.impact.report import run_impact_report
from tilth.schemas import CLIMATE_READINGS, FORECASTS, HARVESTS, SILVER_YIELD
from tilth.settings import ImpactSettings
from tilth.sources.parquet import read_tables, write_table
from tilth.sources.scratch import materialize, create_scratch_folder
from tilth.threads import run_concurrently


def financial_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain from growing only in the top 70 departments, per scenario and on average."""
    per_scenario = money.financial_impact(*_load_forecasts_and_yields(spark, data_dir))
    return money.with_overall_impact(per_scenario)


def yield_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by yield change from the historical baseline to mid-century."""
    return land.yield_vulnerability(_load_outlook(spark, data_dir))


def land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra land each department needs to maintain production, and its carbon cost."""
    return land.land_use(materialize(_load_outlook(spark, data_dir)))


def carbon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the land and carbon cost of maintaining national production."""
    return land.carbon_totals(_load_outlook(spark, data_dir))


def reallocation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute land and carbon saved by moving production out of the 20 lowest-yield departments."""
    return land.reallocation_gain(materialize(_load_outlook(spark, data_dir)))


def reallocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's area and production, flagging those a reallocation would drop."""
    outlook = materialize(_load_outlook(spark, data_dir))
    flagged = land.with_weakest_flag(outlook, ImpactSettings.n_weakest_dropped)
    return flagged.select(
        "scenario", "nom_dep", "future_yield", "hist_area", "hist_production", "dropped"
    )


def _load_forecasts_and_yields(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    forecasts, *raw_tables = read_tables(
        spark, data_dir, FORECASTS, HARVESTS, CLIMATE_READINGS
    )
    return forecasts, clean_yields(*raw_tables)


def _load_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return land.department_outlook(*_load_forecasts_and_yields(spark, data_dir))
