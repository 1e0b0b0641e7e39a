"""Summary report of financial, food security, land and carbon metrics per scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.impact.land import (
    carbon_totals,
    department_outlook,
    reallocation_gain,
    vulnerability_summary,
)
from tilth.impact.money import financial_impact
from tilth.operators.joins import lookup_join
from tilth.schemas import SILVER_YIELD
from tilth.settings import ImpactSettings
from tilth.sources.csv_files import read_forecast_csv
from tilth.sources.parquet import read_table
from tilth.sources.scratch import materialize


def impact_report(
    forecasts: DataFrame, yields: DataFrame, settings: ImpactSettings = ImpactSettings()
) -> DataFrame:
    """Build one row per forecast scenario, with zero counts if it has no comparable departments."""
    outlook = materialize(department_outlook(forecasts, yields, settings))
    sections = [
        vulnerability_summary(outlook),
        carbon_totals(outlook, settings).select("scenario", "extra_land_ha", "co2_t"),
        reallocation_gain(outlook, settings).select(
            "scenario", "land_saved_ha", "co2_saved_t"
        ),
    ]
    report = financial_impact(forecasts, yields, settings).select(
        "scenario", "impact_usd"
    )
    for section in sections:
        report = lookup_join(report, section, ["scenario"])
    return report.fillna(0, ["n_departments", "n_declining"])


def run_impact_report(
    spark: SparkSession,
    silver_dir: str,
    forecast_dir: str,
    settings: ImpactSettings = ImpactSettings(),
) -> DataFrame:
    """Build the report from a stored silver yield table and a directory of published forecasts."""
    yields = read_table(spark, silver_dir, SILVER_YIELD)
    return impact_report(read_forecast_csv(spark, forecast_dir), yields, settings)
