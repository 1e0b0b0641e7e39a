"""Reconcile published forecasts with the results of their two downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.deliveries.ingest import FORECAST_FILES, ingest_forecasts
from tilth.impact.land import carbon_totals, department_outlook
from tilth.impact.money import financial_impact
from tilth.operators.joins import lookup_join
from tilth.operators.tables import literal_table
from tilth.schemas import SILVER_YIELD
from tilth.sources.csv_files import forecast_output, read_forecast_csv, read_lines
from tilth.sources.parquet import read_table
from tilth.sources.scratch import materialize


def reconcile_handover(
    spark: SparkSession,
    forecast_dir: str,
    silver_dir: str,
    reports_dir: str | None = None,
) -> DataFrame:
    """Return the published and loaded row counts and the impact metrics for each scenario.

    Both consumers read the same three outputs, resolving columns by header name. A missing output
    or column raises an error, and every line that the loader rejects is reported.
    """
    scenarios = FORECAST_FILES.values()
    published = materialize(read_forecast_csv(spark, forecast_dir, scenarios))
    output_paths = [forecast_output(forecast_dir, scenario) for scenario in scenarios]
    ingest_result = ingest_forecasts(read_lines(spark, *output_paths))
    ingest_result.warn(reports_dir)
    yields = read_table(spark, silver_dir, SILVER_YIELD)
    summaries = [
        published.groupBy("scenario").agg(F.count("*").alias("n_written")),
        ingest_result.rows.groupBy("scenario").agg(
            F.count("*").alias("n_loaded"),
            F.count_distinct("department").alias("n_departments"),
        ),
        financial_impact(published, yields).select("scenario", "impact_usd"),
        carbon_totals(department_outlook(published, yields)).select(
            "scenario", "extra_land_ha"
        ),
    ]
    scenario_files = [
        {"scenario": scenario, "file_name": name}
        for name, scenario in FORECAST_FILES.items()
    ]
    report = literal_table(spark, scenario_files)
    for summary in summaries:
        report = lookup_join(report, summary, ["scenario"])
    return report.fillna(0, ["n_written", "n_loaded", "n_departments"])
