"""Data-quality queries that run on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.audit import climate, gaps, plausibility, readiness, reconciliation
from tilth.cleaning.climate import select_valid_readings
from tilth.cleaning.harvests import clean_yields
from tilth.operators import profiles
from tilth.operators.joins import join_group_stats
from tilth.operators.tables import union_tagged
from tilth.reporting import log_summary
from tilth.schemas import CLIMATE_READINGS, HARVEST_MEASURES, HARVESTS, SERIES_KEY
from tilth.sources.parquet import read_table, read_tables
from tilth.sources.scratch import materialize


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each known data-quality issue in both raw tables."""
    return readiness.data_quality_audit(*_read_raw_tables(spark, data_dir))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, duplicates and incomplete rows for both raw tables, and log column types."""
    harvests, readings = _read_raw_tables(spark, data_dir)
    harvests = harvests.drop("row_no")
    log_summary(
        "type",
        _union_with_table_name(
            profiles.column_types(harvests), profiles.column_types(readings)
        ),
    )
    return _union_with_table_name(
        profiles.profile_table(harvests, HARVEST_MEASURES),
        profiles.profile_table(readings, ["value"], [*SERIES_KEY, "metric"]),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every column of both raw tables."""
    harvests, readings = _read_raw_tables(spark, data_dir)
    return _union_with_table_name(
        profiles.missing_values(harvests), profiles.missing_values(readings)
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact quartiles for the numeric columns of both raw tables."""
    harvests, readings = _read_raw_tables(spark, data_dir)
    return _union_with_table_name(
        profiles.describe_columns(harvests, ["year", *HARVEST_MEASURES]),
        profiles.describe_columns(readings, ["year", "value"]),
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values and the distinct count of each string column."""
    harvests, readings = _read_raw_tables(spark, data_dir)
    return _union_with_table_name(
        profiles.frequent_values(harvests, ["department"], 15),
        profiles.frequent_values(
            readings, ["scenario", "nom_dep", "code_dep", "metric"], 10
        ),
    )


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of reported yields (40 bins) and climate values (60 bins)."""
    harvests, readings = _read_raw_tables(spark, data_dir)
    yield_histogram = profiles.histogram(harvests, "yield", 40)
    return yield_histogram.unionByName(profiles.histogram(readings, "value", 60))


def scenario_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the years, dates, departments and metrics covered by each scenario."""
    return climate.scenario_coverage(read_table(spark, data_dir, CLIMATE_READINGS))


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incomplete yearly series and log the distribution of rows per series."""
    series_counts = materialize(
        climate.day_completeness(read_table(spark, data_dir, CLIMATE_READINGS))
    )
    incomplete_count = series_counts.agg(F.count_if("incomplete").alias("n_incomplete"))
    log_summary(
        "series",
        join_group_stats(
            profiles.describe_columns(series_counts, ["n_days"]), incomplete_count
        ),
    )
    return series_counts


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years from 1982 to 2014 in which a department has no historical readings."""
    return climate.coverage_gaps(read_table(spark, data_dir, CLIMATE_READINGS))


def scenario_department_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each future scenario's missing and extra departments versus historical data."""
    return climate.scenario_department_diff(
        read_table(spark, data_dir, CLIMATE_READINGS)
    )


def value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, infinite and negative counts and the value range per historical metric."""
    return climate.value_quality(read_table(spark, data_dir, CLIMATE_READINGS))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per scenario and metric."""
    return climate.approx_value_quantiles(read_table(spark, data_dir, CLIMATE_READINGS))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct departments, department-days and readings per scenario."""
    return climate.approx_coverage_counts(read_table(spark, data_dir, CLIMATE_READINGS))


def missing_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate missing yield, area and production values, with all marginal totals."""
    return gaps.missing_crosstab(read_table(spark, data_dir, HARVESTS))


def missing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing yields by department and year, in long format."""
    return gaps.missing_matrix(read_table(spark, data_dir, HARVESTS))


def missing_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing yields in wide format: one row per department, one column per year."""
    return gaps.wide_missing_matrix(read_table(spark, data_dir, HARVESTS))


def missing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing harvest measures per year."""
    return gaps.missing_by_year(read_table(spark, data_dir, HARVESTS))


def missing_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing harvest measures per department and rank the top 30 by missing yields."""
    harvests = read_table(spark, data_dir, HARVESTS)
    return gaps.with_missing_yield_rank(gaps.missing_by_department(harvests))


def yield_recoverability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing yields recoverable from production and area, and summarize their values."""
    return gaps.yield_recoverability(read_table(spark, data_dir, HARVESTS))


def ratio_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yield with production / area, rank the top 20 discrepancies and log totals."""
    ratio_checks = plausibility.check_ratio_consistency(
        read_table(spark, data_dir, HARVESTS)
    )
    log_summary(
        "yield against production / area", plausibility.ratio_summary(ratio_checks)
    )
    return plausibility.with_discrepancy_rank(ratio_checks)


def yield_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a yield more than 1.5 IQRs below Q1 or above Q3."""
    return plausibility.yield_outliers(read_table(spark, data_dir, HARVESTS))


def suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return harvest rows with zero area, zero production or a very small area."""
    return plausibility.suspect_rows(read_table(spark, data_dir, HARVESTS))


def reconcile_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each department is in harvests, historical climate or both; log totals."""
    reconciled_df = materialize(
        reconciliation.reconcile_departments(*_read_raw_tables(spark, data_dir))
    )
    log_summary(
        "department names", reconciliation.reconciliation_summary(reconciled_df)
    )
    return reconciled_df


def fuzzy_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest climate departments for harvest departments that have no exact match."""
    reconciled_df = reconciliation.reconcile_departments(
        *_read_raw_tables(spark, data_dir)
    )
    return reconciliation.fuzzy_name_match(reconciled_df)


def mismatch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped for each unmatched department and log the overall loss."""
    name_profiles = materialize(
        reconciliation.profile_department_names(*_read_raw_tables(spark, data_dir))
    )
    log_summary("harvest rows", reconciliation.harvest_match_rates(name_profiles))
    return reconciliation.mismatch_impact(name_profiles)


def year_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count harvest and historical climate rows per year, and log their year ranges."""
    overlap = materialize(
        reconciliation.year_overlap(*_read_raw_tables(spark, data_dir))
    )
    log_summary("years", reconciliation.year_spans(overlap))
    return overlap


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department-year keys of cleaned yields that have no historical climate data."""
    harvests, readings = _read_raw_tables(spark, data_dir)
    return reconciliation.orphan_keys(
        clean_yields(harvests, readings), select_valid_readings(readings)
    )


def join_gap_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why harvest rows would have missing climate values after the join."""
    return readiness.join_gap_reasons(*_read_raw_tables(spark, data_dir))


def usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw harvest rows usable for modelling, and excluded rows by reason."""
    return readiness.usable_rows(*_read_raw_tables(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the harvest rows remaining after each successive cleaning rule."""
    return readiness.cleaning_funnel(*_read_raw_tables(spark, data_dir))


def _read_raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, HARVESTS, CLIMATE_READINGS)


def _union_with_table_name(
    harvests_report: DataFrame, readings_report: DataFrame
) -> DataFrame:
    reports = {HARVESTS.name: harvests_report, CLIMATE_READINGS.name: readings_report}
    return union_tagged("table_name", reports)
