"""Build the dashboard's history, projection and warnings tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.dashboard.history import baseline_area, observed_harvests
from tilth.dashboard.projection import (
    select_valid_forecasts,
    with_production,
    find_departments_without_baseline,
)
from tilth.operators.joins import lookup_join, semi_join, require_unique
from tilth.operators.tables import union_tagged
from tilth.regions.matching import match_departments, unplaced, join_department_matches
from tilth.reporting import warn_about
from tilth.sources.scratch import materialize
from tilth.threads import run_concurrently


def build_history_table(
    harvests: DataFrame,
    regions: DataFrame,
    name_overrides: DataFrame,
    reports_dir: str | None = None,
) -> DataFrame:
    """Join observed harvests to their official map names and report unmatched departments."""
    observed = observed_harvests(harvests)
    matches = materialize(match_departments(observed, regions, name_overrides))
    warn_about(
        "observed departments without a map name", unplaced(matches), reports_dir
    )
    return join_department_matches(observed, matches)


def build_projection_table(
    forecasts: DataFrame,
    baseline: DataFrame,
    regions: DataFrame,
    name_overrides: DataFrame,
    growth_pct: float = 0.0,
    reports_dir: str | None = None,
) -> DataFrame:
    """Return projected area and production with map names.

    Departments missing a map name or baseline area are reported. Fails if ``baseline`` contains
    a duplicate department, even one without forecasts.
    """
    require_unique(baseline, ["department"], "the baseline area table")
    valid_forecasts = select_valid_forecasts(forecasts)
    # Build a single department lookup first, so the forecasts are joined only once.
    matches = match_departments(valid_forecasts, regions, name_overrides)
    departments = materialize(lookup_join(matches, baseline, ["department"]))
    missing_by_attribute = {
        "a map name": unplaced(departments),
        "a baseline area": departments.filter(F.isnull("area_baseline")).select(
            "department"
        ),
    }
    report_tasks = [
        partial(
            warn_about,
            f"forecast departments without {attribute}",
            missing,
            reports_dir,
        )
        for attribute, missing in missing_by_attribute.items()
    ]
    run_concurrently(forecasts.sparkSession, report_tasks)
    return with_production(
        lookup_join(valid_forecasts, departments, ["department"]), growth_pct
    )


def dashboard_warnings(
    harvests: DataFrame,
    forecasts: DataFrame,
    regions: DataFrame,
    name_overrides: DataFrame,
) -> DataFrame:
    """Return all departments missing a map name or baseline area, tagged by ``warning``."""
    forecast_departments = select_valid_forecasts(forecasts).select("department")
    candidates = {
        "history_unmatched": observed_harvests(harvests).select("department"),
        "forecast_unmatched": forecast_departments,
    }
    departments = materialize(union_tagged("warning", candidates).distinct())
    unmatched = semi_join(
        departments,
        unplaced(match_departments(departments, regions, name_overrides)),
        ["department"],
    )
    missing_baseline = find_departments_without_baseline(
        forecast_departments, baseline_area(harvests)
    )
    return unmatched.unionByName(
        missing_baseline.withColumn("warning", F.lit("no_baseline_area"))
    )
