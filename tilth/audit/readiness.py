"""Report how many harvest rows are usable for modelling and why the rest are excluded.

These reports only need counts, so harvest rows are pre-aggregated by key before joining.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.audit.gaps import missing_by_department
from tilth.audit.plausibility import SMALL_AREA_HA, with_outlier_flag
from tilth.cleaning.climate import historical, historical_coverage
from tilth.cleaning.harvests import with_recovered_yields
from tilth.functions.aggregates import total, sum_where
from tilth.functions.numbers import percent, present
from tilth.functions.text import strip
from tilth.operators.joins import with_isin_membership, with_membership
from tilth.operators.tables import (
    all_not_null,
    nan_to_null,
    explode_records,
    trimmed_names,
    union_all,
)
from tilth.schemas import DEPARTMENT_YEAR_KEY, HARVEST_MEASURES
from tilth.settings import DAILY_MEASURES, HISTORICAL, PRECIPITATION
from tilth.sources.scratch import materialize

_METRIC_FLAG_COLUMNS = {
    metric: f"has_{name}" for metric, name in DAILY_MEASURES.items()
}


def join_gap_reasons(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Count harvest rows that would be missing a climate metric after the join, by root cause."""
    metric_flags = materialize(_available_metrics(readings))
    gaps = _count_with_metric_flags(harvests, metric_flags).filter(
        ~F.col("has_climate")
    )
    gaps = _with_known_year(
        _with_known_department(gaps, "nom_dep", metric_flags), metric_flags
    )
    reason = (
        F.when(
            F.isnotnull("nom_dep") & ~F.col("known_department"), "dept_not_in_climate"
        )
        .when(~F.col("known_year"), "year_not_in_climate")
        .otherwise("unknown")
    )
    missing_counts = [
        sum_where(~F.col(f"has_{name}"), "count").alias(f"no_{name}")
        for name in DAILY_MEASURES.values()
    ]
    return gaps.groupBy(reason.alias("reason")).agg(
        total("count").alias("n_rows"), *missing_counts
    )


def usable_rows(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row counting raw harvests with yield, climate or both, and those excluded."""
    has_climate = F.col("has_climate")
    return (
        _count_with_metric_flags(harvests, _available_metrics(readings))
        .agg(
            total("count").alias("n_rows"),
            total("n_yields").alias("with_yield"),
            sum_where(has_climate, "count").alias("with_climate"),
            sum_where(has_climate, "n_yields").alias("with_both"),
            total(F.col("count") - F.col("n_yields")).alias("lost_missing_yield"),
            sum_where(~has_climate, "n_yields").alias("lost_missing_climate"),
        )
        .withColumn("pct_usable", percent("with_both", "n_rows"))
    )


def cleaning_funnel(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the harvest rows remaining after each cumulative cleaning rule, in a single pass."""
    coverage = historical_coverage(readings)
    has_yield = (F.isnotnull("yield") | F.col("recovered")).alias("has_yield")
    has_area = (F.col("area") > 0).alias("has_area")
    flagged = _with_known_year(with_recovered_yields(harvests), coverage)
    counts = flagged.groupBy("department", "known_year", has_yield, has_area).count()
    rules = {
        "original": F.lit(True),
        "has_yield": F.col("has_yield"),
        "department": F.col("known_department"),
        "year": F.col("known_year"),
        "area": F.col("has_area"),
    }
    step_counts = [
        sum_where(rule, "count") for rule in accumulate(rules.values(), Column.__and__)
    ]
    steps = explode_records(
        {
            "step_no": i,
            "step": step,
            "n_rows": n,
            "pct_of_original": percent(n, step_counts[0]),
        }
        for i, (step, n) in enumerate(zip(rules, step_counts))
    )
    return _with_known_department(counts, "department", coverage).select(steps)


def data_quality_audit(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Quantify ten known data quality issues in the raw tables, scanning climate only once."""
    is_historical_precip = (F.col("scenario") == HISTORICAL) & (
        F.col("metric") == PRECIPITATION
    )
    counts = materialize(
        nan_to_null(readings)
        .groupBy("scenario", *DEPARTMENT_YEAR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~all_not_null(readings.columns)).alias("n_incomplete"),
            F.count_if(is_historical_precip).alias("n_rain"),
            F.count_if(is_historical_precip & (F.col("value") < 0)).alias(
                "n_negative_rain"
            ),
        )
    )
    climate_issues = _count_issues(
        counts,
        missing_climate=(total("n_incomplete"), total("n_rows")),
        negative_precipitation=(total("n_negative_rain"), total("n_rain")),
    )
    issues = union_all(
        [*_count_harvest_issues(harvests, historical(counts)), climate_issues]
    )
    return issues.withColumn("pct", percent("n", "total"))


def _count_harvest_issues(harvests: DataFrame, coverage: DataFrame) -> list[DataFrame]:
    checks = {
        **{f"missing_{name}": F.isnull(name) for name in HARVEST_MEASURES},
        "small_area": (F.col("area") >= 0) & (F.col("area") < SMALL_AREA_HA),
        "year_without_climate": F.isnotnull("year") & ~F.col("known_year"),
    }
    is_unmatched = F.isnotnull("department") & ~F.col("known_department")
    return [
        _count_issues(
            _with_known_year(nan_to_null(with_outlier_flag(harvests)), coverage),
            **{
                issue: (F.count_if(check), F.count("*"))
                for issue, check in checks.items()
            },
            yield_outlier=(F.count_if("outlier"), F.count("outlier")),
        ),
        _count_issues(
            _with_known_department(
                harvests.groupBy("department").count(), "department", coverage
            ),
            department_without_climate=(
                sum_where(is_unmatched, "count"),
                total("count"),
            ),
        ),
        _count_issues(
            missing_by_department(harvests),
            high_missing_department=(F.count_if("high_missing"), F.count("*")),
        ),
    ]


def _count_issues(rows: DataFrame, **issues: tuple[Column, Column]) -> DataFrame:
    """Return one row per issue from its (affected count, total count) aggregate expressions."""
    records = [
        {"issue": issue, "n": n, "total": n_total}
        for issue, (n, n_total) in issues.items()
    ]
    return rows.select(explode_records(records))


def _available_metrics(readings: DataFrame) -> DataFrame:
    """Flag which metrics have a value per historical department and year, including null keys."""
    has_value = present("value").isNotNull()
    flags = [
        F.bool_or(has_value & (F.col("metric") == metric)).alias(flag_col)
        for metric, flag_col in _METRIC_FLAG_COLUMNS.items()
    ]
    return historical(readings).groupBy(*DEPARTMENT_YEAR_KEY).agg(*flags)


def _count_with_metric_flags(harvests: DataFrame, metric_flags: DataFrame) -> DataFrame:
    counts = harvests.groupBy(F.col("department").alias("nom_dep"), "year").agg(
        F.count("*").alias("count"), F.count(present("yield")).alias("n_yields")
    )
    flag_cols = list(_METRIC_FLAG_COLUMNS.values())
    joined = counts.join(metric_flags, DEPARTMENT_YEAR_KEY, "left").fillna(
        False, flag_cols
    )
    return joined.withColumn("has_climate", F.least(*flag_cols))


def _with_known_department(
    rows: DataFrame, name_col: str, coverage: DataFrame
) -> DataFrame:
    """Flag rows whose department exists in ``coverage``, trimming names on both sides."""
    known_names = trimmed_names(coverage, "nom_dep")
    return with_membership(
        rows, "known_department", known_names, {"nom_dep": strip(name_col)}
    )


def _with_known_year(rows: DataFrame, coverage: DataFrame) -> DataFrame:
    return with_isin_membership(rows, "known_year", coverage, "year")
