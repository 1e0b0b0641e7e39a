"""Project future area and production from yield forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.dashboard.history import kpi_aggregates
from tilth.functions.aggregates import total
from tilth.functions.text import strip
from tilth.operators.joins import (
    lookup_join,
    anti_join,
    require_unique,
    join_group_stats,
)
from tilth.operators.tables import all_not_null, nan_to_null
from tilth.settings import BASELINE_YEAR

MAX_GROWTH_PCT = 10
PROJECTED_METRICS = ("production_pred", "area_adj", "yield_pred")

_SCENARIO_YEAR = ["scenario", "year"]


def select_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Select complete forecast rows, with a trimmed ``department`` and its ``yield_pred``."""
    valid = nan_to_null(forecasts).filter(
        all_not_null(["nom_dep", "year", "predicted_yield"])
    )
    return valid.select(
        "scenario",
        strip("nom_dep").alias("department"),
        "year",
        F.col("predicted_yield").alias("yield_pred"),
    )


def project_production(
    predictions: DataFrame,
    baseline: DataFrame,
    growth_pct: float = 0.0,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Compound each department's baseline area annually and multiply by the predicted yield.

    Adds the baseline columns, ``area_adj`` and ``production_pred``, all null if no baseline matches.
    Fails on duplicate departments in the baseline, since they would double-count production.
    """
    require_unique(baseline, ["department"], "the baseline area table")
    return with_production(
        lookup_join(predictions, baseline, ["department"]), growth_pct, baseline_year
    )


def with_production(
    df: DataFrame, growth_pct: float = 0.0, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Add ``area_adj`` and ``production_pred`` to predictions that include ``area_baseline``."""
    validate_growth_rate(growth_pct)
    area = F.col("area_baseline") * _growth_factor(
        F.lit(growth_pct / 100), baseline_year
    )
    return df.withColumns(
        {"area_adj": area, "production_pred": F.col("yield_pred") * area}
    )


def validate_growth_rate(growth_pct: float) -> None:
    """Raise ``ValueError`` if the annual growth rate is outside the supported range."""
    if not -MAX_GROWTH_PCT <= growth_pct <= MAX_GROWTH_PCT:
        raise ValueError(
            f"growth_pct must lie within {MAX_GROWTH_PCT} of zero: {growth_pct}"
        )


def find_departments_without_baseline(
    predictions: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return departments that have predictions but no baseline area to project from."""
    return anti_join(
        predictions.select("department").distinct(), baseline, ["department"]
    )


def predicted_kpis(projection: DataFrame, metric: str = "production_pred") -> DataFrame:
    """Compute KPIs per scenario and year over rows with a map match and a non-null ``metric``."""
    if metric not in PROJECTED_METRICS:
        raise ValueError(
            f"metric must be one of {', '.join(PROJECTED_METRICS)}: {metric!r}"
        )
    is_mappable = all_not_null(["department_geo", metric])
    kpis = conditional_kpi_aggregates(is_mappable, *PROJECTED_METRICS)
    return projection.groupBy(*_SCENARIO_YEAR).agg(
        F.count_if(is_mappable).alias("n_rows"), *kpis
    )


def conditional_kpi_aggregates(
    condition: Column, production: str, area: str, yield_: str
) -> list[Column]:
    """Return ``kpi_aggregates`` restricted to rows that satisfy ``condition``."""
    return kpi_aggregates(
        *[F.when(condition, F.col(name)) for name in (production, area, yield_)]
    )


def scenario_totals(projection: DataFrame) -> DataFrame:
    """Sum national area and production per scenario and year, including unmapped departments."""
    return projection.groupBy(*_SCENARIO_YEAR).agg(
        total("area_adj").alias("total_area"),
        total("production_pred").alias("total_production"),
    )


def scenario_growth_totals(
    predictions: DataFrame, baseline: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Compute national totals for each growth rate from -10 to 10 percent, in steps of 0.1.

    Growth is the same for all departments, so it is applied to the zero-growth totals to avoid
    exploding every forecast into 201 rows.
    """
    base_totals = scenario_totals(
        project_production(predictions, baseline, 0.0, baseline_year)
    )
    rates = F.sequence(F.lit(-10 * MAX_GROWTH_PCT), F.lit(10 * MAX_GROWTH_PCT))
    growth = _growth_factor(F.col("growth_per_mille") / 1000, baseline_year)
    scaled_totals = [
        F.when(F.col(name) == 0, 0.0).otherwise(F.col(name) * growth).alias(name)
        for name in ("total_area", "total_production")
    ]
    exploded = base_totals.withColumn("growth_per_mille", F.explode(rates))
    return exploded.select(*_SCENARIO_YEAR, "growth_per_mille", *scaled_totals)


def production_outlook(forecasts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add projected production at baseline area, and the national total, to each forecast row."""
    predictions = forecasts.withColumns(
        {"department": strip("nom_dep"), "yield_pred": F.col("predicted_yield")}
    )
    projection = project_production(predictions, baseline)
    national_total = F.col("total_production").alias("national_production")
    outlook = join_group_stats(projection, scenario_totals(projection), _SCENARIO_YEAR)
    return outlook.select(
        *forecasts.columns, "area_baseline", "production_pred", national_total
    )


def _growth_factor(rate: Column, baseline_year: int) -> Column:
    return F.pow(1 + rate, F.col("year").cast("double") - baseline_year)
