"""Yield changes and the land and carbon cost of maintaining historical production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.aggregates import exact_mean, total, sum_where
from tilth.functions.numbers import percent
from tilth.operators.joins import lookup_join
from tilth.operators.ordering import with_row_numbers, with_top_k_rank
from tilth.operators.tables import all_not_null, nan_to_null, slice_panel
from tilth.settings import ImpactSettings

HA_PER_KM2 = 100


def department_outlook(
    forecasts: DataFrame, yields: DataFrame, settings: ImpactSettings = ImpactSettings()
) -> DataFrame:
    """Compute yield change and required land per scenario and department present in both periods.

    The result is the input to the other functions in this module. Materialize it before passing
    it to a function that ranks departments, since ranking reads it twice.
    """
    historical = (
        nan_to_null(slice_panel(yields, years=settings.past_years))
        .groupBy("nom_dep")
        .agg(
            exact_mean("yield").alias("hist_yield"),
            exact_mean("area").alias("hist_area"),
        )
    )
    future = (
        nan_to_null(slice_panel(forecasts, years=settings.future_years))
        .filter(all_not_null(["nom_dep", "predicted_yield"]))
        .groupBy("scenario", "nom_dep")
        .agg(exact_mean("predicted_yield").alias("future_yield"))
    )
    return (
        lookup_join(future, historical, ["nom_dep"], "inner")
        .withColumn("abs_change", F.col("future_yield") - F.col("hist_yield"))
        .withColumn("pct_change", F.try_divide("abs_change", "hist_yield") * 100)
        .withColumn("hist_production", F.col("hist_yield") * F.col("hist_area"))
        .withColumn(
            "future_area_needed", F.try_divide("hist_production", "future_yield")
        )
        .withColumn("extra_land_ha", F.col("future_area_needed") - F.col("hist_area"))
        .withColumn("co2_t", settings.co2_t_per_ha * F.col("extra_land_ha"))
    )


def yield_vulnerability(outlook: DataFrame) -> DataFrame:
    """Rank all departments within each scenario, largest percentage yield decline first."""
    changes = outlook.select(
        "scenario", "nom_dep", "hist_yield", "future_yield", "abs_change", "pct_change"
    )
    order_by = [F.asc_nulls_last("pct_change"), "nom_dep"]
    return with_row_numbers(changes, "place", order_by, ["scenario"])


def vulnerability_summary(outlook: DataFrame) -> DataFrame:
    """Return the declining department count, mean change and worst department per scenario."""
    sort_key = F.struct("pct_change", "nom_dep")
    worst = F.min(F.when(F.isnotnull("pct_change"), sort_key))
    return outlook.groupBy("scenario").agg(
        F.count("*").alias("n_departments"),
        F.count_if(F.col("pct_change") < 0).alias("n_declining"),
        F.avg("pct_change").alias("mean_pct_change"),
        worst["nom_dep"].alias("worst_department"),
        worst["pct_change"].alias("worst_pct_change"),
    )


def land_use(outlook: DataFrame, n_top: int = 15) -> DataFrame:
    """Return extra land and its carbon cost per department, ranking the ``n_top`` largest."""
    requirements = outlook.select(
        "scenario",
        "nom_dep",
        "future_yield",
        "hist_area",
        "hist_production",
        "future_area_needed",
        "extra_land_ha",
        "co2_t",
    )
    order_by = [F.desc("extra_land_ha"), "nom_dep"]
    has_estimate = F.isnotnull("extra_land_ha")
    return with_top_k_rank(
        requirements,
        "top_place",
        n_top,
        order_by,
        ["nom_dep"],
        ["scenario"],
        has_estimate,
    )


def carbon_totals(
    outlook: DataFrame, settings: ImpactSettings = ImpactSettings()
) -> DataFrame:
    """Compute the national land requirement and carbon cost per scenario. Gains offset losses."""
    extra_land = F.col("extra_land_ha")
    return (
        outlook.groupBy("scenario")
        .agg(*_area_totals())
        .withColumns(
            {
                "extra_land_km2": extra_land / HA_PER_KM2,
                "area_increase_pct": percent(extra_land, "hist_area_ha"),
                "co2_t": settings.co2_t_per_ha * extra_land,
            }
        )
    )


def with_weakest_flag(outlook: DataFrame, n_weakest: int) -> DataFrame:
    """Flag each scenario's lowest future yields as ``dropped``, breaking ties by descending name."""
    order_by = ["future_yield", F.desc("nom_dep")]
    ranked = with_top_k_rank(
        outlook, "dropped", n_weakest, order_by, ["nom_dep"], ["scenario"]
    )
    return ranked.withColumn("dropped", F.isnotnull("dropped"))


def reallocation_gain(
    outlook: DataFrame, settings: ImpactSettings = ImpactSettings()
) -> DataFrame:
    """Compute per-scenario savings from moving production out of the lowest-yield departments."""
    is_dropped = F.col("dropped")
    kept_mean_yield = F.avg(F.when(~is_dropped, F.col("future_yield")))
    reallocated_area = F.try_divide(
        sum_where(is_dropped, "hist_production"), kept_mean_yield
    )
    totals = (
        with_weakest_flag(outlook, settings.n_weakest_dropped)
        .groupBy("scenario")
        .agg(
            *_area_totals(),
            F.count_if(~is_dropped).alias("n_kept"),
            kept_mean_yield.alias("kept_mean_yield"),
            (sum_where(~is_dropped, "future_area_needed") + reallocated_area).alias(
                "footprint_ha"
            ),
            sum_where(is_dropped, "hist_area").alias("freed_land_ha"),
        )
    )
    land_saved = F.col("needed_area_ha") - F.col("footprint_ha")
    co2_saved = settings.co2_t_per_ha * land_saved
    return totals.select(
        "scenario",
        "n_kept",
        "kept_mean_yield",
        "footprint_ha",
        "freed_land_ha",
        (F.col("footprint_ha") - F.col("hist_area_ha")).alias("net_extra_ha"),
        land_saved.alias("land_saved_ha"),
        co2_saved.alias("co2_saved_t"),
        percent(co2_saved, settings.co2_t_per_ha * F.col("extra_land_ha")).alias(
            "co2_saved_pct"
        ),
    )


def _area_totals() -> list[Column]:
    return [
        total("hist_area").alias("hist_area_ha"),
        total("future_area_needed").alias("needed_area_ha"),
        total("extra_land_ha").alias("extra_land_ha"),
    ]
