"""Reconcile departments and years between the harvest table and historical climate data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.cleaning.climate import historical
from tilth.functions.aggregates import total, sum_where
from tilth.functions.names import audit_spelling
from tilth.functions.numbers import percent
from tilth.functions.text import strip
from tilth.operators.containment import find_substring_pairs
from tilth.operators.joins import lookup_join, anti_join, join_group_stats
from tilth.operators.tables import (
    nan_to_null,
    explode_records,
    trimmed_names,
    union_tagged,
)
from tilth.schemas import DEPARTMENT_YEAR_KEY
from tilth.sources.scratch import materialize


def reconcile_departments(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each trimmed department name with ``in_yield`` and ``in_climate`` flags."""
    names = _union_sources(
        trimmed_names(harvests, "department").toDF("nom_dep"),
        trimmed_names(historical(readings), "nom_dep"),
    )
    return names.groupBy("nom_dep").agg(
        F.bool_or(_is_yield_source()).alias("in_yield"),
        F.bool_or(~_is_yield_source()).alias("in_climate"),
    )


def reconciliation_summary(reconciled: DataFrame) -> DataFrame:
    """Return one row counting the names in each source, in both and in only one."""
    in_yield = F.col("in_yield")
    in_climate = F.col("in_climate")
    return reconciled.agg(
        F.count_if(in_yield).alias("yield_names"),
        F.count_if(in_climate).alias("climate_names"),
        F.count_if(in_yield & in_climate).alias("both"),
        F.count_if(~in_climate).alias("yield_only"),
        F.count_if(~in_yield).alias("climate_only"),
    )


def fuzzy_name_match(reconciled: DataFrame) -> DataFrame:
    """Suggest climate department names for unmatched harvest department names.

    A ``match`` has the same normalized key. Only names without one fall back to ``similar``
    candidates, where either key is a substring of the other.
    """
    keyed = materialize(reconciled.withColumn("key", audit_spelling("nom_dep"))).filter(
        "key != ''"
    )
    source = (
        keyed.filter("NOT in_climate")
        .select("nom_dep", "key")
        .toDF("yield_name", "yield_key")
    )
    target = (
        keyed.filter("in_climate")
        .select("nom_dep", "key")
        .toDF("climate_name", "climate_key")
    )
    matches = lookup_join(source, target, {"climate_key": "yield_key"}, "inner")

    unmatched_keys = anti_join(source, target, {"climate_key": "yield_key"}).select(
        "yield_key"
    )
    target_keys = target.select("climate_key")
    substrings = find_substring_pairs(
        unmatched_keys.toDF("part"), target_keys.toDF("whole")
    )
    superstrings = find_substring_pairs(
        target_keys.toDF("part"), unmatched_keys.toDF("whole")
    )
    pairs = substrings.union(superstrings.select("whole", "part")).toDF(
        "yield_key", "climate_key"
    )
    similar = lookup_join(
        lookup_join(pairs, source, ["yield_key"], "inner"),
        target,
        ["climate_key"],
        "inner",
    )
    suggestions = union_tagged("kind", {"match": matches, "similar": similar})
    return suggestions.select("yield_name", "climate_name", "kind")


def profile_department_names(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Profile each trimmed department name, including null.

    Returns its match status (``side``), row counts per source and summary statistics.
    """
    grouped = nan_to_null(harvests).groupBy(
        F.col("department").alias("nom_dep"), "year"
    )
    yearly_stats = _union_sources(
        grouped.agg(
            F.count("*").alias("count"),
            F.count("yield").alias("n_yields"),
            F.sum("yield").alias("yield_sum"),
            F.count("area").alias("n_areas"),
            F.sum("area").alias("area_sum"),
        ),
        historical(readings).groupBy(*DEPARTMENT_YEAR_KEY).count(),
    )
    return (
        yearly_stats.groupBy(strip("nom_dep").alias("nom_dep"))
        .agg(
            *_row_counts_by_source(),
            F.count_distinct("year").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("n_yields").alias("n_with_yield"),
            F.try_divide(F.sum("yield_sum"), F.sum("n_yields")).alias("mean_yield"),
            F.try_divide(F.sum("area_sum"), F.sum("n_areas")).alias("mean_area"),
        )
        .withColumn("side", F.when(F.isnotnull("nom_dep"), _match_status()))
    )


def mismatch_impact(profiles: DataFrame) -> DataFrame:
    """Quantify the data lost for each department that appears in only one source."""
    totals = profiles.agg(
        total("yield_rows").alias("all_yield_rows"),
        total("climate_rows").alias("all_climate_rows"),
    )
    n_rows = F.col("yield_rows") + F.col("climate_rows")
    source_total = F.when(F.col("side") == "yield_only", F.col("all_yield_rows"))
    return join_group_stats(profiles.filter(F.col("side") != "both"), totals).select(
        "nom_dep",
        "side",
        n_rows.alias("n_rows"),
        percent(n_rows, source_total.otherwise(F.col("all_climate_rows"))).alias(
            "pct_of_rows"
        ),
        "n_years",
        "first_year",
        "last_year",
        "n_with_yield",
        "mean_yield",
        "mean_area",
    )


def harvest_match_rates(profiles: DataFrame) -> DataFrame:
    """Return one row of counts and rates for harvests with and without a department match."""
    matched = sum_where(F.col("side") == "both", "yield_rows")
    unmatched = sum_where(F.col("side") == "yield_only", "yield_rows")
    return profiles.agg(
        total("yield_rows").alias("n_rows"),
        matched.alias("matched_rows"),
        percent(matched, total("yield_rows")).alias("matched_pct"),
        unmatched.alias("unmatched_rows"),
        percent(unmatched, total("yield_rows")).alias("unmatched_pct"),
    )


def year_overlap(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each year's row counts per source and its match status (``side``)."""
    counts = _union_sources(
        harvests.groupBy("year").count(), historical(readings).groupBy("year").count()
    )
    years = (
        counts.filter(F.isnotnull("year")).groupBy("year").agg(*_row_counts_by_source())
    )
    return years.withColumn("side", _match_status())


def year_spans(overlap: DataFrame) -> DataFrame:
    """Return the first year, last year and year count for each source and for their overlap."""
    in_yield = F.col("yield_rows") > 0
    in_climate = F.col("climate_rows") > 0
    spans = {"yield": in_yield, "climate": in_climate, "overlap": in_yield & in_climate}
    return overlap.select(
        explode_records(
            {
                "span": name,
                "first_year": F.min(F.when(in_span, F.col("year"))),
                "last_year": F.max(F.when(in_span, F.col("year"))),
                "n_years": F.count_if(in_span),
            }
            for name, in_span in spans.items()
        )
    )


def orphan_keys(yields: DataFrame, climate: DataFrame) -> DataFrame:
    """Return the department-year keys of cleaned yields that have no historical climate data.

    ``climate`` can be the daily table or the valid readings it is built from.
    """
    keys = yields.select(*DEPARTMENT_YEAR_KEY).distinct()
    return anti_join(keys, historical(climate), DEPARTMENT_YEAR_KEY)


def _union_sources(yields: DataFrame, climate: DataFrame) -> DataFrame:
    return union_tagged("source", {"yield": yields, "climate": climate})


def _is_yield_source() -> Column:
    return F.col("source") == "yield"


def _row_counts_by_source() -> list[Column]:
    return [
        sum_where(_is_yield_source(), "count").alias("yield_rows"),
        sum_where(~_is_yield_source(), "count").alias("climate_rows"),
    ]


def _match_status() -> Column:
    status = F.when(F.col("climate_rows") == 0, "yield_only")
    return status.when(F.col("yield_rows") == 0, "climate_only").otherwise("both")
