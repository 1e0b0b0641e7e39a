"""National trends and per-department or per-zone summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.cleaning.climate import historical
from tilth.features.annual import SERIES_KEY, series_values
from tilth.functions.aggregates import exact_mean, weighted_mean
from tilth.functions.numbers import holds, present
from tilth.operators.joins import lookup_join
from tilth.operators.ordering import top_k_per_group
from tilth.operators.quantiles import MEDIAN, describe_groups
from tilth.operators.tables import all_not_null, nan_to_null
from tilth.settings import MAX_TEMPERATURE, ZERO_CELSIUS_K
from tilth.sources.scratch import materialize

# Departments with a numeric code below this threshold are classified as northern.
FIRST_SOUTHERN_CODE = 40
NORTH, SOUTH = "North/Center", "South"


def most_frequent_metric(readings: DataFrame) -> str | None:
    """Return the metric with the most rows, breaking ties by name, or ``None`` if there is none."""
    counts = readings.filter(F.isnotnull("metric")).groupBy("metric").count()
    top_row = counts.orderBy(F.desc("count"), "metric").first()
    return top_row.metric if top_row else None


def national_climate_trend(readings: DataFrame, metric: str | None = None) -> DataFrame:
    """Compute a metric's national mean per scenario and year, weighting each series equally.

    Defaults to the most frequent metric, which is resolved first so that the filter can be
    pushed down to the main scan.
    """
    if metric is None:
        metric = most_frequent_metric(readings)
    values = series_values(readings.filter(F.col("metric") == F.lit(metric)))
    series_means = values.groupBy(*SERIES_KEY).agg(F.avg("value").alias("mean_value"))
    return series_means.groupBy("scenario", "year", "metric").agg(
        F.count("mean_value").alias("n_series"),
        F.avg("mean_value").alias("national_mean"),
    )


def national_yield_trend(yields: DataFrame) -> DataFrame:
    """Compute the unweighted mean yield per year."""
    by_year = yields.filter(F.isnotnull("year")).groupBy("year")
    return by_year.agg(F.count("*").alias("n_rows"), F.avg("yield").alias("mean_yield"))


def top_departments(harvests: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` departments by mean reported yield, computing medians only for those."""
    reported = nan_to_null(harvests).filter(all_not_null(["department", "yield"]))
    means = reported.groupBy("department").agg(exact_mean("yield").alias("mean_yield"))
    top_k = materialize(top_k_per_group(means, k, [F.desc("mean_yield"), "department"]))
    stats = _yield_stats(
        lookup_join(reported, top_k, ["department"], "left_semi"), "department"
    )
    ranked = lookup_join(top_k, stats.drop("mean_yield"), ["department"])
    return ranked.select("place", "department", "n_obs", "mean_yield", "median_yield")


def department_yield_stats(
    yields: DataFrame, min_observations: int = 20, max_std: float = 1.5
) -> DataFrame:
    """Compute yield statistics per department, flagging small samples and high variability."""
    return _yield_stats(yields, "nom_dep").withColumns(
        {
            "few_observations": F.col("n_obs") < min_observations,
            "high_variability": holds(present("std_yield") > max_std),
        }
    )


def zone_summary(
    exploration: DataFrame,
    readings: DataFrame,
    temperature_column: str = f"{MAX_TEMPERATURE}_mean",
) -> DataFrame:
    """Compute mean yield and Celsius temperature for the northern and southern zones.

    A row counts once for each code of its department, or once as southern if there is no code.
    Both sides are pre-aggregated per department, so rows are weighted instead of fanning out
    in the join.
    """
    code = F.col("code_dep")
    is_northern = code.rlike(r"\A[0-9]+\z") & (
        code.try_cast("double") < FIRST_SOUTHERN_CODE
    )
    zones = (
        historical(readings)
        .filter(code.isNotNull())
        .select("nom_dep", "code_dep")
        .distinct()
        .groupBy("nom_dep", F.when(is_northern, NORTH).otherwise(SOUTH).alias("zone"))
        .agg(F.count("*").alias("n_codes"))
    )
    department_stats = exploration.groupBy("nom_dep").agg(
        F.count("*").alias("n"),
        F.avg("yield").alias("yield"),
        F.avg(temperature_column).alias("kelvin"),
    )
    weight = F.col("n") * F.col("n_codes")
    return (
        lookup_join(department_stats, zones, ["nom_dep"])
        .fillna({"zone": SOUTH, "n_codes": 1})
        .groupBy("zone")
        .agg(
            F.sum(weight).alias("n_rows"),
            weighted_mean("yield", weight).alias("mean_yield"),
            (weighted_mean("kelvin", weight) - ZERO_CELSIUS_K).alias("mean_temp_c"),
        )
    )


def _yield_stats(yields: DataFrame, department_column: str) -> DataFrame:
    return describe_groups(yields, [department_column], "yield", MEDIAN).select(
        department_column,
        F.col("n").alias("n_obs"),
        F.col("mean_value").alias("mean_yield"),
        F.col("median").alias("median_yield"),
        F.col("std_value").alias("std_yield"),
    )
