"""Plausibility checks and outlier detection for harvest measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.numbers import holds, is_finite, percent, present
from tilth.operators.joins import join_group_stats
from tilth.operators.ordering import with_top_k_rank
from tilth.operators.quantiles import QUARTILES, describe_column
from tilth.operators.tables import all_not_null, nan_to_null

SMALL_AREA_HA = 100
DISCREPANCY_THRESHOLDS_PCT = (1, 5, 10)
RANKING_THRESHOLD_PCT = 5


def suspect_rows(
    harvests: DataFrame, small_area_ha: float = SMALL_AREA_HA
) -> DataFrame:
    """Return rows with zero area, zero production or a very small area, with a flag per rule."""
    rules = {
        "zero_area": F.col("area") == 0,
        "zero_production": F.col("production") == 0,
        "small_area": (F.col("area") > 0) & (F.col("area") < small_area_ha),
    }
    flagged_df = nan_to_null(harvests).withColumns(
        {name: holds(rule) for name, rule in rules.items()}
    )
    return flagged_df.filter(F.greatest(*rules))


def check_ratio_consistency(harvests: DataFrame) -> DataFrame:
    """Compare yield with production / area; ``over_pct`` is the highest threshold exceeded."""
    exceeded = [
        F.when(present("diff_pct") > threshold, threshold)
        for threshold in DISCREPANCY_THRESHOLDS_PCT
    ]
    return (
        nan_to_null(harvests)
        .filter(all_not_null(["yield", "production"]) & (F.col("area") > 0))
        .withColumn("yield_computed", F.try_divide("production", "area"))
        .withColumn("diff", F.abs(F.col("yield") - F.col("yield_computed")))
        .withColumn("diff_pct", percent("diff", "yield"))
        .withColumn("over_pct", F.greatest(F.lit(0), *exceeded))
        .drop("area", "production")
    )


def with_discrepancy_rank(ratio_checks: DataFrame, top_k: int = 20) -> DataFrame:
    """Add ``worst_place``, ranking the ``top_k`` discrepancies above ``RANKING_THRESHOLD_PCT``."""
    exceeds_threshold = present("diff_pct") > RANKING_THRESHOLD_PCT
    order_by = [F.desc("diff_pct"), "row_no"]
    return with_top_k_rank(
        ratio_checks,
        "worst_place",
        top_k,
        order_by,
        ["row_no"],
        among=exceeds_threshold,
    )


def ratio_summary(ratio_checks: DataFrame) -> DataFrame:
    """Return one row with the total count, counts above each threshold and ``diff`` statistics."""
    counts = ratio_checks.agg(
        F.count("*").alias("n_checked"),
        *[
            F.count_if(F.col("over_pct") >= threshold).alias(f"over_{threshold}_pct")
            for threshold in DISCREPANCY_THRESHOLDS_PCT
        ],
    )
    diff_stats = describe_column(nan_to_null(ratio_checks), "diff", QUARTILES)
    return join_group_stats(counts, diff_stats.drop("n"))


def compute_yield_iqr_bounds(harvests: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Return one row with yield outlier bounds, ``iqr_factor`` IQRs below Q1 and above Q3."""
    quartiles = describe_column(harvests.filter(is_finite("yield")), "yield", QUARTILES)
    q1, q3 = F.col("p25"), F.col("p75")
    return quartiles.select(
        (q1 - iqr_factor * (q3 - q1)).alias("low_bound"),
        (q3 + iqr_factor * (q3 - q1)).alias("high_bound"),
    )


def with_outlier_flag(harvests: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Add ``low_bound``, ``high_bound`` and an ``outlier`` flag (null unless yield is finite)."""
    bound_values = compute_yield_iqr_bounds(harvests, iqr_factor).first().asDict()
    bound_cols = {
        name: F.lit(bound).cast("double") for name, bound in bound_values.items()
    }
    is_outlier = ~F.col("yield").between(
        bound_cols["low_bound"], bound_cols["high_bound"]
    )
    return harvests.withColumns(
        {**bound_cols, "outlier": F.when(is_finite("yield"), is_outlier)}
    )


def yield_outliers(harvests: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Return rows with a yield outside the IQR bounds and their percentage of finite yields."""
    flagged_df = nan_to_null(with_outlier_flag(harvests, iqr_factor))
    outlier_rate = flagged_df.agg(
        percent(F.count_if("outlier"), F.count("outlier")).alias("outlier_pct")
    )
    return join_group_stats(flagged_df.filter("outlier").drop("outlier"), outlier_rate)
