"""Correlations and least-squares quadratic fits, each computed in one or two aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.aggregates import pearson
from tilth.functions.numbers import holds, present
from tilth.operators.joins import join_group_stats
from tilth.operators.tables import literal_table, explode_records, union_all


def correlations_with(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Return ``feature``, ``n`` and Pearson ``r`` against the target, on pairwise complete rows."""
    long_df = df.select(*features, F.col(target).alias("_y")).unpivot(
        "_y", None, "feature", "_x"
    )
    feature_names_df = literal_table(
        df.sparkSession, [{"feature": name} for name in features]
    )
    by_feature = union_all([long_df.dropna(), feature_names_df]).groupBy("feature")
    return by_feature.agg(F.count("_x").alias("n"), pearson("_x", "_y").alias("r"))


def correlation_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.7
) -> DataFrame:
    """Correlate each column pair on rows complete in all ``columns``; flag ``|r| > threshold``."""
    pairs = explode_records(
        {"column_a": a, "column_b": b, "n": F.count("*"), "r": pearson(a, b)}
        for a, b in combinations(sorted(columns), 2)
    )
    correlations_df = df.select(*columns).dropna().select(pairs)
    return correlations_df.withColumn("is_high", holds(F.abs(present("r")) > threshold))


def fit_quadratics(points: DataFrame, group_col: str) -> DataFrame:
    """Fit ``y = coef_a * x^2 + coef_b * x + coef_c`` to each group of (``x``, ``y``) points.

    Groups need at least four points and three distinct ``x`` values. The fit centres and scales
    ``x`` to ``u`` and uses the orthogonal basis 1, u and ``u^2 - proj_coef * u - mean(u^2)``. Raw
    powers of values such as kelvin temperatures would cause catastrophic cancellation.
    """
    points = points.dropna(subset=["x", "y"])
    x, y = F.col("x"), F.col("y")
    x_min, x_max, x_mean, y_mean = (
        F.col(name) for name in ("x_min", "x_max", "x_mean", "y_mean")
    )
    stats_df = points.groupBy(group_col).agg(
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
        F.avg(x).alias("x_mean"),
        F.avg(y).alias("y_mean"),
    )

    x_range = x_max - x_min
    u = F.try_divide(x - x_mean, x_range)
    v = y - y_mean
    moment_terms = {
        "uu": u * u,
        "uuu": u**3,
        "uuuu": u**4,
        "uv": u * v,
        "uuv": u * u * v,
    }
    moments_df = (
        join_group_stats(points, stats_df, [group_col])
        .groupBy(*stats_df.columns)
        .agg(
            ((F.count("*") > 3) & F.bool_or((x_min < x) & (x < x_max))).alias("enough"),
            *[F.avg(term).alias(name) for name, term in moment_terms.items()],
        )
        .filter("enough")
    )

    uu, uuu, uuuu, uv, uuv = (F.col(name) for name in moment_terms)
    proj_coef = F.try_divide(uuu, uu)
    quad_coef = F.try_divide(uuv - proj_coef * uv, uuuu - proj_coef * uuu - uu * uu)
    coef_a = F.try_divide(quad_coef, x_range * x_range)
    slope = F.try_divide(F.try_divide(uv, uu) - quad_coef * proj_coef, x_range)
    return moments_df.select(
        group_col,
        "x_min",
        "x_max",
        coef_a.alias("coef_a"),
        (slope - 2 * coef_a * x_mean).alias("coef_b"),
        (y_mean - quad_coef * uu - (slope - coef_a * x_mean) * x_mean).alias("coef_c"),
    )


def evaluate_quadratics(fits_df: DataFrame, n_points: int = 100) -> DataFrame:
    """Add ``point_no``, ``x`` and ``fitted`` at equal steps over each fit's observed range."""
    fraction = F.col("point_no") / (n_points - 1)
    x = F.col("x")
    return (
        fits_df.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .withColumn("x", (1 - fraction) * F.col("x_min") + fraction * F.col("x_max"))
        .withColumn(
            "fitted", (F.col("coef_a") * x + F.col("coef_b")) * x + F.col("coef_c")
        )
    )
