"""Missing-value counts and co-occurrence patterns for harvest measures."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.cleaning.harvests import with_recovered_yields
from tilth.functions.numbers import holds, percent
from tilth.operators.joins import join_group_stats
from tilth.operators.ordering import with_row_numbers, with_top_k_rank
from tilth.operators.quantiles import QUARTILES, describe_column
from tilth.operators.tables import all_not_null, literal_table, nan_to_null
from tilth.schemas import HARVEST_MEASURES
from tilth.sources.scratch import materialize

HIGH_MISSING_PCT = 20
MAX_MATRIX_YEARS = 10_000


def missing_crosstab(harvests: DataFrame) -> DataFrame:
    """Count rows for all 27 combinations of ``missing``, ``present`` and ``All``."""
    state_cols = {
        f"{name}_state": F.when(F.isnull(name), "missing").otherwise("present")
        for name in HARVEST_MEASURES
    }
    observed_counts = (
        nan_to_null(harvests).withColumns(state_cols).groupBy(*state_cols).count()
    )
    patterns = product(["missing", "present"], repeat=len(state_cols))
    zero_counts = [
        {**dict(zip(state_cols, pattern)), "count": 0} for pattern in patterns
    ]
    return (
        observed_counts.unionByName(literal_table(harvests.sparkSession, zero_counts))
        .cube(*state_cols)
        .agg(F.sum("count").alias("n"))
        .fillna("All")
    )


def missing_by_year(harvests: DataFrame) -> DataFrame:
    """Count missing measures per year; the rate is relative to rows with a non-null department."""
    return (
        nan_to_null(harvests.filter(F.isnotnull("year")))
        .groupBy("year")
        .agg(F.count("department").alias("total_depts"), *_missing_counts())
        .withColumn("yield_miss_pct", _missing_yield_pct("total_depts"))
    )


def missing_by_department(
    harvests: DataFrame, threshold_pct: float = HIGH_MISSING_PCT
) -> DataFrame:
    """Count missing measures per department and flag high missing-yield rates.

    The rate is relative to rows with a non-null year.
    """
    n_missing = F.col("yield_missing")
    return (
        nan_to_null(harvests.filter(F.isnotnull("department")))
        .groupBy(F.col("department").alias("nom_dep"))
        .agg(
            F.count("year").alias("total_years"),
            *_missing_counts(),
            F.avg("yield").alias("yield_mean"),
            F.avg("area").alias("area_mean"),
        )
        .withColumn("yield_miss_pct", _missing_yield_pct("total_years"))
        .withColumns(
            {
                "high_missing": holds(F.col("yield_miss_pct") > threshold_pct),
                "always_missing": n_missing == F.col("total_years"),
                "never_missing": n_missing == 0,
            }
        )
    )


def with_missing_yield_rank(department_stats: DataFrame, top_k: int = 30) -> DataFrame:
    """Add ``worst_place``, ranking the ``top_k`` departments with the most missing yields."""
    order_by = [F.desc("yield_missing"), "nom_dep"]
    return with_top_k_rank(
        department_stats, "worst_place", top_k, order_by, ["nom_dep"]
    )


def missing_matrix(harvests: DataFrame) -> DataFrame:
    """Count missing yields by department and year, in long format.

    Covers every year for departments with at least one missing yield. ``place`` orders departments
    by their yearly counts, earliest year first, so that similar patterns are adjacent.
    """
    ranked_df, years = _rank_departments_by_missing(harvests)
    matrix_df = join_group_stats(
        ranked_df, years.agg(F.collect_list("year").alias("years"))
    )
    matrix_df = matrix_df.withColumn("year", F.explode("years"))
    return matrix_df.select(
        "nom_dep",
        "year",
        _missing_count_for_year(F.col("year")).alias("n_missing"),
        "place",
    )


def wide_missing_matrix(harvests: DataFrame) -> DataFrame:
    """Return ``missing_matrix`` in wide format: one row per department, one column per year."""
    ranked_df, years = _rank_departments_by_missing(harvests)
    years = sorted(row.year for row in years.take(MAX_MATRIX_YEARS + 1))
    if len(years) > MAX_MATRIX_YEARS:
        raise ValueError(
            f"a matrix cannot have more than {MAX_MATRIX_YEARS} year columns"
        )
    year_cols = [
        _missing_count_for_year(F.lit(year)).alias(str(year)) for year in years
    ]
    return ranked_df.select("place", "nom_dep", *year_cols)


def yield_recoverability(harvests: DataFrame) -> DataFrame:
    """Return one row with counts of recoverable missing yields and the recovered distribution."""
    missing_df = with_recovered_yields(
        harvests.filter(F.isnull("yield") | F.isnan("yield"))
    )
    counts = missing_df.agg(
        F.count("*").alias("n_missing"),
        F.count_if("recovered").alias("n_recoverable"),
        F.count_if(~F.col("recovered")).alias("n_unrecoverable"),
    )
    return join_group_stats(
        counts, describe_column(missing_df, "yield", QUARTILES).drop("n")
    )


def _missing_counts() -> list[Column]:
    aliases = {
        "yield": "yield_missing",
        "area": "area_missing",
        "production": "prod_missing",
    }
    return [
        F.count_if(F.isnull(measure)).alias(alias) for measure, alias in aliases.items()
    ]


def _missing_yield_pct(total_col: str) -> Column:
    return F.bround(percent("yield_missing", total_col), 1)


def _rank_departments_by_missing(harvests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return departments with their yearly ``gaps`` and ``place`` rank, and all distinct years."""
    counts = materialize(
        nan_to_null(harvests.filter(all_not_null(["department", "year"])))
        .groupBy(F.col("department").alias("nom_dep"), "year")
        .agg(F.count_if(F.isnull("yield")).alias("n_missing"))
    )
    # Sparse arrays of (-year, count) sort in the same order as dense, zero-filled count vectors.
    sort_entry = F.struct(-F.col("year").cast("long"), "n_missing")
    department_gaps = (
        counts.filter(F.col("n_missing") > 0)
        .groupBy("nom_dep")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "n_missing"))).alias(
                "gaps"
            ),
            F.sort_array(F.collect_list(sort_entry), asc=False).alias("line"),
        )
    )
    ranked_df = with_row_numbers(department_gaps, "place", [F.desc("line"), "nom_dep"])
    return ranked_df, counts.select("year").distinct()


def _missing_count_for_year(year: Column) -> Column:
    return F.coalesce(F.try_element_at("gaps", year), F.lit(0))
