"""Impute missing yields and filter harvest reports to those with climate coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.cleaning.climate import historical_coverage
from tilth.functions.numbers import holds, present
from tilth.functions.text import strip
from tilth.operators.joins import with_isin_membership, with_membership
from tilth.operators.tables import nan_to_null
from tilth.schemas import HARVEST_MEASURES, require_columns


def with_recovered_yields(harvests: DataFrame) -> DataFrame:
    """Impute missing yields as production / area, and flag those rows as ``recovered``."""
    is_recoverable = holds(
        F.isnull("yield") & F.isnotnull("production") & (F.col("area") > 0)
    )
    ratio = present(F.try_divide("production", "area"))
    return nan_to_null(harvests).withColumns(
        {
            "recovered": is_recoverable,
            "yield": F.when(is_recoverable, ratio).otherwise(F.col("yield")),
        }
    )


def assess_harvests(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Impute missing yields and add the ``department_covered`` and ``year_covered`` flags.

    The two checks against historical climate are independent: a year can be covered even if
    it has no data for the row's department.
    """
    require_columns(
        harvests.columns, ["department", "year", *HARVEST_MEASURES], "harvests"
    )
    require_columns(
        readings.columns, ["scenario", "nom_dep", "year"], "climate readings"
    )
    coverage = historical_coverage(readings)
    df = with_recovered_yields(harvests)
    df = with_membership(
        df, "department_covered", coverage, {"nom_dep": strip("department")}
    )
    return with_isin_membership(df, "year_covered", coverage, "year")


def select_valid_yields(flagged: DataFrame, trim_names: bool = False) -> DataFrame:
    """Select rows with climate coverage and a non-null yield, in the silver yield schema.

    Names are trimmed only if ``trim_names`` is set; padded names will not join to features later.
    """
    is_valid = (
        F.col("department_covered") & F.col("year_covered") & F.isnotnull("yield")
    )
    department = strip("department") if trim_names else F.col("department")
    return flagged.filter(is_valid).select(
        department.alias("nom_dep"), "year", *HARVEST_MEASURES
    )


def clean_yields(
    harvests: DataFrame, readings: DataFrame, trim_names: bool = False
) -> DataFrame:
    """Build the silver yield table from raw harvests and climate readings."""
    return select_valid_yields(assess_harvests(harvests, readings), trim_names)
