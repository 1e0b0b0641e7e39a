"""Historical harvests as reported: names are trimmed, but missing yields are not imputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.aggregates import total
from tilth.functions.numbers import as_column
from tilth.functions.text import strip
from tilth.operators.ordering import with_row_numbers
from tilth.operators.tables import all_not_null, nan_to_null, slice_panel
from tilth.schemas import HARVEST_MEASURES
from tilth.settings import BASELINE_YEAR

# Lower bound on total area, to avoid division by zero in the weighted yield.
_MIN_AREA_HA = 1e-9


def observed_harvests(harvests: DataFrame) -> DataFrame:
    """Return harvest rows with a non-null year, with department names trimmed."""
    valid = nan_to_null(harvests.filter(F.isnotnull("year")))
    return valid.withColumn("department", strip("department"))


def kpi_aggregates(
    production: Column | str, area: Column | str, yield_: Column | str
) -> list[Column]:
    """Return aggregate expressions for total production, total area and area-weighted yield.

    Area with a null yield still counts in the denominator, which lowers the weighted yield.
    """
    total_area = F.greatest(total(area), F.lit(_MIN_AREA_HA))
    weighted_yield = total(as_column(yield_) * as_column(area)) / total_area
    return [
        total(production).alias("total_production"),
        total(area).alias("total_area"),
        weighted_yield.alias("weighted_yield"),
    ]


def historical_kpis(harvests: DataFrame) -> DataFrame:
    """Compute national production, area and weighted yield for each observed year."""
    by_year = observed_harvests(harvests).groupBy("year")
    return by_year.agg(*kpi_aggregates("production", "area", "yield"))


def baseline_area(harvests: DataFrame, year: int = BASELINE_YEAR) -> DataFrame:
    """Return each department's first reported area in the baseline year as ``area_baseline``."""
    observed = observed_harvests(harvests.filter(F.col("year") == year))
    by_department = observed.filter(all_not_null(["department", "area"])).groupBy(
        "department"
    )
    return by_department.agg(F.min_by("area", "row_no").alias("area_baseline"))


def department_series(
    harvests: DataFrame, departments: Sequence[str] | None = None
) -> DataFrame:
    """Return time series for all or the given departments, numbered by year, then file order."""
    observed = observed_harvests(harvests.filter(F.isnotnull("department")))
    filtered = slice_panel(observed, departments=departments)
    numbered = with_row_numbers(
        filtered, "point_no", ["year", "row_no"], ["department"]
    )
    return numbered.select("department", "point_no", "year", *HARVEST_MEASURES)
