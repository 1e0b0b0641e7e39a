"""Agricultural calendar expressions over the ``time`` and ``year`` columns of climate data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.settings import FeatureSettings


def in_months(months: Iterable[int]) -> Column:
    """Check whether ``time`` falls in one of the given months."""
    return F.month("time").isin(list(months))


def season(settings: FeatureSettings = FeatureSettings()) -> Column:
    """Return ``growing`` or ``non_growing``, or null if ``time`` is null."""
    is_growing = in_months(settings.growing_months)
    return F.when(is_growing, "growing").when(~is_growing, "non_growing")


def harvest_year(settings: FeatureSettings = FeatureSettings()) -> Column:
    """Return the harvest year: ``year + 1`` for autumn months, otherwise ``year``."""
    next_year = F.try_add("year", F.lit(1))
    return F.when(in_months(settings.autumn_months), next_year).otherwise(F.col("year"))


def period_label(year: Column, end_years: dict[str, int], default: str) -> Column:
    """Return the first period ending in or after ``year``, or ``default``; null for a null year."""
    labels = [F.when(year <= end_year, label) for label, end_year in end_years.items()]
    return F.coalesce(*labels, F.when(year.isNotNull(), default))
