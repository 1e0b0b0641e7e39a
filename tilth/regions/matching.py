"""Match departments to map regions by normalized name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.aggregates import total
from tilth.operators.joins import lookup_join, join_group_stats
from tilth.operators.ordering import with_lag
from tilth.operators.tables import nan_to_null
from tilth.regions.keys import with_normalized_key
from tilth.sources.scratch import materialize

_MAP_AGGREGATES = {"mean": F.avg, "sum": total}


def with_previous_name(regions: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return named features with their ``dep_norm`` key and the ``previous_name`` for that key."""
    normalized_regions = materialize(_normalize_region_names(regions, fixes))
    return with_lag(
        normalized_regions, "previous_name", "name", ["feature_no"], ["dep_norm"]
    )


def build_region_lookup(lagged_regions: DataFrame) -> DataFrame:
    """Return the official name, feature count and name collision count for each key."""
    return lagged_regions.groupBy("dep_norm").agg(
        _latest_name().alias("name"),
        F.count("*").alias("n_features"),
        F.count_if(_is_name_collision()).alias("n_collisions"),
    )


def find_name_collisions(lagged_regions: DataFrame) -> DataFrame:
    """Return the features whose name differs from the previous name with the same key."""
    return lagged_regions.filter(_is_name_collision()).select(
        "dep_norm", "feature_no", "previous_name", F.col("name").alias("new_name")
    )


def match_departments(df: DataFrame, regions: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return ``dep_norm`` and ``department_geo`` for each distinct ``department``, including null.

    ``department_geo`` is the official name, or null if no region matches the key.
    """
    official_names = (
        _normalize_region_names(regions, fixes)
        .groupBy("dep_norm")
        .agg(_latest_name().alias("department_geo"))
    )
    departments = with_normalized_key(
        df.select("department").distinct(), "dep_norm", "department", "app", fixes
    )
    return lookup_join(
        departments.fillna({"dep_norm": ""}), official_names, ["dep_norm"]
    )


def join_department_matches(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Join the key and official name from ``match_departments`` onto each row."""
    return lookup_join(df, matches, ["department"], match_nulls=True)


def unplaced(matches: DataFrame) -> DataFrame:
    """Return the non-null departments that have no matching region."""
    return matches.filter(
        F.isnotnull("department") & F.isnull("department_geo")
    ).select("department")


def aggregate_harvests_by_region(
    harvests: DataFrame,
    regions: DataFrame,
    fixes: DataFrame,
    year: int,
    aggregate: str = "mean",
    measures: Sequence[str] = ("production", "yield"),
) -> DataFrame:
    """Aggregate one year's harvest ``measures`` for every region, using ``mean`` or ``sum``.

    ``coverage`` is the fraction of regions with a non-null value for the first measure.
    """
    if aggregate not in _MAP_AGGREGATES:
        raise ValueError(
            f"aggregate must be one of {', '.join(_MAP_AGGREGATES)}: {aggregate!r}"
        )
    agg_func = _MAP_AGGREGATES[aggregate]
    year_harvests = nan_to_null(harvests.filter(F.col("year") == year))
    aggregated_df = (
        with_normalized_key(year_harvests, "map_key", "department", "map", fixes)
        .groupBy("map_key")
        .agg(*[agg_func(name).alias(name) for name in measures])
    )
    normalized_regions = with_normalized_key(
        regions.select("feature_no", "name"), "map_key", "name", "map", fixes
    )
    region_values = materialize(
        lookup_join(normalized_regions, aggregated_df, ["map_key"]).drop("map_key")
    )
    coverage = F.try_divide(F.count(measures[0]), F.count("*"))
    return join_group_stats(
        region_values, region_values.agg(coverage.alias("coverage"))
    )


def _normalize_region_names(regions: DataFrame, fixes: DataFrame) -> DataFrame:
    normalized_regions = with_normalized_key(
        regions.select("feature_no", "name"), "dep_norm", "name", "app", fixes
    )
    return normalized_regions.filter(F.isnotnull("name"))


def _latest_name() -> Column:
    return F.max_by("name", "feature_no")


def _is_name_collision() -> Column:
    return F.col("name") != F.col("previous_name")
