"""Extract official region names from GeoJSON features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.schemas import SchemaError

# Properties that usually hold a region's name, from most to least likely.
NAME_PROPERTIES = ("nom", "name", "NOM_DEP", "Nom", "department", "DEP_NOM")

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def region_table(boundaries: DataFrame, name_field: str | None = None) -> DataFrame:
    """Return ``feature_no``, ``name_field`` and ``name`` per feature; non-string names are null."""
    if name_field is None:
        name_field = find_name_field(boundaries)
    name_entries = F.filter("properties", lambda entry: entry["key"] == name_field)
    name = _variant_string_value(F.try_element_at(name_entries, F.lit(-1)))
    return _properties(boundaries).select(
        "feature_no", F.lit(name_field).alias("name_field"), name.alias("name")
    )


def find_name_field(boundaries: DataFrame) -> str:
    """Infer the name property from the first feature that has properties.

    Prefer a well-known property, falling back to the first string too long to be a code.
    """
    properties = _first_properties(boundaries.orderBy("feature_no").limit(1))
    if properties is None:
        properties = _first_properties(boundaries) or {}
    known_keys = [key for key in NAME_PROPERTIES if key in properties]
    fallback_keys = [
        key for key, value in properties.items() if value and len(value) > 2
    ]
    if not known_keys and not fallback_keys:
        raise SchemaError("the boundary features have no property that holds a name")
    return (known_keys + fallback_keys)[0]


def _first_properties(boundaries: DataFrame) -> dict[str, str | None] | None:
    """Return the keys and string values of the first feature that has properties, or ``None``."""
    pairs = F.transform(
        "properties", lambda entry: F.array(entry["key"], _variant_string_value(entry))
    )
    properties_df = _properties(boundaries).select("feature_no", pairs.alias("texts"))
    first_row = properties_df.orderBy(F.isnull("texts"), "feature_no").first()
    return dict(first_row.texts) if first_row and first_row.texts is not None else None


def _properties(boundaries: DataFrame) -> DataFrame:
    """Parse each feature's ``properties`` into (key, value) entries in document order, or null.

    The parser skips the geometry without deserializing it. Parsing the text as an array that must
    have exactly one element detects trailing content after the feature.
    """
    schema = "ARRAY<STRUCT<properties: MAP<STRING, VARIANT>>>"
    feature_array = F.from_json(
        F.concat(F.lit("["), "feature", F.lit("]")), schema, STRICT_JSON_OPTIONS
    )
    entries = F.when(
        F.size("parsed") == 1, F.map_entries(F.get("parsed", 0)["properties"])
    )
    parsed_df = boundaries.withColumn("parsed", feature_array)
    return parsed_df.select("feature_no", entries.alias("properties"))


def _variant_string_value(entry: Column) -> Column:
    value = entry["value"]
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
