"""Read GeoJSON boundary files of any size.

A FeatureCollection is one JSON value, which Spark's JSON reader would parse in a single task. This
reader uses ``{`` as the line separator instead, which makes the file splittable. Running counts of
quotes, braces and brackets then determine which fragments belong to each feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.operators.ordering import with_running_totals
from tilth.schemas import SchemaError
from tilth.sources.files import require_paths

_FRAGMENT_ORDER_COLUMNS = ["split", "order"]


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read FeatureCollection files into a zero-based ``feature_no`` and a ``feature`` JSON string.

    Features are the objects in a collection's array, numbered by file name and then by position.
    A feature that is not valid JSON becomes null, and a truncated file raises ``SchemaError``.
    """
    require_paths(spark, [path])
    fragments = spark.read.text(path, lineSep="{").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        F.concat(F.lit("{"), "value").alias("text"),
    )
    # The text before a file's first brace is also a fragment, so a collection is at depth 2.
    feature_fragments = _with_nesting_state(fragments).filter(
        "braces >= 2 AND brackets >= 1"
    )
    is_feature_start = F.expr("braces = 2 AND NOT in_string").cast("int")
    numbered_df = with_running_totals(
        feature_fragments,
        {"number": is_feature_start},
        ["file", *_FRAGMENT_ORDER_COLUMNS],
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("file", *_FRAGMENT_ORDER_COLUMNS, "text"))
    )["text"]
    feature_groups = numbered_df.groupBy((F.col("number") - 1).alias("feature_no"))
    return feature_groups.agg(
        F.get_json_object(F.array_join(sorted_fragments, ""), "$").alias("feature")
    )


def _with_nesting_state(fragments: DataFrame) -> DataFrame:
    """Add the ``in_string`` flag and the brace and bracket depths at the start of each fragment."""
    text_without_escapes = F.regexp_replace("text", r"(?s)\\.", "")
    quote_count = _count(text_without_escapes, '"')
    quote_totals_df = with_running_totals(
        fragments, {"quotes": quote_count}, _FRAGMENT_ORDER_COLUMNS, ["file"]
    )
    quote_prefixed_text = F.concat(
        F.when(F.col("in_string"), '"').otherwise(""), text_without_escapes
    )
    unquoted_text = F.col("outside")
    deltas_df = (
        quote_totals_df.withColumn(
            "in_string", (F.col("quotes") - quote_count) % 2 == 1
        )
        .withColumn("outside", F.regexp_replace(quote_prefixed_text, '"[^"]*+"?', ""))
        .withColumn(
            "new_braces", _count(unquoted_text, "{") - _count(unquoted_text, "}")
        )
        .withColumn(
            "new_brackets", _count(unquoted_text, "[") - _count(unquoted_text, "]")
        )
        .drop("quotes", "outside")
    )
    depth_deltas = {name: F.col(f"new_{name}") for name in ("braces", "brackets")}
    depths_df = with_running_totals(
        deltas_df, depth_deltas, _FRAGMENT_ORDER_COLUMNS, ["file"]
    )
    final_depth = F.sum(depth_deltas["braces"] + depth_deltas["brackets"]).alias(
        "left_open"
    )
    if (
        malformed_files := depths_df.groupBy("file")
        .agg(final_depth)
        .filter("left_open != 1")
        .take(1)
    ):
        raise SchemaError(f"{malformed_files[0].file} is not a complete JSON document")
    return depths_df.withColumns(
        {name: F.col(name) - delta for name, delta in depth_deltas.items()}
    )


def _count(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
