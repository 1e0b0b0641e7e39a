"""An exact substring join implemented with equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import lookup_join, semi_join

# Patterns at least this long are indexed by a prefix of this length. Shorter patterns have so few
# possible lengths that each length is tried at every position.
ANCHOR_WIDTH = 5


def find_substring_pairs(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return distinct (``part``, ``whole``) pairs where ``whole`` contains the non-empty ``part``.

    ``patterns`` has a ``part`` column and ``texts`` a ``whole`` column. To avoid a cross join,
    each position in a text is joined to the lengths of the patterns with a matching prefix. A
    substring of each length is then extracted and semi-joined to the patterns. The cost per
    text therefore does not grow with the number of similar patterns.
    """
    patterns = patterns.select("part").filter(F.col("part") != "")
    length = F.length("part")
    prefix_len = F.lit(ANCHOR_WIDTH)
    by_prefix = patterns.filter(length >= prefix_len).groupBy(
        F.left("part", prefix_len).alias("anchor")
    )
    prefix_index = by_prefix.agg(F.collect_set(length).alias("lengths"))

    positions_df = (
        texts.select("whole")
        .filter(F.col("whole") != "")
        .distinct()
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("whole"))))
    )
    lengths = F.concat(
        F.sequence(F.lit(1), prefix_len - 1), F.coalesce("lengths", F.array())
    )
    candidates_df = (
        lookup_join(
            positions_df,
            prefix_index,
            {"anchor": F.substr("whole", "start", prefix_len)},
        )
        .withColumn("length", F.explode(lengths))
        .select(F.substr("whole", "start", "length").alias("part"), "whole")
    )
    return semi_join(candidates_df, patterns, ["part"]).distinct()
