"""Many-to-one joins that tolerate skewed join keys.

Spark broadcasts the lookup side when its size allows and shuffles otherwise. Adaptive query
execution (AQE) then splits skewed partitions across tasks, but only if both sides read directly
from a shuffle, and a lookup table that was just aggregated by its key does not. Null-safe key
comparison forces a separate shuffle for it, so the skew join optimization still applies.

Avoid shuffling on low-cardinality keys such as years or scenarios: if AQE later converts the
join to a broadcast join, its parallelism is limited to the number of distinct keys. The size of
these lookup tables is therefore measured before the join is planned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.numbers import as_column, holds
from tilth.operators.tables import all_not_null
from tilth.sources.scratch import materialize

# Shared column names, or a mapping from lookup key columns to expressions on the left side.
JoinKeys = Sequence[str] | Mapping[str, Column | str]

MAX_BROADCAST_ROWS = 500_000
MAX_ISIN_VALUES = 1_000
BLOOM_FILTER_WORDS = 1 << 21


class DuplicateKeyError(ValueError):
    """Raised when a lookup table contains duplicate keys."""


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``n_rows`` is at most ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``lookup_df``, which should have few rows per key, onto ``df``.

    Null keys match nothing unless ``match_nulls`` is set.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(keys))
    prefix = "_key_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    aliases = {name: prefix + name for name in keys}
    conditions = [
        as_column(value).eqNullSafe(F.col(aliases[name]))
        for name, value in keys.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key is null or does not exist in ``other``."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_anti")


def split_by_bloom_filter(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    n_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may exist in ``other`` and rows whose key cannot.

    Each key sets three bits in a Bloom filter of at most ``n_words`` 64-bit words. The filter can
    be broadcast regardless of the key count, so ``df`` is never shuffled. The false positive rate
    is about 1 in 500 at two keys per word, and 1 in 4 at twenty.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(n_words))
    bloom_df = F.broadcast(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, may_match, "left_semi"), df.join(
        bloom_df, may_match, "left_anti"
    )


def with_membership(
    df: DataFrame, flag_col: str, other: DataFrame, on: JoinKeys
) -> DataFrame:
    """Add a boolean column indicating whether the row's join key exists in ``other``."""
    keys_df = other.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, keys_df, on).withColumn(flag_col, holds(F.col(flag_col)))


def with_isin_membership(
    df: DataFrame, flag_col: str, other: DataFrame, column: str
) -> DataFrame:
    """Flag membership using ``isin``, falling back to ``with_membership`` for high cardinality."""
    values = other.select(column).distinct().take(MAX_ISIN_VALUES + 1)
    if len(values) > MAX_ISIN_VALUES:
        return with_membership(df, flag_col, other, [column])
    return df.withColumn(
        flag_col, holds(F.col(column).isin([row[0] for row in values]))
    )


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join per-group statistics onto each row, assuming a small number of groups.

    The statistics are materialized first so that their size is known. Without ``group_cols`` they
    must be a single row, which is attached as a scalar subquery.
    """
    if group_cols:
        return lookup_join(df, materialize(stats_df), group_cols, match_nulls=True)
    stats_struct = stats_df.select(F.struct(*stats_df.columns)).scalar()
    return df.withColumn("_figures", stats_struct).select(*df.columns, "_figures.*")


def require_unique(df: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise ``DuplicateKeyError`` if a lookup table has duplicate keys, which fan out a join."""
    duplicates = (
        df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys).take(5)
    )
    if duplicates:
        examples = ", ".join(repr(tuple(row)) for row in duplicates)
        raise DuplicateKeyError(
            f"{description} holds keys more than once, such as {examples}"
        )
