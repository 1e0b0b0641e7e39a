"""Deterministic uniform sampling with an exact sample size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_SPACE_SIZE = 2**64


def exact_sample(
    df: DataFrame,
    size: int,
    id_cols: Sequence[str],
    seed: int,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Sample ``min(size, row count)`` rows uniformly without replacement.

    The rows with the lowest seeded hash of ``id_cols`` are selected, so partitioning and task
    retries do not affect the result. ``id_cols`` and ``tie_breakers`` together must uniquely
    identify each row. Only the sort keys are ranked; full rows are filtered without a shuffle.
    """
    if size < 1:
        raise ValueError("the sample size must be positive")
    n_rows = df.count()
    if n_rows <= size:
        return df
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    sort_keys = df.select(row_hash.alias("_draw"), *id_cols, *tie_breakers)

    # Rank only slightly more than ``size`` candidates, raising the threshold if there are too few.
    n_expected = size + 6 * math.sqrt(size)
    n_found = 0
    while n_found < size:
        threshold = min(
            int(n_expected / n_rows * _HASH_SPACE_SIZE), _HASH_SPACE_SIZE - 1
        )
        candidates = sort_keys.filter(
            F.col("_draw") <= threshold - _HASH_SPACE_SIZE // 2
        )
        selected = candidates.orderBy(sort_keys.columns).limit(size)
        n_found, max_key = selected.agg(
            F.count("*"), F.max(F.struct(*sort_keys.columns))
        ).first()
        n_expected *= 2

    cutoff = F.struct(
        *[F.lit(value).alias(name) for name, value in max_key.asDict().items()]
    )
    return df.filter(
        F.struct(row_hash.alias("_draw"), *id_cols, *tie_breakers) <= cutoff
    )
