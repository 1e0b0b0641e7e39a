"""Tests that packed shuffles return the same rows as regular shuffles."""

from datetime import datetime
from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import INF, make_df, make_noon_timestamp, collect_sorted_tuples
from tilth.operators import packing

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("n_rows", [0, 1, 2000])
def test_packing_preserves_rows_and_aggregates(spark, configure, monkeypatch, n_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    monkeypatch.setattr(packing, "CHUNK_ROWS", 150)
    timestamps = [
        None,
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 1, 1),
    ]
    timestamps += [make_noon_timestamp("2059-09-10", offset) for offset in range(20)]
    choices = [[None, "", "a", "é"], timestamps, [None, INF, -2.5, 0.0, 1.0]]
    rng = Random(1)
    rows = [
        [rng.choice(column_values) for column_values in choices] for _ in range(n_rows)
    ]
    df = make_df(spark, "name string, time timestamp_ntz, x double", rows).coalesce(2)
    keys = ["name", "time"]
    expected = collect_sorted_tuples(df.groupBy(keys).agg(F.sum("x"), F.count("x")))
    assert collect_sorted_tuples(
        packing.repartition_packed(df, ["name"])
    ) == collect_sorted_tuples(df)
    assert (
        collect_sorted_tuples(packing.sums_and_counts(df, keys, ["name"])) == expected
    )
    agg_exprs = [F.sum("x"), F.count("x")]
    assert (
        collect_sorted_tuples(packing.aggregate_packed(df, keys, ["name"], agg_exprs))
        == expected
    )


def test_short_rows_preserves_original_arrow_batch_limit(spark):
    session = spark.newSession()
    with packing.short_rows(session):
        assert session.conf.get(BATCH_BYTES_CONFIG_KEY, None) is not None
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1000")
    with packing.short_rows(session):
        assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000"


def test_streaks_are_ordered_by_time_and_code_across_batches_and_chunks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(packing, "CHUNK_ROWS", 20)
    timestamps = [None, datetime(1969, 12, 31, 23), datetime(2059, 9, 20, 3)]
    timestamps += [make_noon_timestamp("2059-09-10", offset) for offset in range(30)]
    rng = Random(1)
    keys = product([None, "a", "b"], [None, "01", "é"], timestamps)
    rows = [(*key, rng.choice([None, 1.0, *[0.0] * 8])) for key in keys]
    rng.shuffle(rows)
    df = make_df(spark, "name string, code string, time timestamp_ntz, x double", rows)
    is_dry = F.col("x") == 0
    window = Window.partitionBy("name").orderBy("time", "code")
    last_wet_row_number = F.max(F.when(is_dry, 0).otherwise(F.col("no"))).over(window)
    numbered_df = df.withColumn("no", F.row_number().over(window))
    expected_df = numbered_df.select(*df.columns, F.col("no") - last_wet_row_number)
    result_df = packing.repartition_packed(
        df.coalesce(2), ["name"], ["code"], {"streak": is_dry}
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)
