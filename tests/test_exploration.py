"""Tests for exploratory queries with no SQL equivalent: curve fitting and random sampling."""

import shutil
from collections import Counter

import numpy as np
import pytest

from tests.builders import (
    INF,
    make_df,
    make_reading,
    collect_sorted_tuples,
    write_raw_tables,
)
from tests.comparison import assert_same_rows
from tilth.exploration import queries
from tilth.exploration.relationships import detrend_yields
from tilth.operators.sampling import exact_sample
from tilth.schemas import CLIMATE_READINGS, SILVER_YIELD
from tilth.sources.parquet import ROW_ADDRESS, read_table, read_with_row_id


def test_quadratic_fit_is_empty_for_empty_input(spark, empty_dir):
    assert queries.quadratic_fit(spark, empty_dir).isEmpty()


def test_sampling_small_table_returns_all_rows(spark, odd_dir):
    assert_same_rows(
        queries.climate_sample(spark, odd_dir),
        read_table(spark, odd_dir, CLIMATE_READINGS),
    )


def test_sample_is_a_representative_and_deterministic_subset(
    spark, medium_dir, configure
):
    readings = read_table(spark, medium_dir, CLIMATE_READINGS)
    sample = queries.climate_sample(spark, medium_dir)
    sample_table = sample.toArrow()
    full_table = readings.toArrow()
    assert sample_table.num_rows == 300_000 < full_table.num_rows
    assert sample.exceptAll(readings).isEmpty()
    for column in ["scenario", "metric", "year", "nom_dep"]:
        sample_counts = Counter(sample_table[column].to_pylist())
        for value, count in Counter(full_table[column].to_pylist()).items():
            assert (
                abs(
                    sample_counts[value] / sample_table.num_rows
                    - count / full_table.num_rows
                )
                <= 0.01
            )
    configure({"spark.sql.files.maxPartitionBytes": "100k"})
    assert_same_rows(queries.climate_sample(spark, medium_dir), sample_table)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    rows = [make_reading("2000-01-01", "copy", 0.0)] * 3000
    rows += [make_reading("2000-01-01", "other", float(value)) for value in range(6000)]
    data_dir = write_raw_tables(tmp_path, {"climate_readings": rows})
    sample = exact_sample(
        read_with_row_id(spark, data_dir, CLIMATE_READINGS), 3000, ROW_ADDRESS, 42
    )
    assert dict(collect_sorted_tuples(sample.groupBy("metric").count()))[
        "copy"
    ] == pytest.approx(1000, abs=90)


def test_sample_does_not_depend_on_file_names(spark, odd_dir, tmp_path):
    part_file = tmp_path / "climate_readings.parquet" / "renamed.parquet"
    part_file.parent.mkdir()
    shutil.copyfile(CLIMATE_READINGS.path(odd_dir), part_file)
    original_sample, renamed_sample = (
        exact_sample(
            read_with_row_id(spark, data_dir, CLIMATE_READINGS), 500, ROW_ADDRESS, 42
        )
        for data_dir in (odd_dir, str(tmp_path))
    )
    assert collect_sorted_tuples(
        original_sample, *ROW_ADDRESS
    ) == collect_sorted_tuples(renamed_sample, *ROW_ADDRESS)


def test_yields_are_decomposed_into_trend_and_anomaly(spark):
    series_by_department = {
        "Ain": [(2000, 1), (2001, 5), (2002, 3), (2003, INF)],
        "One year": [(2000, 1)] * 3,
        "Short": [(2000, 1), (2001, 2)],
    }
    rows = [
        (name, *row, None, None)
        for name, series in series_by_department.items()
        for row in series
    ]
    actual = [
        row[3:]
        for row in collect_sorted_tuples(
            detrend_yields(make_df(spark, SILVER_YIELD, rows), 3)
        )
    ]
    assert actual[:3] == [
        pytest.approx(row) for row in [(3, 1, 2, -1), (3, 1, 3, 2), (3, 1, 4, -1)]
    ]
    assert actual[3:] == [(n_obs, None, None, None) for n_obs in (3, 3, 3, 2, 2)]
