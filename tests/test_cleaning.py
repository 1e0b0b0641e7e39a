"""Tests for yield and climate cleaning, with hand-computed expected values."""

import pytest

from tests.builders import NAN, make_df, make_reading, collect_sorted_tuples
from tilth.cleaning.climate import daily_climate
from tilth.cleaning.harvests import clean_yields, with_recovered_yields
from tilth.schemas import CLIMATE_READINGS, HARVESTS, SchemaError
from tilth.settings import MEAN_TEMPERATURE, PRECIPITATION


def test_yield_is_imputed_only_when_missing_and_area_is_positive(spark):
    measures = [
        (None, 10, 55),
        (NAN, 10, 60),
        (None, 0, 5),
        (None, NAN, 5),
        (None, 9, NAN),
        (7, 10, 55),
    ]
    harvests = make_df(
        spark, HARVESTS, [(i, "Ain", 2000, *row) for i, row in enumerate(measures)]
    )
    imputed = collect_sorted_tuples(with_recovered_yields(harvests), "row_no", "yield")
    assert [value for _, value in imputed] == [5.5, 6, None, None, None, 7]


def test_department_and_year_coverage_are_checked_independently(spark):
    historical_rows = [
        make_reading("2000-01-01", None, None, "A"),
        make_reading("2001-01-01", None, None, "B"),
    ]
    readings = make_df(
        spark,
        CLIMATE_READINGS,
        [*historical_rows, make_reading("2002-01-01", None, 1.0, "C", "ssp1_2_6")],
    )
    keys = [
        ("A", 2001),
        ("A ", 2000),
        ("C", 2000),
        ("A", 2002),
        ("a", 2000),
        (None, 2000),
        ("A", None),
    ]
    harvests = make_df(
        spark, HARVESTS, [(i, *key, 5.0, None, None) for i, key in enumerate(keys)]
    )
    assert collect_sorted_tuples(
        clean_yields(harvests, readings), "nom_dep", "year"
    ) == [
        ("A", 2001),
        ("A ", 2000),
    ]
    assert collect_sorted_tuples(
        clean_yields(harvests, readings, trim_names=True), "nom_dep"
    ) == [("A",), ("A",)]


def test_schema_error_reports_missing_column(spark):
    with pytest.raises(SchemaError, match="area"):
        clean_yields(
            make_df(spark, HARVESTS, []).drop("area"),
            make_df(spark, CLIMATE_READINGS, []),
        )


def test_precipitation_is_averaged_before_clipping(spark):
    rows = [
        make_reading("2000-01-01", PRECIPITATION, -4.0),
        make_reading("2000-01-01", PRECIPITATION, 2.0),
        make_reading("2000-01-01", MEAN_TEMPERATURE, 280.0),
        make_reading("2000-01-01", MEAN_TEMPERATURE, NAN),
        make_reading("2000-01-02", "Precipitation", 1.0),
        make_reading("2000-01-03", PRECIPITATION, None),
        make_reading("2000-01-04", PRECIPITATION, 1.0, code=None),
    ]
    daily = daily_climate(make_df(spark, CLIMATE_READINGS, rows))
    assert collect_sorted_tuples(daily, "precip", "temp_max", "temp_mean") == [
        (0, None, 280)
    ]


def test_precip_scale_converts_metres_to_millimetres(spark):
    readings = make_df(
        spark, CLIMATE_READINGS, [make_reading("2000-01-01", PRECIPITATION, 0.025)]
    )
    assert collect_sorted_tuples(
        daily_climate(readings, precip_scale=1000), "precip"
    ) == [(25,)]


def test_packed_daily_average_avoids_hash_aggregation(spark, capsys):
    precip_rows = [
        make_reading("2000-01-01", PRECIPITATION, value) for value in (1.0, 2.0, 6.0)
    ]
    daily = daily_climate(
        make_df(spark, CLIMATE_READINGS, precip_rows).repartition(3), packed=True
    )
    daily.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert collect_sorted_tuples(daily, "precip") == [(3,)]
