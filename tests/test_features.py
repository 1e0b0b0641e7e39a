"""Tests for the yearly features, using hand-computed cases and invariants."""

import pytest

from tests.builders import (
    NAN,
    daily,
    make_df,
    make_noon_timestamp,
    collect_single_row,
    make_reading,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tilth.cleaning.climate import daily_climate
from tilth.features import annual, yearly
from tilth.operators.joins import DuplicateKeyError
from tilth.schemas import CLIMATE_READINGS, SILVER_CLIMATE
from tilth.settings import MAX_TEMPERATURE, MEAN_TEMPERATURE, FeatureSettings
from tilth.sources.parquet import read_table


def make_rain_series(start_date, amounts):
    return [
        daily(make_noon_timestamp(start_date, offset), amount)
        for offset, amount in enumerate(amounts)
    ]


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        pytest.param(
            make_rain_series("2000-01-01", [0] * 7 + [0.1] + [0] * 6),
            [(1, 7)],
            id="threshold",
        ),
        pytest.param(
            make_rain_series("2000-12-27", [0] * 10), [(0, 5), (0, 5)], id="new year"
        ),
        pytest.param(
            make_rain_series("2000-01-01", [0] * 4 + [None] + [0] * 4),
            [(0, 4)],
            id="null",
        ),
        pytest.param(
            make_rain_series("2000-01-01", [0] * 4)
            + make_rain_series("2000-01-10", [0] * 3),
            [(1, 7)],
            id="absent days",
        ),
        pytest.param(
            make_rain_series("2000-01-01", [0] * 20), [(1, 20)], id="one long run"
        ),
        pytest.param(
            make_rain_series("2000-01-01", [5, NAN]), [(0, 0)], id="never dry"
        ),
    ],
)
def test_dry_spells(spark, days, expected):
    spells_df = yearly.dry_spells(make_df(spark, SILVER_CLIMATE, reversed(days)))
    assert (
        collect_sorted_tuples(spells_df, "dry_periods_count", "max_dry_spell_days")
        == expected
    )


def test_dry_runs_have_run_numbers_and_time_ranges(spark):
    runs_df = yearly.dry_runs(
        make_df(spark, SILVER_CLIMATE, make_rain_series("2000-01-01", [0, 0, 3, 3, 0]))
    )
    assert collect_sorted_tuples(
        runs_df, "run_no", "start_time", "end_time", "run_length"
    ) == [
        (1, make_noon_timestamp("2000-01-01"), make_noon_timestamp("2000-01-02"), 2),
        (2, make_noon_timestamp("2000-01-05"), make_noon_timestamp("2000-01-05"), 1),
    ]


def test_extreme_days_use_strict_thresholds_and_ignore_nan(spark):
    values = [(20, 273), (20.5, 273.15), (0, 303.15), (0, 304), (NAN, NAN)]
    days = [
        daily(make_noon_timestamp("2000-01-01", offset), *pair)
        for offset, pair in enumerate(values)
    ]
    assert collect_sorted_tuples(
        yearly.extreme_days(make_df(spark, SILVER_CLIMATE, days))
    )[0][3:] == (1, 1, 1)


def test_autumn_precip_counts_toward_next_year_within_scenario(spark):
    precip_by_date = {
        "2000-01-15": 1,
        "2000-08-31": 100,
        "2000-09-01": 2,
        "2000-12-31": 4,
    }
    precip_by_date |= {
        "2001-02-28": 8,
        "2001-03-01": 100,
        "2001-10-01": 16,
        "2003-06-01": 100,
    }
    future_row = daily("2002-01-01", None, scenario="ssp1_2_6")
    daily_df = make_df(
        spark,
        SILVER_CLIMATE,
        [*map(daily, precip_by_date, precip_by_date.values()), future_row],
    )
    expected_totals = [(2000, 1), (2001, 14), (2002, 0)]
    assert collect_sorted_tuples(
        yearly.winter_precip(daily_df), "year", "winter_precip_total"
    ) == [
        *expected_totals,
        (2002, 16),
    ]
    features_df = yearly.climate_features(daily_df)
    assert collect_sorted_tuples(features_df, "year", "winter_precip_total") == [
        *expected_totals,
        (2003, None),
    ]


def test_seasonal_stats_use_daily_mean_temperature(spark):
    values = {
        "02-29": (1, 270),
        "03-01": (2, 280),
        "07-31": (4, 290),
        "08-01": (None, 300),
    }
    days = [
        daily(f"2000-{day}", precip, 999, temp_mean)
        for day, (precip, temp_mean) in values.items()
    ]
    days.append(daily("2000-03-01", None, None, 280, name="Sparse"))
    full_stats, sparse_stats = collect_sorted_tuples(
        yearly.seasonal_stats(make_df(spark, SILVER_CLIMATE, days))
    )
    assert full_stats[3:] == pytest.approx(
        (290, 300, 285, 285, 280, 270, 7.071068, 21.213203, 6, 1)
    )
    assert sparse_stats[3:] == (280, None, 280, None, 280, None, None, None, 0, None)


def test_single_pass_features_match_joined_features_with_custom_settings(
    spark, odd_dir
):
    settings = FeatureSettings(1.0, 3, 280.0, 295.0, 5.0, (7, 8), (10, 12), (1, 3))
    daily_df = daily_climate(read_table(spark, odd_dir, CLIMATE_READINGS))
    feature_funcs = [yearly.extreme_days, yearly.seasonal_stats, yearly.winter_precip]
    expected_df = yearly.with_extra_features(
        yearly.dry_spells(daily_df, settings),
        [f(daily_df, settings) for f in feature_funcs],
    )
    assert_same_rows(
        yearly.climate_features(daily_df.repartition(5), settings), expected_df
    )


@pytest.mark.parametrize("figures", [yearly.dry_runs, yearly.climate_features])
def test_splitting_skewed_years_across_tasks_preserves_results(
    spark, odd_dir, cluster_like, figures
):
    daily_df = daily_climate(read_table(spark, odd_dir, CLIMATE_READINGS))
    distributed_df = figures(daily_df, FeatureSettings(in_task_days=20))
    assert (
        distributed_df.inputFiles()
        != daily_df.inputFiles()
        == figures(daily_df).inputFiles()
    )
    assert_same_rows(
        distributed_df, figures(daily_df, FeatureSettings(in_task_days=None))
    )


def test_feature_input_columns_are_configurable(spark):
    daily_df = make_df(spark, SILVER_CLIMATE, [daily("2000-04-01", 30.0, 310.0, 270.0)])
    settings = FeatureSettings(
        rain_column="snow",
        extreme_temp_column="temp_mean",
        seasonal_temp_column="temp_max",
    )
    features = collect_single_row(
        yearly.climate_features(daily_df.withColumnRenamed("precip", "snow"), settings)
    )
    expected = {
        "freeze_days_count": 1,
        "temp_mean_growing": 310,
        "total_precip_growing": 30,
    }
    assert expected.items() <= features.items()


def test_extra_features_reject_duplicate_join_keys(spark):
    daily_df = make_df(spark, SILVER_CLIMATE, make_rain_series("2000-01-01", [0, 0]))
    with pytest.raises(DuplicateKeyError):
        yearly.with_extra_features(yearly.dry_spells(daily_df), [daily_df])


@pytest.mark.parametrize(
    "settings",
    [{"min_spell_days": 0}, {"growing_months": (13,)}, {"winter_months": (12, 1)}],
)
def test_invalid_settings_raise(settings):
    with pytest.raises(ValueError):
        FeatureSettings(**settings)


def test_with_calendar_adds_month_season_and_harvest_year(spark):
    daily_df = make_df(
        spark, SILVER_CLIMATE, map(daily, ["2000-03-01", "2000-08-31", "2000-09-01"])
    )
    assert collect_sorted_tuples(
        yearly.with_calendar(daily_df), "month", "season", "harvest_year"
    ) == [
        (3, "growing", 2000),
        (8, "non_growing", 2000),
        (9, "non_growing", 2001),
    ]


def test_lags_span_missing_years_without_forward_filling(spark):
    rows = [("A", 2000, 1.0), ("A", 2002, None), ("A", 2003, 3.0), ("B", 2004, 4.0)]
    lagged_df = annual.with_lags(
        make_df(spark, "nom_dep string, year int, x double", rows), ["x"]
    )
    assert [lag for _, lag in collect_sorted_tuples(lagged_df, "year", "x_lag1")] == [
        None,
        1,
        None,
        None,
    ]


def test_annual_temperature_combines_metrics_unless_one_is_specified(spark):
    rows = [
        make_reading("2000-04-01", MEAN_TEMPERATURE, 280.0),
        make_reading("2000-04-01", MAX_TEMPERATURE, 290.0),
    ]
    readings_df = make_df(spark, CLIMATE_READINGS, rows)
    assert collect_single_row(annual.annual_features(readings_df))["temp_mean"] == 285
    max_temp_df = annual.annual_features(
        readings_df, temperature_metrics=MAX_TEMPERATURE
    )
    assert collect_single_row(max_temp_df)["temp_mean"] == 290
