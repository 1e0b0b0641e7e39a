"""Tests for production, financial, land-use and carbon metrics, with hand-computed values."""

import logging
from itertools import permutations

import pytest

from tests.builders import make_df, collect_single_row, collect_sorted_tuples
from tilth.dashboard import history, projection, queries
from tilth.dashboard.tables import build_projection_table
from tilth.impact import land, money
from tilth.impact.report import impact_report
from tilth.operators.joins import DuplicateKeyError
from tilth.regions.keys import french_name_fixes
from tilth.schemas import FORECASTS, HARVESTS, SILVER_YIELD
from tilth.settings import ImpactSettings

BASELINE_SCHEMA = "department string, area_baseline double"
KEEP_TWO_DROP_ONE = ImpactSettings(n_best_kept=2, n_weakest_dropped=1)


@pytest.fixture
def predictions(spark):
    rows = [("s", " Ain", 2016, 5.0), ("s", "Lot", 2016, 7.0)]
    return projection.select_valid_forecasts(make_df(spark, FORECASTS, rows))


@pytest.fixture
def three_departments(spark):
    changes = {"A": (6.0, 6.0), "B": (5.0, 4.0), "C": (4.0, 2.0)}
    forecasts = [("s", name, 2045, future) for name, (_, future) in changes.items()]
    yields = [(name, 2012, past, 100.0, None) for name, (past, _) in changes.items()]
    return make_df(spark, FORECASTS, forecasts), make_df(spark, SILVER_YIELD, yields)


def test_baseline_uses_first_non_null_area(spark):
    rows = [
        (2, "Ain", 2014, 1, 50, 1),
        (0, "Ain", 2014, 1, None, 1),
        (1, "Ain ", 2014, 1, 100, 1),
    ]
    assert collect_sorted_tuples(
        history.baseline_area(make_df(spark, HARVESTS, rows))
    ) == [("Ain", 100)]


def test_area_with_null_yield_lowers_weighted_yield(spark):
    rows = [(0, "Ain", 2000, 5, 100, 500), (1, None, 2000, None, 100, None)]
    assert collect_sorted_tuples(
        history.historical_kpis(make_df(spark, HARVESTS, rows))
    ) == [(2000, 500, 200, 2.5)]


def test_series_can_be_filtered_by_department(spark):
    rows = [
        (0, "Ain", 2001, 1, 1, 1),
        (1, "Lot", 2000, 2, 1, 1),
        (2, " Ain", 2000, 3, 1, 1),
    ]
    series = history.department_series(make_df(spark, HARVESTS, rows), ["Ain"])
    assert collect_sorted_tuples(series, "point_no", "yield") == [(1, 3), (2, 1)]


@pytest.mark.parametrize(("growth_pct", "area"), [(10, 121), (0, 100), (-10, 81)])
def test_area_growth_compounds_from_baseline_year(spark, predictions, growth_pct, area):
    projected = projection.project_production(
        predictions, make_df(spark, BASELINE_SCHEMA, [("Ain", 100)]), growth_pct
    )
    assert collect_sorted_tuples(projected, "area_adj", "production_pred") == [
        (None, None),
        pytest.approx((area, 5 * area)),
    ]


def test_projection_rejects_out_of_range_growth_and_duplicate_baseline_keys(
    spark, predictions
):
    with pytest.raises(ValueError, match="growth_pct"):
        projection.project_production(
            predictions, make_df(spark, BASELINE_SCHEMA, []), 10.1
        )
    with pytest.raises(DuplicateKeyError, match="Ain"):
        projection.project_production(
            predictions, make_df(spark, BASELINE_SCHEMA, [("Ain", 1), ("Ain", 2)])
        )


def test_predicted_kpis_exclude_rows_where_selected_metric_is_null(spark, predictions):
    projected = projection.project_production(
        predictions, make_df(spark, BASELINE_SCHEMA, [("Ain", 100)])
    )
    mapped = projected.withColumn("department_geo", projected.department)
    assert collect_sorted_tuples(projection.predicted_kpis(mapped)) == [
        ("s", 2016, 1, 500, 100, 5)
    ]
    assert collect_sorted_tuples(projection.predicted_kpis(mapped, "yield_pred")) == [
        ("s", 2016, 2, 500, 100, 5)
    ]


def test_outlook_adds_yearly_national_total_to_each_row(spark):
    rows = [("s", "Ain ", 2040, 5.0), ("s", "Lot", 2040, 2.0), ("s", "Var", 2041, 9.0)]
    baseline = make_df(spark, BASELINE_SCHEMA, [("Ain", 100), ("Lot", 10)])
    outlook = projection.production_outlook(make_df(spark, FORECASTS, rows), baseline)
    assert collect_sorted_tuples(
        outlook, "nom_dep", "production_pred", "national_production"
    ) == [
        ("Ain ", 500, 520),
        ("Lot", 20, 520),
        ("Var", None, 0),
    ]


def test_dashboard_warns_about_unmatched_departments(spark, odd_dir, caplog):
    with caplog.at_level(logging.WARNING, "tilth"):
        queries.history_dashboard(spark, odd_dir)
        queries.projection_dashboard(spark, odd_dir)
    assert sorted(message.split(" (")[0] for message in caplog.messages) == [
        "forecast departments without a baseline area",
        "forecast departments without a map name",
        "observed departments without a map name",
    ]


def test_yield_decline_increases_land_use_and_emissions(three_departments):
    outlook = land.department_outlook(*three_departments)
    assert collect_sorted_tuples(
        land.yield_vulnerability(outlook), "place", "pct_change"
    ) == [
        (1, -50),
        (2, -20),
        (3, 0),
    ]
    assert collect_sorted_tuples(
        land.land_use(outlook, 2), "extra_land_ha", "top_place"
    ) == [
        (0, None),
        (25, 2),
        (100, 1),
    ]
    assert collect_single_row(land.carbon_totals(outlook))["co2_t"] == 12_500


def test_ties_are_broken_by_name_regardless_of_row_order(spark):
    orders = dict(zip("ABCDEF", permutations([0.1, 0.2, 0.3])))
    forecasts = [
        ("s", name, 2045, value) for name, order in orders.items() for value in order
    ]
    yields = make_df(
        spark, SILVER_YIELD, [(name, 2012, 0.25, 100.0, None) for name in orders]
    )
    outlook = land.department_outlook(
        make_df(spark, FORECASTS, forecasts).coalesce(1), yields
    )
    assert outlook.select("future_yield").distinct().count() == 1
    ranked_by_name = list(enumerate(orders, start=1))
    assert (
        collect_sorted_tuples(land.yield_vulnerability(outlook), "place", "nom_dep")
        == ranked_by_name
    )
    assert (
        collect_sorted_tuples(land.land_use(outlook), "top_place", "nom_dep")
        == ranked_by_name
    )
    assert collect_sorted_tuples(
        land.with_weakest_flag(outlook, 1).filter("dropped"), "nom_dep"
    ) == [("F",)]
    assert (
        collect_single_row(land.vulnerability_summary(outlook))["worst_department"]
        == "A"
    )


def test_ranking_uses_full_precision_and_zero_yields_tie(spark):
    future_yields = {"A": 5.0000000000004, "B": 5.0000000000001, "C": 0.0, "D": 0.0}
    forecasts = [("s", name, 2045, value) for name, value in future_yields.items()]
    yields = [
        (name, 2012, value, 1.0, None)
        for name, value in zip(future_yields, [4, 4, 4.1, 5.27])
    ]
    outlook = land.department_outlook(
        make_df(spark, FORECASTS, forecasts), make_df(spark, SILVER_YIELD, yields)
    )
    ranked = collect_sorted_tuples(
        land.yield_vulnerability(outlook), "place", "nom_dep", "pct_change"
    )
    assert [name for _, name, _ in ranked] == ["C", "D", "B", "A"]
    assert ranked[0][2] == ranked[1][2] == -100


def test_duplicate_baseline_key_raises_without_matching_forecasts(spark):
    baseline = make_df(
        spark, "department string, area_baseline double", [("Lot", 1.0)] * 2
    )
    regions = make_df(spark, "feature_no long, name string", [])
    with pytest.raises(DuplicateKeyError, match="Lot"):
        build_projection_table(
            make_df(spark, FORECASTS, []), baseline, regions, french_name_fixes(spark)
        )


def test_dropping_lowest_yield_department_saves_land(three_departments):
    gain = land.reallocation_gain(
        land.department_outlook(*three_departments), KEEP_TWO_DROP_ONE
    )
    assert collect_sorted_tuples(gain) == [("s", 2, 5, 305, 100, 5, 120, 12_000, 96)]


def test_financial_impact_of_keeping_top_departments(three_departments):
    assert collect_sorted_tuples(
        money.financial_impact(*three_departments, KEEP_TWO_DROP_ONE)
    ) == [("s", 5, 4, 300, 36_000)]
    assert (
        collect_single_row(money.financial_impact(*three_departments))["impact_usd"]
        == 0
    )


def test_impact_report_applies_custom_settings(three_departments):
    settings = ImpactSettings(60.0, (2012, 2012), (2045, 2045), 10.0, 2, 1)
    expected = ("s", 18_000, 3, 2, -70 / 3, "C", -50, 125, 1250, 120, 1200)
    assert collect_sorted_tuples(impact_report(*three_departments, settings)) == [
        pytest.approx(expected)
    ]
    no_forecast_report = impact_report(
        *three_departments, ImpactSettings(future_years=(2020, 2030))
    )
    assert collect_sorted_tuples(no_forecast_report) == [("s", 0, 0, 0, *[None] * 7)]
