"""Tests that compare query results on a small dataset with hand-calculated values."""

from itertools import product

import pytest

from tests.builders import NAN, make_reading, collect_sorted_tuples, write_raw_tables
from tilth.catalog import named_queries
from tilth.settings import MAX_TEMPERATURE, MEAN_TEMPERATURE, PRECIPITATION

QUERIES = named_queries()

HARVESTS = [
    ("Ain", 2000, 4.0, 100.0, 400.0),
    ("Ain", 2001, None, 200.0, 1200.0),
    ("Ain", 2005, 5.0, 100.0, 500.0),
    ("Var", 2000, 2.0, 50.0, 100.0),
    ("Var", 2001, 3.0, None, None),
    ("Lot", 2000, 40.0, 100.0, 4000.0),
    ("Lot", 2001, NAN, 0.0, None),
    (None, 2000, 6.0, 100.0, 600.0),
]

# Var has no valid temperatures in 2001, and Lot has no climate readings.
READINGS = [
    make_reading("2000-04-01", MEAN_TEMPERATURE, 281.15),
    make_reading("2000-04-01", MAX_TEMPERATURE, 285.15),
    make_reading("2000-04-01", PRECIPITATION, 3.0),
    make_reading("2000-11-01", MEAN_TEMPERATURE, 275.15),
    make_reading("2000-11-01", PRECIPITATION, -1.0),
    make_reading("2001-04-01", MEAN_TEMPERATURE, 283.15),
    make_reading("2001-04-01", MAX_TEMPERATURE, 289.15),
    make_reading("2001-04-01", PRECIPITATION, 5.0),
    make_reading("2000-04-01", MEAN_TEMPERATURE, 290.15, "Var", code="83"),
    make_reading("2000-04-01", MAX_TEMPERATURE, 293.15, "Var", code="83"),
    make_reading("2000-04-01", PRECIPITATION, 1.0, "Var", code="83"),
    make_reading("2001-04-01", PRECIPITATION, 2.0, "Var", code="83"),
    make_reading("2001-04-01", MAX_TEMPERATURE, NAN, "Var", code="83"),
    make_reading("2040-04-01", PRECIPITATION, 8.0, scenario="ssp1_2_6"),
]
FORECASTS = [("scenario_126", "Ain", 2040, 5.0)]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    tables = {
        "harvests": [(row_no, *row) for row_no, row in enumerate(HARVESTS)],
        "climate_readings": READINGS,
        "forecasts": FORECASTS,
        "boundaries": [(0, '{"properties": {"nom": "Ain"}}')],
    }
    return write_raw_tables(tmp_path_factory.mktemp("tiny"), tables)


EXPECTED = {
    "data_quality_audit": [
        ("department_without_climate", 2, 8, 25),
        ("high_missing_department", 2, 3, 200 / 3),
        ("missing_area", 1, 8, 12.5),
        ("missing_climate", 1, 14, 100 / 14),
        ("missing_production", 2, 8, 25),
        ("missing_yield", 2, 8, 25),
        ("negative_precipitation", 1, 5, 20),
        ("small_area", 2, 8, 25),
        ("year_without_climate", 1, 8, 12.5),
        ("yield_outlier", 1, 6, 100 / 6),
    ],
    "join_gap_reasons": [
        ("dept_not_in_climate", 2, 2, 2, 2),
        ("unknown", 2, 2, 2, 1),
        ("year_not_in_climate", 1, 1, 1, 1),
    ],
    "cleaning_funnel": [
        (0, "original", 8, 100),
        (1, "has_yield", 7, 87.5),
        (2, "department", 5, 62.5),
        (3, "year", 4, 50),
        (4, "area", 3, 37.5),
    ],
    "usable_rows": [(8, 6, 3, 2, 2, 4, 25)],
    "zone_summary": [("North/Center", 2, 5, 14), ("South", 1, 2, 20)],
    "national_yield_trend": [(2000, 2, 3), (2001, 2, 4.5), (2005, 1, 5)],
    "national_climate_trend": [
        ("historical", 2000, PRECIPITATION, 2, 1),
        ("historical", 2001, PRECIPITATION, 2, 3.5),
        ("ssp1_2_6", 2040, PRECIPITATION, 1, 8),
    ],
    "department_yield_stats": [
        ("Ain", 3, 5, 5, 1, True, False),
        ("Var", 2, 2.5, 2.5, 0.5**0.5, True, False),
    ],
    "top_departments": [
        (1, "Lot", 1, 40, 40),
        (2, "Ain", 2, 4.5, 4.5),
        (3, "Var", 2, 2.5, 2.5),
    ],
    "growing_winter_features": [("Ain", 2000, 283.15, 275.15, 3, 0)],
    "yearly_metric_stats": [
        ("Ain", 2000, 278.15, 281.15, 285.15, 285.15, 1.5, 3),
        ("Ain", 2001, 283.15, 283.15, 289.15, 289.15, 5, 5),
        ("Var", 2000, 290.15, 290.15, 293.15, 293.15, 1, 1),
        ("Var", 2001, None, None, None, None, 2, 2),
    ],
    "yield_recoverability": [(2, 1, 1, 6, None, 6, 6, 6, 6, 6)],
    "suspect_rows": [
        (3, "Var", 2000, 2, 50, 100, False, False, True),
        (6, "Lot", 2001, None, 0, None, True, False, False),
    ],
    "scenario_department_diff": [
        ("ssp1_2_6", "Var", "missing"),
        *product(["ssp2_4_5", "ssp5_8_5"], ["Ain", "Var"], ["missing"]),
    ],
    "dashboard_warnings": [
        ("history_unmatched", "Lot"),
        ("history_unmatched", "Var"),
        ("no_baseline_area", "Ain"),
    ],
}

# Spot checks for larger results: (row filter, columns to compare, expected rows).
EXPECTED_SUBSETS = {
    "missing_crosstab": (
        "yield_state = 'missing' AND area_state = 'All'",
        "production_state n",
        [("All", 2), ("missing", 1), ("present", 1)],
    ),
    "annual_model_table": (
        "nom_dep = 'Ain'",
        "year temp_growing_mean precip_total",
        [(2000, 283.15, 2), (2005, None, None)],
    ),
    "value_counts": (
        "column_name = 'department'",
        "place value n n_distinct",
        [(1, "Ain", 3, 3), (2, "Lot", 2, 3), (3, "Var", 2, 3), (4, None, 1, 3)],
    ),
    "null_profile": (
        "n_missing > 1",
        "column_name n_rows pct_missing",
        [("production", 8, 25), ("yield", 8, 25)],
    ),
    "missing_by_department": (
        "NOT never_missing",
        "nom_dep total_years yield_miss_pct worst_place",
        [("Ain", 3, 33.3, 1), ("Lot", 2, 50, 2)],
    ),
    "scenario_coverage": (
        "n_metrics = 3",
        "scenario n_rows last_year n_departments",
        [("All", 14, 2040, 2), ("historical", 13, 2001, 2)],
    ),
    "coverage_gaps": (
        "nom_dep = 'Var' AND year BETWEEN 1999 AND 2002",
        "year n_missing_years",
        [(1999, 31), (2002, 31)],
    ),
    "value_quality": (
        "n_missing + n_negative > 0",
        "n_rows n_missing pct_negative mean_value min_negative",
        [(4, 1, 0, 289.15, None), (5, 0, 20, 2, -1)],
    ),
    "correlation_matrix": (
        "column_a = 'precipitation_max' AND column_b = 'yield'",
        "n r is_high",
        [(3, 1, True)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tiny_dir, name):
    assert collect_sorted_tuples(QUERIES[name](spark, tiny_dir)) == [
        pytest.approx(row) for row in EXPECTED[name]
    ]


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_query_result_contains_expected_subset(spark, tiny_dir, name):
    condition, columns, expected = EXPECTED_SUBSETS[name]
    actual = collect_sorted_tuples(
        QUERIES[name](spark, tiny_dir).filter(condition), *columns.split()
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_untrimmed_names_are_orphan_keys_and_area_growth_compounds(spark, tmp_path):
    tables = {
        "harvests": [
            (0, "Ain", 2014, 4.0, 100.0, None),
            (1, " Ain", 2014, 4.0, 7.0, None),
        ],
        "climate_readings": [make_reading("2014-04-01", PRECIPITATION, 1.0)],
        "forecasts": [("scenario_126", "Ain", 2016, 5.0)],
    }
    data_dir = write_raw_tables(tmp_path, tables)
    assert collect_sorted_tuples(QUERIES["orphan_keys"](spark, data_dir)) == [
        (" Ain", 2014)
    ]
    totals = QUERIES["scenario_growth_totals"](spark, data_dir).filter(
        "growth_per_mille % 100 = 0"
    )
    expected = [pytest.approx(row) for row in [(81, 405), (100, 500), (121, 605)]]
    assert collect_sorted_tuples(totals, "total_area", "total_production") == expected
