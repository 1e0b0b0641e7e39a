"""Tests for boundary feature parsing, canonical join keys and aggregation by region."""

import json

import pytest

from tests.builders import NAN, make_df, collect_sorted_tuples
from tilth.regions import keys, matching
from tilth.regions.boundaries import find_name_field, region_table
from tilth.schemas import BOUNDARIES, HARVESTS, NAME_FIXES, SchemaError


def make_boundaries_df(spark, *properties):
    return make_df(
        spark, BOUNDARIES, enumerate(json.dumps({"properties": p}) for p in properties)
    )


def make_regions_df(spark, *names):
    return region_table(make_boundaries_df(spark, *({"nom": name} for name in names)))


@pytest.mark.parametrize(
    ("properties", "expected"),
    [
        ([{"name": "Ain", "nom": None}], "nom"),
        ([{"NOM": "Ain", "department": 1}], "department"),
        (
            [
                {"zone": 1234, "code": "01", "title": "Ain", "label": "Ain"},
                {"nom": "Ain"},
            ],
            "title",
        ),
        ([None, "text", [1], {"a.b['c']": "Ain"}], "a.b['c']"),
    ],
)
def test_name_field_is_inferred_from_first_feature_with_properties(
    spark, properties, expected
):
    assert find_name_field(make_boundaries_df(spark, *properties)) == expected


@pytest.mark.parametrize(
    "properties", [[], [None], [{}, {"nom": "Ain"}], [{"code": "01"}]]
)
def test_missing_name_field_raises_schema_error(spark, properties):
    with pytest.raises(SchemaError):
        region_table(make_boundaries_df(spark, *properties))


def test_names_are_extracted_only_from_strings_in_valid_json(spark):
    # All but the first three cases are deliberately malformed or have no string value for "nom".
    cases = {
        '{"properties": {"nom": " C\\u00f4te \\"d\\" "}}': ' Côte "d" ',
        '{"properties": {"nom": "12", "more": {"nom": 1}, "size": 1e400}}': "12",
        '{"properties": {"nom": "first", "nom": "last"}}': "last",
        '{"properties": {"nom": 12}}': None,
        '{"properties": {"nom": true}}': None,
        '{"properties": {"nom": {"fr": "Ain"}}}': None,
        '{"properties": {"Nom": "Ain"}}': None,
        '{"properties": {"nom": "Ain"}, "geometry": [1, ': None,
        '{"properties": {"nom": "Ain"}} trailing': None,
        '{"properties": {"nom": "Ain"}}, {}': None,
        '[{"properties": {"nom": "Ain"}}]': None,
        "{'properties': {'nom': 'Ain'}}": None,
        "": None,
        None: None,
    }
    regions_df = region_table(make_df(spark, BOUNDARIES, enumerate(cases)))
    assert collect_sorted_tuples(regions_df, "feature_no", "name") == list(
        enumerate(cases.values())
    )


def test_lookup_keeps_last_spelling_and_each_change_counts_as_collision(spark):
    regions_df = make_regions_df(spark, "Ain", "AIN", "Ain", "Lot", "Lot", None)
    lagged_df = matching.with_previous_name(regions_df, make_df(spark, NAME_FIXES, []))
    assert collect_sorted_tuples(matching.build_region_lookup(lagged_df)) == [
        ("ain", "Ain", 3, 2),
        ("lot", "Lot", 2, 0),
    ]
    assert collect_sorted_tuples(matching.find_name_collisions(lagged_df)) == [
        ("ain", 1, "Ain", "AIN"),
        ("ain", 2, "AIN", "Ain"),
    ]


def test_french_name_fixes_normalize_former_names_and_punctuation(spark):
    names_df = make_df(
        spark,
        "name string",
        zip(["Seine_SeineOise", "Cote_d_Or", "Côte-d’Or", "Corse_du_Sud"]),
    )
    canonical_df = keys.canonical_names([names_df], keys.french_name_fixes(spark))
    assert collect_sorted_tuples(canonical_df, "app_key", "map_key") == [
        ("corse du sud", "corse-du-sud"),
        ("cote d or", "cote d'or"),
        ("cote d or", "cote d'or"),
        ("yvelines", "seine seineoise"),
    ]


def test_region_aggregation_supports_only_mean_and_sum(spark):
    rows = [
        (0, "AIN", 2018, 4, 1, 10),
        (1, "Ain", 2018, NAN, 1, 30),
        (2, "Lot", 2017, 1, 1, 1),
    ]
    inputs = (
        make_df(spark, HARVESTS, rows),
        make_regions_df(spark, "Ain", "Lot"),
        make_df(spark, NAME_FIXES, []),
    )
    unmatched_row = (1, "Lot", None, None, 0.5)
    assert collect_sorted_tuples(
        matching.aggregate_harvests_by_region(*inputs, 2018)
    ) == [
        (0, "Ain", 20, 4, 0.5),
        unmatched_row,
    ]
    assert collect_sorted_tuples(
        matching.aggregate_harvests_by_region(*inputs, 2018, "sum")
    ) == [
        (0, "Ain", 40, 4, 0.5),
        unmatched_row,
    ]
    areas_df = matching.aggregate_harvests_by_region(*inputs, 2018, "sum", ["area"])
    assert collect_sorted_tuples(areas_df, "name", "area") == [
        ("Ain", 2),
        ("Lot", None),
    ]
    with pytest.raises(ValueError, match="median"):
        matching.aggregate_harvests_by_region(*inputs, 2018, "median")
