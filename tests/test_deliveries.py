"""Tests for CSV ingestion, using synthetic files with malformed headers, lines and fields."""

import csv
import logging
import re
from collections import defaultdict
from itertools import permutations

from tests.builders import make_df, collect_sorted_tuples
from tilth.deliveries import queries
from tilth.deliveries.ingest import (
    check_harvest_headers,
    ingest_forecasts,
    ingest_harvests,
)
from tilth.schemas import FORECAST_LINES, HARVEST_LINES
from tilth.sources.parquet import read_table

HEADER = ";department;year;yield;area;production"


def make_lines_df(spark, files):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 10)
    ]
    return make_df(spark, HARVEST_LINES, reversed(rows))


def test_headers_are_normalized_and_validated(spark):
    files = {
        "a": ['\ufeffDepartment; Year ;"YIELD";Area;Production*;"a;b"'],
        "b": [";department;year;Yield (t/ha);production"],
        "c": [f"{HEADER};Unnamed: 0"],
        "d": [None, HEADER],
    }
    assert collect_sorted_tuples(
        check_harvest_headers(make_lines_df(spark, files))
    ) == [
        ("a", "department,year,yield,area,production,ab", "", False, True),
        (
            "b",
            "unnamed_0,department,year,yield_tha,production",
            "area,yield",
            False,
            False,
        ),
        (
            "c",
            "unnamed_0,department,year,yield,area,production,unnamed_0",
            "",
            True,
            False,
        ),
        ("d", "unnamed_0", "area,department,production,year,yield", False, False),
    ]


def test_harvest_lines_are_parsed_or_rejected_with_reason(spark, caplog):
    lines = [
        HEADER,
        '0;" A;""B"" ";1982.0;5,5; 1e1 ;+55',
        "1;;2000",
        None,
        "",
        "2;Ain;2000;1;2;3;",
        '3;"Ain;2000;1;2;3',
        "4;Ain;2000.5;1;2;3",
        "5;Ain;3e9;1;2;3",
        HEADER,
    ]
    result = ingest_harvests(
        make_lines_df(spark, {"good": lines, "bad": ["year;yield", "2000;5"]})
    )
    assert collect_sorted_tuples(result.rows) == [
        ("good", 11, 'A;"B"', 1982, None, 10, 55),
        ("good", 12, None, 2000, None, None, None),
    ]
    assert dict(collect_sorted_tuples(result.rejected_lines, "line_no", "reason")) == {
        15: "more cells than the header",
        16: "a quote is not closed",
        **dict.fromkeys([17, 18, 19], "no usable year"),
    }
    assert collect_sorted_tuples(result.refused_files) == [
        ("bad", "missing columns: area,department,production")
    ]
    with caplog.at_level(logging.WARNING, "tilth"):
        result.warn()
    assert "refused files (1)" in caplog.text and "rejected lines (5)" in caplog.text


def test_column_order_does_not_matter(spark):
    fields = {
        "department": "Ain",
        "year": "2000",
        "yield": "1",
        "area": "2",
        "production": "3",
    }
    files = {
        str(p): [";".join(p), ";".join(map(fields.get, p))]
        for p in permutations(fields)
    }
    assert (
        collect_sorted_tuples(
            ingest_harvests(make_lines_df(spark, files)).rows, *fields
        )
        == [("Ain", 2000, 1, 2, 3)] * 120
    )


def test_forecast_files_require_known_name_and_exact_headers(spark):
    default_lines = [
        "nom_dep,year,predicted_yield",
        " Ain ,2040,5.5",
        ",2040,5",
        "Ain,2040,NaN",
    ]
    files = {
        "run/scenario_126_predictions.csv": default_lines,
        "scenario_245_predictions.csv": [
            "x,yield_pred,x,year,department",
            "0,6,0,2041,Aisne",
        ],
        "run/old_scenario_126_predictions.csv": default_lines,
        "upper/scenario_585_predictions.csv": [
            "NOM_DEP,year,predicted_yield",
            "Ain,2040,5",
        ],
        "twice/scenario_585_predictions.csv": [
            "nom_dep,department,year,yield_pred",
            "A,A,2040,5",
        ],
    }
    result = ingest_forecasts(make_lines_df(spark, files))
    assert collect_sorted_tuples(result.rows.drop("file_name", "line_no")) == [
        ("scenario_126", "Ain", 2040, 5.5),
        ("scenario_245", "Aisne", 2041, 6),
    ]
    assert [reason for _, reason in collect_sorted_tuples(result.refused_files)] == [
        "the file name gives no known scenario",
        "a column name is repeated",
        "missing columns: department",
    ]
    assert collect_sorted_tuples(result.rejected_lines, "reason") == [
        ("no usable department",),
        ("no usable yield_pred",),
    ]


def test_harvest_ingest_matches_line_by_line_reference_parser(spark, medium_dir):
    files = defaultdict(list)
    for name, number, line in collect_sorted_tuples(
        read_table(spark, medium_dir, HARVEST_LINES)
    ):
        files[name].append((number, next(csv.reader([line or ""], delimiter=";"))))

    def parse_number(field):
        return (
            float(field)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field)
            else None
        )

    expected = []
    numeric_cols = ["year", "yield", "area", "production"]
    for name, ((_, header), *lines) in files.items():
        header = [
            re.sub("[^a-z0-9_]", "", "_".join(field.lower().split()))
            for field in header
        ]
        if len(set(header)) < len(header) or not {"department", *numeric_cols} <= set(
            header
        ):
            continue
        for line_no, fields in lines:
            record = defaultdict(str, zip(header, map(str.strip, fields)))
            year, *measures = (parse_number(record[column]) for column in numeric_cols)
            if len(fields) <= len(header) and year is not None and year.is_integer():
                expected.append(
                    (name, line_no, record["department"] or None, year, *measures)
                )
    assert len(expected) > 500
    assert (
        collect_sorted_tuples(queries.harvest_csv_ingest(spark, medium_dir)) == expected
    )


def test_every_sample_forecast_line_is_loaded_or_rejected(spark, medium_dir):
    lines = collect_sorted_tuples(read_table(spark, medium_dir, FORECAST_LINES))
    rejects = queries.delivery_rejects(spark, medium_dir).filter(
        "delivery = 'forecast'"
    )
    rejected_keys = collect_sorted_tuples(rejects, "file_name", "line_no")
    loaded_keys = collect_sorted_tuples(
        queries.forecast_csv_ingest(spark, medium_dir), "file_name", "line_no"
    )
    header_line_nos = {name: line_no for name, line_no, _ in reversed(lines)}
    expected = [
        (name, line_no)
        for name, line_no, line in lines
        if line
        and line_no > header_line_nos[name]
        and (name, None) not in rejected_keys
    ]
    assert (
        sorted(loaded_keys + [key for key in rejected_keys if key[1] is not None])
        == expected
    )
