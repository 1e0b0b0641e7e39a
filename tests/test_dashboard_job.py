"""Tests for the jobs that read published forecast files. All input files are synthetic."""

import json

import pytest

from tests.builders import make_df, collect_sorted_tuples
from tilth.cli import main
from tilth.plans.dashboard import (
    YEARLY_TOTALS,
    DashboardFiles,
    read_map_values,
    run_dashboard,
)
from tilth.plans.handover import reconcile_handover
from tilth.schemas import SILVER_YIELD, SchemaError
from tilth.sources.parquet import read_table, write_table

FILES = {
    "harvests.csv": [
        ";department;year;yield;area;production",
        "0;Ain;2014;4;100;400",
        "1;Lot;2014;inf;300;600",
        "2; ;2013;1;;",
    ],
    "scenario_126_predictions.csv": [
        "nom_dep,year,predicted_yield",
        "Ain,2015,5",
        "Lot,2015,2",
        "Var,2015,9",
        "Ain,2040,2",
        "Ain,,1",
    ],
    "scenario_245_predictions.csv": ["predicted_yield,nom_dep,year", "3,Ain,2016"],
    "scenario_585_predictions.csv": ["nom_dep,year,predicted_yield"],
    "map.geojson": [
        json.dumps(
            {
                "features": [
                    {"properties": {"nom": name}} for name in ["AIN", "Ain", "Var"]
                ]
            }
        )
    ],
}


@pytest.fixture
def files(tmp_path):
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\n".join(lines))
    return DashboardFiles(
        f"{tmp_path}/harvests.csv", str(tmp_path), f"{tmp_path}/map.geojson"
    )


def test_dashboard_job_writes_totals_map_values_and_reports(spark, files, tmp_path):
    out_dir = str(tmp_path / "out")
    projected_area = 100 * 1.1**26
    inputs = files.harvests_csv, files.forecast_dir, files.geojson
    main(["dashboard", *inputs, out_dir, "--growth", "10"])
    expected = [
        ("historical", 2013, 1, 0, 0, 0, 0, 0, 0),
        ("historical", 2014, 2, 400, 1000, 1, 1, 1, 1),
        ("scenario_126", 2015, 3, 440, 1210, 5, 2, 1, 1),
        ("scenario_126", 2040, 1, projected_area, 2 * projected_area, 2, 1, 1, 1),
        ("scenario_245", 2016, 1, 121, 363, 3, 1, 1, 1),
    ]
    assert collect_sorted_tuples(read_table(spark, out_dir, YEARLY_TOTALS)) == list(
        map(pytest.approx, expected)
    )
    assert collect_sorted_tuples(read_map_values(spark, out_dir, 2014, "area")) == [
        ("Ain", "Ain", 100)
    ]
    assert collect_sorted_tuples(
        read_map_values(spark, out_dir, 2015, "yield", "scenario_126"), "yield"
    ) == [(5,), (9,)]
    reports = {
        p.stem: collect_sorted_tuples(spark.read.parquet(str(p)))
        for p in tmp_path.glob("out/reports/*")
    }
    assert reports == {
        "region_names_that_collide": [("ain", 1, "AIN", "Ain")],
        "observed_departments_without_a_map_name": [("Lot",)],
        "forecast_departments_without_a_map_name": [("Lot",)],
        "forecast_departments_without_a_baseline_area": [("Var",)],
    }


def test_invalid_dashboard_inputs_fail_before_writing_output(spark, files, tmp_path):
    out_dir = str(tmp_path / "out")
    with pytest.raises(ValueError, match="growth_pct"):
        run_dashboard(spark, files, out_dir, growth_pct=11)
    with pytest.raises(
        FileNotFoundError, match="no.csv.*scenario_585_predictions.csv.*no.geojson"
    ):
        run_dashboard(
            spark,
            DashboardFiles(f"{out_dir}/no.csv", out_dir, f"{out_dir}/no.geojson"),
            out_dir,
        )
    (tmp_path / "scenario_585_predictions.csv").write_text("nom_dep,year")
    with pytest.raises(
        SchemaError, match="scenario_585_predictions.csv lacks .* predicted_yield"
    ):
        run_dashboard(spark, files, out_dir)
    assert not (tmp_path / "out").exists()


def test_both_consumers_parse_each_file_by_its_own_header(spark, files, tmp_path):
    yields = make_df(spark, SILVER_YIELD, [("Ain", 2014, 4.0, 100.0, 400.0)])
    write_table(yields, files.forecast_dir, SILVER_YIELD)
    actual = reconcile_handover(
        spark, files.forecast_dir, files.forecast_dir, f"{tmp_path}/left"
    )
    assert collect_sorted_tuples(actual.drop("file_name", "impact_usd")) == [
        ("scenario_126", 5, 4, 3, 100),
        ("scenario_245", 1, 1, 1, None),
        ("scenario_585", 0, 0, 0, None),
    ]
    rejected = spark.read.parquet(str(tmp_path / "left/rejected_lines.parquet"))
    assert collect_sorted_tuples(rejected, "line_no", "reason") == [
        (6, "no usable year")
    ]
