"""Tests for readers and writers: schema validation, round trips and failure handling."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import make_df, make_noon_timestamp, collect_sorted_tuples
from tilth.schemas import (
    CLIMATE_READINGS,
    FORECASTS,
    HARVESTS,
    LONG,
    TEXT,
    SchemaError,
    Table,
    conform,
)
from tilth.sources import parquet, scratch
from tilth.sources.geojson import read_boundaries

COUNTS = Table("counts", {"name": TEXT, "n": LONG})

# Edge cases for CSV quoting and whitespace trimming.
EDGE_CASE_NAMES = [
    " a\t",
    "b ",
    'c"d',
    '"',
    "e,f;g",
    "h\ni",
    "j\r\nk",
    "l\r",
    "#m",
    "n\\",
    " ",
    "",
]


def test_read_tables_reports_all_missing_inputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="harvests.parquet.*forecasts.parquet"):
        parquet.read_tables(spark, str(tmp_path), HARVESTS, FORECASTS)


def test_conform_reports_missing_columns_and_type_mismatches(spark):
    with pytest.raises(SchemaError, match="lacks required columns: nom_dep, year"):
        conform(
            make_df(spark, "scenario string, predicted_yield double", []), FORECASTS
        )
    with pytest.raises(SchemaError, match="n is string, not bigint"):
        conform(make_df(spark, "name string, n string", []), COUNTS)


def test_read_raw_table_normalizes_column_names_and_casts_types(spark, tmp_path):
    columns = ["Scenario", "Nom Dep", "code_dep", "time", "year", "metric", "Value*"]
    row = ("historical", "Ain", "01", "2000-01-02 12:00", "2000.0", "rain", "n/a")
    raw_df = make_df(spark, ", ".join(f"`{name}` string" for name in columns), [row])
    raw_df.write.parquet(str(tmp_path / "raw"))
    actual = parquet.read_raw_table(spark, str(tmp_path / "raw"), CLIMATE_READINGS)
    assert actual.schema == CLIMATE_READINGS.schema
    assert collect_sorted_tuples(actual) == [
        (
            "historical",
            "Ain",
            "01",
            make_noon_timestamp("2000-01-02"),
            2000,
            "rain",
            None,
        )
    ]


def test_geojson_is_split_into_numbered_features(spark, tmp_path):
    features = [
        {"properties": {"nom": name, "code": 1}, "geometry": None}
        for name in ["Zé", "A", "M"]
    ]
    (tmp_path / "1.geojson").write_text(
        json.dumps({"features": features[:2]}, indent=2)
    )
    (tmp_path / "2.geojson").write_text(json.dumps({"features": features[2:]}))
    actual = collect_sorted_tuples(read_boundaries(spark, str(tmp_path)))
    assert [(index, json.loads(feature)) for index, feature in actual] == list(
        enumerate(features)
    )


def test_large_geojson_file_is_split_across_tasks(
    spark, tmp_path, configure, cluster_like
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    names = [*EDGE_CASE_NAMES, "{", '}]"{[', "\\{", "{{é"] * 10
    geometry = {"coordinates": [[[0, 1.5]]], "geometries": [{}, {"type": "Point"}]}
    features = [
        {"geometry": geometry, "properties": {"nom": name, name: 1}} for name in names
    ]
    metadata = {"properties": {"name": "[{"}}
    text = json.dumps(
        {"crs": metadata, "bbox": [0, 1], "features": features, "last": metadata}
    )
    (tmp_path / "map.geojson").write_text(text)
    actual = collect_sorted_tuples(read_boundaries(spark, str(tmp_path)))
    assert [(index, json.loads(feature)) for index, feature in actual] == list(
        enumerate(features)
    )
    (tmp_path / "map.geojson").write_text(text[:900])
    with pytest.raises(SchemaError, match="map.geojson is not a complete JSON"):
        read_boundaries(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.ensure_checkpoint_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))
