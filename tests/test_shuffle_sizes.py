"""Tests that daily records and readings are shuffled as packed series, and only when needed."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_single_row, collect_sorted_tuples
from tilth.audit.queries import table_overview
from tilth.cleaning.climate import daily_climate
from tilth.features.yearly import climate_features, weather_stress
from tilth.operators.profiles import profile_table
from tilth.plans.queries import gold_datasets
from tilth.schemas import CLIMATE_READINGS, HARVESTS, YEAR_KEY
from tilth.settings import PRECIPITATION
from tilth.sources.parquet import read_table, write_table
from tilth.sources.scratch import create_scratch_folder
from tilth.streaming.daily_store import DailyClimateStore
from tilth.streaming.late import INITIAL, FeatureStore

N_DAYS = 40 * 365


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    """Write one year of precipitation readings and one harvest for each of 40 departments."""
    folder = str(tmp_path_factory.mktemp("series"))
    department = F.expr("string(id DIV 365)")
    constants = {
        "scenario": "historical",
        "code_dep": "01",
        "year": 2001,
        "metric": PRECIPITATION,
    }
    constants |= {"yield": 5.0, "area": 2.0, "production": 10.0}
    df = spark.range(N_DAYS, numPartitions=2).withColumns(
        {
            **{column: F.lit(value) for column, value in constants.items()},
            "row_no": F.col("id"),
            "nom_dep": department,
            "department": department,
            "time": F.expr(
                "TIMESTAMP_NTZ '2001-01-01 12:00:00' + make_dt_interval(id % 365)"
            ),
            "value": F.expr("double(pmod(hash(id), 3))"),
        }
    )
    write_table(df, folder, CLIMATE_READINGS)
    write_table(df.filter("id % 365 = 0"), folder, HARVESTS)
    return folder


@pytest.fixture
def readings(spark, raw_dir):
    return read_table(spark, raw_dir, CLIMATE_READINGS)


@pytest.fixture
def shuffled(spark, request):
    """Provide a helper that runs an action and returns its result and shuffle record count."""
    sc = spark.sparkContext
    job_group = request.node.name

    def measure_shuffle(action):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = [
            tracker.getJobInfo(job_id)
            for job_id in tracker.getJobIdsForGroup(job_group)
        ]
        stages = map(
            jvm_sc.statusStore().lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return result, sum(stage.shuffleWriteRecords() for stage in stages)

    return measure_shuffle


def build_large_store(spark, folder, readings, filter_words):
    """Build a store from two large batches that overlap on one department-day."""
    store = DailyClimateStore(spark, str(folder))
    dept_id = F.col("nom_dep").cast("int")
    store.totals = replace(store.totals, filter_words=filter_words)
    is_overlap = (dept_id == 0) & (F.dayofyear("time") == 9)
    store.add(readings.filter(dept_id < 20), INITIAL)
    store.add(readings.filter((dept_id >= 20) | is_overlap), "late")
    return store


def test_weather_stress_shuffles_at_series_level(spark, tmp_path, readings, shuffled):
    store = build_large_store(spark, tmp_path, readings, 1000)
    affected_days = store.days_touched_by("late")
    counts, n_shuffled = shuffled(
        lambda: collect_sorted_tuples(weather_stress(store.days_in(affected_days)))
    )
    expected = weather_stress(daily_climate(readings)).join(
        affected_days, YEAR_KEY, "left_semi"
    )
    assert counts == collect_sorted_tuples(expected) and n_shuffled < N_DAYS / 10


def test_days_in_excludes_false_positives_from_saturated_filter(
    spark, tmp_path, readings
):
    readings = readings.withColumn("year", 128 * F.dayofmonth("time"))
    store = build_large_store(spark, tmp_path, readings, 1)
    predicate = "int(nom_dep) % 2 = 0"
    expected = collect_sorted_tuples(daily_climate(readings.filter(predicate)))
    assert collect_sorted_tuples(store.days_in(readings.filter(predicate))) == expected


def test_reading_large_batches_does_not_shuffle_daily_rows(
    spark, tmp_path, readings, shuffled
):
    store = build_large_store(spark, tmp_path, readings, 1000)
    days, n_shuffled = shuffled(lambda: collect_sorted_tuples(store.days()))
    assert days == collect_sorted_tuples(daily_climate(readings)) and n_shuffled < 60


def test_duplicate_readings_are_counted_by_series(spark, raw_dir, shuffled):
    overview, n_shuffled = shuffled(
        lambda: collect_sorted_tuples(table_overview(spark, raw_dir))
    )
    assert (
        overview[0] == ("climate_readings", N_DAYS, 7, 0, 0, 0)
        and n_shuffled < N_DAYS / 10
    )


def test_duplicate_count_is_exact_for_oversized_series(spark):
    value_expr = "array(0D, -0D, NULL, double('NaN'), id % 1000)[id % 5] AS x"
    df = spark.range(400_000).selectExpr("string(NULL) AS name", value_expr)
    assert collect_single_row(profile_table(df, ["x"], ["name"])) == collect_single_row(
        profile_table(df, ["x"])
    )


def test_feature_store_shuffles_at_series_level(spark, tmp_path, readings, shuffled):
    store = FeatureStore(spark, str(tmp_path))
    is_late = F.dayofyear("time") == 300
    _, n_shuffled = shuffled(
        lambda: (
            store.start(readings.filter(~is_late)),
            store.refresh(readings.filter(is_late), "late"),
        )
    )
    expected = collect_sorted_tuples(climate_features(daily_climate(readings)))
    assert (
        collect_sorted_tuples(store.features().drop("refreshed")) == expected
        and n_shuffled < N_DAYS / 10
    )


def test_gold_datasets_shuffle_at_series_level(spark, raw_dir, shuffled):
    n_labelled, n_shuffled = shuffled(lambda: gold_datasets(spark, raw_dir).count())
    assert n_labelled == 40 and n_shuffled < N_DAYS / 10


def test_initial_load_shuffles_each_series_once(spark, tmp_path, readings, shuffled):
    store = DailyClimateStore(spark, str(tmp_path))
    _, n_shuffled = shuffled(lambda: store.add(readings, INITIAL))
    status_counts = store.days_with_status(INITIAL).groupBy("status").count()
    assert (
        collect_sorted_tuples(status_counts) == [("unchanged", N_DAYS)]
        and n_shuffled < 60
    )


def test_refresh_does_not_materialize_unchanged_days(spark, tmp_path, readings):
    store = FeatureStore(spark, str(tmp_path / "store"))
    store.start(readings)
    scratch_dir = Path(urlparse(create_scratch_folder(spark, "empty")).path).parent
    existing_files = set(scratch_dir.rglob("part-*.parquet"))
    late_readings = readings.filter(F.dayofyear("time") == 300).withColumn(
        "value", F.lit(50.0)
    )
    store.refresh(late_readings, "late")
    new_files = set(scratch_dir.rglob("part-*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) < N_DAYS / 10
    expected = climate_features(daily_climate(readings.union(late_readings)))
    assert collect_sorted_tuples(
        store.features().drop("refreshed")
    ) == collect_sorted_tuples(expected)
