"""Tests for encoders, metrics and training, using brute force, round trips and holdout accuracy."""

from collections import defaultdict
from dataclasses import replace
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    INF,
    NAN,
    approx_row,
    make_df,
    collect_single_row,
    collect_sorted_tuples,
)
from tilth.features.datasets import GoldDatasets
from tilth.models import metrics, panel, queries
from tilth.models.encoding import DepartmentEncoder, IndicatorEncoder
from tilth.models.imputation import impute_missing, learn_medians, compute_modes
from tilth.models.regressors import (
    BoostedTrees,
    LinearRegression,
    RandomForest,
    fit_regressor,
    create_regressor,
    training_examples,
    with_features,
)
from tilth.models.runs import (
    RUN_PARAMETERS,
    Run,
    compare_regressors,
    load_run,
    predictions_match,
)
from tilth.models.yield_model import YieldModel
from tilth.schemas import FORECASTS, HARVESTS, MODEL_PANEL, SCENARIOS, TRAINING
from tilth.sources.parquet import read_table, read_tables
from tilth.sources.scratch import materialize

SMALL_BOOSTED_TREES = BoostedTrees(n_trees=4, max_depth=3)


@pytest.fixture(scope="module")
def gold(spark):
    """Build synthetic gold datasets in which yield decreases as heat days increase.

    One feature is always null and another is often null, NaN or infinite.
    """
    rng = Random(1)

    def make_labelled_df(year, n_rows):
        rows = []
        for _ in range(n_rows):
            heat_days = rng.randint(0, 20)
            dirty_feature = rng.choice([None, NAN, INF, 1.0, 2.0])
            features = [
                0,
                0,
                0,
                heat_days,
                0,
                None,
                dirty_feature,
                *(rng.random() for _ in range(9)),
            ]
            rows.append(
                (
                    rng.choice("ABC"),
                    year,
                    8 - heat_days / 5 + rng.gauss(0, 0.1),
                    *features,
                )
            )
        return materialize(make_df(spark, TRAINING, rows))

    return GoldDatasets(
        make_labelled_df(2000, 300),
        make_labelled_df(2012, 60),
        make_df(spark, SCENARIOS, []),
    )


def test_regression_metrics_match_hand_computed_values(spark):
    df = make_df(
        spark,
        "y_true double, y_pred double",
        [(2, 3), (4, 4), (6, 4), (None, 1), (1, INF)],
    )
    expected = (3, 1.290994, 1, 0.277778, 0.375, 1.247219)
    assert collect_sorted_tuples(metrics.regression_metrics(df)) == [
        pytest.approx(expected, abs=1e-6)
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir", "empty_dir"])
def test_forecast_metrics_match_brute_force(spark, request, cluster_like, folder):
    data_dir = request.getfixturevalue(folder)
    forecasts_df, harvests_df = read_tables(spark, data_dir, FORECASTS, HARVESTS)
    observed = defaultdict(list)
    pairs = defaultdict(list)
    for name, year, y_true in (
        harvests_df.select("department", "year", "yield").dropna().collect()
    ):
        observed[name, year].append(y_true)
    for scenario, name, year, y_pred in forecasts_df.dropna().collect():
        for y_true in observed[name, year]:
            pairs[scenario].append((y_true, y_true - y_pred))
    expected = []
    for scenario in sorted(pairs):
        y, e = np.array(pairs[scenario]).T
        mape = np.mean(abs(e) / np.maximum(abs(y), np.finfo(float).eps))
        scores = (
            np.mean(e**2) ** 0.5,
            np.mean(abs(e)),
            mape,
            1 - np.mean(e**2) / y.var(),
            e.std(),
        )
        expected.append(approx_row((scenario, len(e), *scores), 1e-9))
    assert collect_sorted_tuples(queries.forecast_metrics(spark, data_dir)) == expected


def test_forecast_metrics_handle_duplicate_keys_without_join_explosion(spark):
    df = spark.range(200_000).select(
        F.lit("Ain").alias("name"), F.lit(2016).alias("year"), "id"
    )
    forecasts_df = df.selectExpr(
        "'s' AS scenario", "name AS nom_dep", "year", "id / 2e5 AS predicted_yield"
    )
    harvests_df = df.selectExpr("name AS department", "year", "id / 2e5 AS yield")
    scores = collect_single_row(metrics.forecast_metrics(forecasts_df, harvests_df))
    assert (scores["n"], scores["mae"], scores["r2"]) == pytest.approx(
        (200_000**2, 1 / 3, -1)
    )


def test_department_codes_are_dense_ordered_and_reversible(spark, cluster_like):
    names = ["", " Ain", "Ain", "Zed", "ain", "é", "Ａ", "🌾"]
    df = make_df(spark, "nom_dep string", zip(reversed(names * 2)))
    encoder = DepartmentEncoder.learn(df)
    assert collect_sorted_tuples(encoder.table, "dep_code", "nom_dep") == list(
        enumerate(names)
    )
    assert collect_sorted_tuples(
        encoder.decode(encoder.encode(df).drop("nom_dep")), "nom_dep"
    ) == collect_sorted_tuples(df)
    with pytest.raises(PySparkException, match="department has no code: Lot"):
        encoder.encode(make_df(spark, "nom_dep string", [("Lot",)])).collect()


def test_imputes_missing_values_with_median_and_first_mode(spark):
    rows = [(1.0, None, "b"), (4.0, NAN, "a"), (NAN, None, None), (None, None, None)]
    training_df = make_df(spark, "x double, never double, kind string", rows)
    fill_values = {
        **learn_medians(training_df, ["x", "never"]),
        **compute_modes(training_df, ["kind"]),
    }
    assert fill_values == {"x": 2.5, "kind": "a"}
    assert collect_sorted_tuples(impute_missing(training_df, fill_values)) == [
        (1, None, "b"),
        *[(2.5, None, "a")] * 2,
        (4, None, "a"),
    ]


def test_one_hot_vectors_distinguish_all_training_categories(spark):
    schema = "name string, only string, never string"
    training_df = make_df(spark, schema, [(name, "one", None) for name in "cab"])
    df = training_df.union(make_df(spark, schema, [("new", None, "x")]))
    encoded_df, vector_columns = IndicatorEncoder.learn(
        training_df, training_df.columns
    ).with_vectors(df)
    assembled_rows = with_features(encoded_df, [], {}, vector_columns).collect()
    expected = {
        "a": [1, 0, 0, 1],
        "b": [0, 1, 0, 1],
        "c": [0, 0, 1, 1],
        "new": [0, 0, 0, 0],
    }
    assert {
        row.name: row.features.toArray().tolist() for row in assembled_rows
    } == expected


def test_one_hot_encoding_handles_high_cardinality(spark):
    rows = [
        (f"d{n}", "ab"[n % 2], 9.0 * (n == 2999)) for n in [*range(3000), *[2999] * 9]
    ]
    df = make_df(spark, "name string, soil string, yield double", rows)
    encoder = IndicatorEncoder.learn(df, ["name", "soil"])
    encoded_df, vector_columns = encoder.with_vectors(encoder.with_slots(df))
    examples_df = with_features(encoded_df, [], {}, vector_columns)
    for row in (
        fit_regressor(examples_df, BoostedTrees(1, 1)).transform(examples_df).collect()
    ):
        assert row.features.size == encoder.count == 3002
        assert row.features.indices.tolist() == [row.name_slot, row.soil_slot]
        assert row.y_pred == row["yield"]


def test_unknown_model_type_raises():
    with pytest.raises(ValueError, match="unknown model type 'almanac'"):
        create_regressor("almanac")


@pytest.mark.parametrize(
    "regressor", [SMALL_BOOSTED_TREES, RandomForest(n_trees=10), LinearRegression()]
)
def test_run_learns_signal_and_predictions_match_after_reload(
    spark, tmp_path, gold, regressor
):
    run = Run(str(tmp_path), "trial", regressor)
    trained_model = run.evaluate(gold, DepartmentEncoder.learn(gold.labelled()))
    record = collect_single_row(run.record(spark))
    assert record["run_name"] == f"trial_{regressor.name}_run"
    assert (record["n_training"], record["n_validation"]) == (300, 60)
    assert (
        record["r2"] > 0.7
        and max(record["mae"], record["residual_std"]) <= record["rmse"]
    )
    assert ("model_type", regressor.name) in collect_sorted_tuples(
        read_table(spark, run.run_dir, RUN_PARAMETERS).drop("run_name")
    )
    reloaded_model = YieldModel.load(spark, run.evaluated_model_dir)
    assert reloaded_model.regressor == regressor
    assert predictions_match(trained_model, reloaded_model, gold.validation)


def test_fit_depends_on_seed_but_not_partitioning(gold):
    encoder = DepartmentEncoder.learn(gold.labelled())
    regressor = replace(SMALL_BOOSTED_TREES, row_share=0.5)
    model = YieldModel.fit(gold.training, encoder, regressor)
    assert predictions_match(
        model,
        YieldModel.fit(gold.training.repartition(5), encoder, regressor),
        gold.validation,
    )
    assert not predictions_match(
        model,
        YieldModel.fit(gold.training, encoder, replace(regressor, seed=1)),
        gold.validation,
    )


def test_duplicate_rows_keep_their_training_weight(spark):
    df = make_df(spark, "x double, yield double", [(0, 1)] * 9 + [(0, 11), (0, INF)])
    examples_df = with_features(df, ["x"], {})
    predictions_df = fit_regressor(examples_df, SMALL_BOOSTED_TREES).transform(
        examples_df
    )
    assert collect_sorted_tuples(predictions_df, "y_pred") == [(pytest.approx(2),)] * 11


def test_duplicate_rows_count_toward_leaf_size(spark):
    df = make_df(spark, "x double, yield double", [(n, n) for n in range(1, 9)] * 200)
    examples_df = with_features(df, ["x"], {})
    predictions_df = fit_regressor(examples_df, SMALL_BOOSTED_TREES).transform(
        examples_df
    )
    assert collect_sorted_tuples(predictions_df.select("x", "y_pred").distinct()) == [
        (n, n) for n in range(1, 9)
    ]


def test_training_partitions_are_deterministic_and_balanced_under_skew(
    spark, configure
):
    def collect_partition_assignments(n_partitions):
        configure({"spark.sql.shuffle.partitions": str(n_partitions)})
        ids_df = spark.range(60_000, numPartitions=n_partitions)
        df = ids_df.select(F.greatest("id", F.lit(40_000.0)).alias("yield"))
        examples_df = training_examples(with_features(df, ["yield"], {}))
        return (
            examples_df.select(F.spark_partition_id().alias("task"), "yield")
            .toArrow()
            .to_pandas()
        )

    few_partitions_pdf = collect_partition_assignments(2)
    many_partitions_pdf = collect_partition_assignments(13)
    assert (
        few_partitions_pdf.equals(many_partitions_pdf)
        and len(few_partitions_pdf) == 60_000
    )
    assert few_partitions_pdf.task.value_counts().max() < 15_000


def test_ranks_regressors_and_loads_best_or_named_run(spark, tmp_path, gold):
    ranked_df = compare_regressors(
        gold, [BoostedTrees(1, 1), LinearRegression()], str(tmp_path), "trial"
    )
    assert collect_sorted_tuples(ranked_df, "place", "model_type") == [
        (1, "linear_regression"),
        (2, "boosted_trees"),
    ]
    assert load_run(spark, str(tmp_path))[1].regressor == LinearRegression()
    record, model = load_run(spark, str(tmp_path), "trial_1_boosted_trees_run")
    assert (
        collect_single_row(metrics.regression_metrics(model.check(gold.validation)))[
            "rmse"
        ]
        == record.rmse
    )
    with pytest.raises(LookupError, match="no recorded run almanac"):
        load_run(spark, str(tmp_path), "almanac")


@pytest.mark.parametrize(
    ("rmse", "kept", "best", "ended"),
    [
        ([3, 2, 2, 2, 1], 4, 2, True),
        ([3, 2, 2, 1, 1], 5, 4, False),
        ([6, 5, 4, 3, 2, 1], 6, 6, True),
    ],
)
def test_early_stopping_truncates_validation_curve(rmse, kept, best, ended):
    curve = panel.ValidationCurve.cut(rmse, max_rounds=6, patience=2)
    assert (len(curve.rmse), curve.best_round, curve.has_ended) == (kept, best, ended)


def test_validation_curve_is_independent_of_initial_round_budget(spark, small_dir):
    panel_df = materialize(panel.split_panel(read_table(spark, small_dir, MODEL_PANEL)))
    regressor = replace(panel.PANEL_TREES, n_trees=7, max_depth=2)
    incremental_curve, single_fit_curve = (
        panel.validation_curve(panel_df, regressor, 1, budget) for budget in (2, 7)
    )
    assert len(single_fit_curve.rmse) == 7
    assert incremental_curve.rmse == pytest.approx(single_fit_curve.rmse, rel=1e-12)


def test_training_stops_early_when_validation_rmse_stops_improving(spark, small_dir):
    panel_df = materialize(panel.split_panel(read_table(spark, small_dir, MODEL_PANEL)))
    high_lr_regressor = replace(panel.PANEL_TREES, learning_rate=1.0, max_depth=3)
    curve = panel.validation_curve(
        panel_df, high_lr_regressor, patience=3, first_budget=15
    )
    assert len(curve.rmse) == curve.best_round + 3 < curve.max_rounds


def test_compare_regressors_preprocesses_training_data_once(
    tmp_path, gold, monkeypatch
):
    steps = {"learn_medians": learn_medians, "training_examples": training_examples}
    spies = {name: Mock(wraps=step) for name, step in steps.items()}
    for name, spy in spies.items():
        monkeypatch.setattr(f"tilth.models.yield_model.{name}", spy)
    ranked_df = compare_regressors(
        gold, [BoostedTrees(1, 1), LinearRegression()], str(tmp_path)
    )
    assert ranked_df.count() == 2 and [spy.call_count for spy in spies.values()] == [
        1,
        1,
    ]
