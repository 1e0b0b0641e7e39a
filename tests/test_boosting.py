"""Tests for boosting on sparse one-hot features: MLlib parity and cardinality beyond its limits."""

from contextlib import closing
from dataclasses import replace
from itertools import islice
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_tuples
from tilth.models import boosting, panel
from tilth.models.regressors import BoostedTrees, fit_regressor, with_features
from tilth.sources.scratch import materialize


@pytest.fixture(scope="module")
def rows(spark):
    rng, values = Random(1), []
    for row_no in range(1500):
        name = max(0, rng.randint(-20, 40))
        soil = rng.choice("abc")
        x = rng.randint(0, 30)
        label = (
            x / 10
            + (soil == "b")
            + 4 * (name % 13 == 7)
            + (name == 0)
            + rng.gauss(0, 0.2)
        )
        values.append((row_no, f"d{name}", soil, x, label))
    schema = "row_no long, name string, soil string, x double, yield double"
    return materialize(make_df(spark, schema, values))


@pytest.fixture(scope="module")
def learned(rows):
    return panel.Preprocessor.learn(rows)


def train_trees(preprocessor, rows, settings):
    with preprocessor.boost(rows, settings) as tree_iter:
        return list(islice(tree_iter, settings.n_trees))


@pytest.fixture(scope="module")
def wide_panel(spark):
    """Build a seven-year panel of 30,000 departments, only the last of which has nonzero yield."""
    department_id = F.col("id") % 30_000
    year = 2007 + F.expr("id DIV 30000")
    label = F.when(department_id == 29_999, 9.0).otherwise(0.0)
    columns = {"nom_dep": department_id.cast("string"), "year": year, "yield": label}
    rows = spark.range(210_000).withColumns(columns).withColumnRenamed("id", "row_no")
    return materialize(panel.split_panel(rows))


def test_predictions_and_errors_match_mllib(rows, learned, monkeypatch):
    monkeypatch.setattr(boosting, "_MAX_ROWS_PER_TASK", 500)
    settings = BoostedTrees(n_trees=4, max_depth=4)
    encoded, vectors = learned.indicators.with_vectors(rows)
    examples = with_features(encoded, ["x"], {}, vectors)
    mllib_model = fit_regressor(examples, settings)
    trees = train_trees(learned, rows, settings)
    predictions = boosting.with_predictions(learned.with_features(rows), trees)
    np.testing.assert_allclose(
        collect_sorted_tuples(predictions, "row_no", "y_pred"),
        collect_sorted_tuples(mllib_model.transform(examples), "row_no", "y_pred"),
    )
    np.testing.assert_allclose(
        np.square(boosting.rmse_per_round(trees, predictions)),
        mllib_model.evaluateEachIteration(examples, "squared"),
    )


def test_subsampling_depends_on_seed_not_partitioning(rows, learned, monkeypatch):
    settings = BoostedTrees(n_trees=3, max_depth=3, row_share=0.8, feature_share=0.8)
    trees = train_trees(learned, rows, settings)
    assert not np.array_equal(
        trees, train_trees(learned, rows, replace(settings, seed=1))
    )
    monkeypatch.setattr(boosting, "_MAX_ROWS_PER_TASK", 300)
    assert np.array_equal(trees, train_trees(learned, rows.repartition(3), settings))


def test_duplicate_rows_keep_their_weight_when_tree_stops_before_max_depth(spark):
    values = [([0.0], 1)] * 9 + [([0.0], 11)] + [([1.0], 7)] * 5
    rows = make_df(spark, "features array<double>, yield double", values)
    with closing(boosting.boost(rows, 1, [], BoostedTrees())) as tree_iter:
        predictions = boosting.with_predictions(rows, list(islice(tree_iter, 2)))
    assert collect_sorted_tuples(predictions, "y_pred") == [(2,)] * 10 + [(7,)] * 5


def test_validation_curve_reaches_zero_rmse_on_high_cardinality_panel(wide_panel):
    curve = panel.validation_curve(wide_panel, BoostedTrees(n_trees=30), patience=2)
    assert curve.rmse == [0, 0, 0]


def test_high_cardinality_model_refits_saves_and_loads(wide_panel, tmp_path):
    panel.PanelModel.fit(wide_panel, BoostedTrees(n_trees=30), patience=1).save(
        str(tmp_path)
    )
    loaded_model = panel.PanelModel.load(wide_panel.sparkSession, str(tmp_path))
    prediction_counts = (
        loaded_model.predict(wide_panel).groupBy("yield", "y_pred").count()
    )
    assert collect_sorted_tuples(prediction_counts) == [(0, 0, 209_993), (9, 9, 7)]


def test_tree_training_runs_one_spark_job_per_level(spark, rows, learned):
    sc = spark.sparkContext
    with learned.boost(rows, BoostedTrees(max_depth=3)) as tree_iter:
        next(tree_iter)
        sc.setLocalProperty("spark.jobGroup.id", "second_tree")
        try:
            next(tree_iter)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("second_tree")) == 3


def test_refit_runs_concurrently_with_validation_and_stops_at_best_round(
    rows, monkeypatch
):
    split = panel.split_panel(rows.withColumn("year", 2008 + F.col("row_no") % 7))
    settings = replace(panel.PANEL_TREES, n_trees=6, max_depth=2)
    expected = train_trees(panel.Preprocessor.learn(split), split, settings)
    grow_tree, rounds = boosting._grow, []

    def grow_tree_spy(blocks, layout, round_no, reduce_depth):
        rounds.append(round_no)
        return grow_tree(blocks, layout, round_no, reduce_depth)

    monkeypatch.setattr(boosting, "_grow", grow_tree_spy)
    model = panel.PanelModel.fit(split, settings, patience=2)
    assert model.trees == settings and np.array_equal(model.fitted, expected)
    assert (
        sorted(rounds) == sorted([*range(6)] * 2) and 0 not in rounds[rounds.index(5) :]
    )
