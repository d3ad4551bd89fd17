"""Synthetic-data tests for the random forest implementation used on large training sets."""

from __future__ import annotations

import numpy as np
import pytest

from threadmill.operators import models
from threadmill.operators.features import TARGET
from threadmill.operators.forest import Forest
from threadmill.operators.models import FOREST, EngagementModel
from threadmill.plans import engagement

ROWS = "comment_id string, values array<double>, label int"


def test_forest_learns_known_rule_respects_min_leaf_size_and_ignores_partitioning(
    table,
):
    values = np.random.default_rng(0).integers(0, 4, (600, 4)).astype(float)
    labels = (values[:, 0] > 1) & (values[:, 2] > 0)
    df = table(
        ROWS, *zip(map(str, range(600)), values.tolist(), labels.astype(int).tolist())
    )
    forest, refit_forest = (
        Forest.fit(train_df, [1, 1], 40, 4, 10, 42)
        for train_df in (df, df.repartition(3))
    )
    np.testing.assert_equal(vars(forest), vars(refit_forest))
    assert all(
        (row.p > 0.5) == row.label
        for row in forest.with_probability(df, "values", "p").collect()
    )
    assert (
        forest.importances().sum() == pytest.approx(1)
        and forest.importances()[[0, 2]].sum() > 0.95
    )
    unsplit_forest = Forest.fit(
        df, [1 / (~labels).sum(), 1 / labels.sum()], 40, 2, 400, 42
    )
    assert not unsplit_forest.importances().any()
    assert unsplit_forest.with_probability(
        df, "values", "p"
    ).first().p == pytest.approx(0.5, abs=0.02)


def test_large_training_set_uses_custom_forest_that_approximates_spark_ml(
    table, store, monkeypatch
):
    rng = np.random.default_rng(1)
    word_counts = rng.integers(0, 200, 3000)
    depth = rng.integers(0, 6, 3000)
    labels = rng.random(3000) < 0.05 + 0.7 * (word_counts > 150) + 0.2 * (depth == 0)
    rows = zip(
        map(str, range(3000)),
        word_counts.tolist(),
        depth.tolist(),
        "abc" * 1000,
        labels.astype(int).tolist(),
    )
    schema = f"comment_id string, comment_length_words int, depth int, subreddit string, {TARGET} int"
    features = engagement.FeatureTable(table(schema, *rows), 1.0).split()
    monkeypatch.setattr(
        models,
        "FOREST_SETTINGS",
        {**models.FOREST_SETTINGS, "numTrees": 60, "maxDepth": 4},
    )
    (spark_ml_model,) = engagement.train_models(features, "full", store, [FOREST])
    monkeypatch.setattr(models, "MAX_SPARK_ML_FOREST_ROWS", 1000)
    monkeypatch.delattr(models, "RandomForestClassifier")
    (custom_model,) = engagement.train_models(features, "full", store, [FOREST])
    loaded_model = EngagementModel.load(store, FOREST)
    assert dict(custom_model.importances()) == pytest.approx(
        dict(spark_ml_model.importances()), abs=0.06
    )
    assert loaded_model.importances() == custom_model.importances()
    expected, actual, reloaded = (
        model.score(features.rows)
        .toPandas()
        .sort_values("comment_id")["predicted_probability"]
        .to_numpy()
        for model in (spark_ml_model, custom_model, loaded_model)
    )
    assert np.abs(actual - expected).mean() < 0.06 and (actual == reloaded).all()
