from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql
from threadmill.operators.features import (
    ALL_FEATURES,
    TARGET,
    NumericScaler,
    CategoricalEncoder,
)
from threadmill.operators.metrics import compute_ranking_metrics
from threadmill.operators.models import FOREST, LOGISTIC, EngagementModel
from threadmill.operators.sampling import deterministic_sample, with_stratified_split
from threadmill.plans import engagement, engagement_sql, topics
from threadmill.sources.store import TableStore

TIMING_FEATURES = {"comment_hours_after_post", "comment_order_within_post", "depth"}


@pytest.fixture(scope="module")
def features(medium_dir) -> pd.DataFrame:
    return (
        run_sql(engagement_sql.FEATURE_TABLE, medium_dir)
        .to_pandas()
        .set_index("comment_id")
    )


@pytest.fixture(scope="module")
def output(spark, medium_dir, tmp_path_factory) -> TableStore:
    """Return a store containing the topic-labelled table."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("models")))
    topics.attach_topic_labels(spark, medium_dir, store.root)
    return store


@pytest.fixture(scope="module")
def comparison(spark, medium_dir, output) -> list:
    """Run the model comparison, saving all four models to ``output``, and return its rows."""
    return engagement.engagement_model_comparison(
        spark, medium_dir, output.root
    ).collect()


def compute_roc_auc(actual: pd.Series, score: pd.Series) -> float:
    margins = score[actual == 1].to_numpy()[:, None] - score[actual == 0].to_numpy()
    return (np.nanmean(np.sign(margins)) + 1) / 2


def average_precision(actual: pd.Series, score: pd.Series) -> float:
    return np.mean(
        [actual[score >= threshold].mean() for threshold in score[actual == 1]]
    )


def test_metrics_match_saved_predictions_and_meet_baselines(
    comparison, output, features
):
    baselines = {
        "full": -features["comment_order_within_post"],
        "content_only": features["comment_length_words"],
    }
    assert len(comparison) == 4
    for row in comparison:
        store = output.folder(f"engagement/{row.feature_set}")
        predictions = (
            store.read(f"{row.model}/test_predictions")
            .toPandas()
            .set_index("comment_id")
        )
        actual = predictions["actual_high_engagement"]
        score = predictions["predicted_probability"]
        assert row.test_rows == len(predictions) == math.ceil(len(features) / 5)
        assert (row.roc_auc, row.pr_auc) == pytest.approx(
            (compute_roc_auc(actual, score), average_precision(actual, score))
        )
        assert row.accuracy == pytest.approx(((score > 0.5) == actual).mean())
        assert (
            row.roc_auc
            >= compute_roc_auc(actual, baselines[row.feature_set][predictions.index])
            - 0.05
        )
        confusion_matrix = (
            pd.crosstab(actual, predictions["predicted_high_engagement"])
            .to_numpy()
            .tolist()
        )
        assert (
            store.read_json("metrics")[row.model]["confusion_matrix"]
            == confusion_matrix
        )


@pytest.mark.usefixtures("comparison")
def test_loaded_model_reproduces_original_scores(spark, medium_dir, output, features):
    scores = (
        engagement.score_with_saved_model(spark, medium_dir, output.root)
        .toPandas()
        .set_index("comment_id")
    )
    expected = (
        output.read(f"engagement/full/{LOGISTIC}/test_predictions")
        .toPandas()
        .set_index("comment_id")
    )
    assert sorted(scores.index) == sorted(features.index)
    np.testing.assert_allclose(
        scores["predicted_probability"][expected.index],
        expected["predicted_probability"],
    )
    baseline = compute_roc_auc(features[TARGET], -features["comment_order_within_post"])
    assert (
        compute_roc_auc(
            scores["actual_high_engagement"], scores["predicted_probability"]
        )
        >= baseline - 0.02
    )


@pytest.mark.usefixtures("comparison")
def test_feature_importances_use_saved_forests(spark, medium_dir, output):
    full = engagement.feature_importance_full(spark, medium_dir, output.root).toPandas()
    assert (
        full["importance"].sum() == pytest.approx(1)
        and full["importance"].is_monotonic_decreasing
    )
    assert full["feature"].is_unique and {
        *ALL_FEATURES.numeric,
        *ALL_FEATURES.binary,
    } < set(full["feature"])
    assert full["feature"][0] in TIMING_FEATURES
    content = engagement.feature_importance_content_only(
        spark, medium_dir, output.root
    ).toPandas()
    assert content["importance_rank"].tolist() == list(
        range(1, 26)
    ) and TIMING_FEATURES.isdisjoint(content["feature"])


def test_logistic_coefficients_minimise_regularised_loss(
    spark, medium_dir, output, features
):
    scaled = (
        run_sql(engagement_sql.SCALED_FEATURES, medium_dir)
        .to_pandas()
        .set_index("comment_id")
    )
    slots = (
        run_sql(engagement_sql.ACTIVE_SLOTS, medium_dir)
        .to_pandas()
        .explode("active_slots", ignore_index=True)
    )
    one_hot = pd.crosstab(slots["comment_id"], slots["active_slots"])
    design_matrix = (
        features[list(ALL_FEATURES.binary)].join([scaled, one_hot]).assign(intercept=1)
    )
    x = design_matrix.to_numpy(float)
    y = features[TARGET].to_numpy()
    weight = len(y) / 2 / np.bincount(y)[y]
    l2_mask = design_matrix.columns != "intercept"

    def compute_loss(coef: np.ndarray) -> float:
        return (
            weight @ np.logaddexp(0, (1 - 2 * y) * (x @ coef))
            + coef[l2_mask] @ coef[l2_mask] / 2
        )

    optimal_coef = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ optimal_coef))
        hessian = (x.T * weight * p * (1 - p)) @ x + np.diag(l2_mask)
        optimal_coef -= np.linalg.solve(
            hessian, x.T @ (weight * (p - y)) + optimal_coef * l2_mask
        )

    result = (
        engagement.engagement_logistic_coefficients(spark, medium_dir, output.root)
        .toPandas()
        .set_index("feature")
    )
    assert sorted(result.index) == sorted(design_matrix.columns)
    assert (
        compute_loss(result["coefficient"][design_matrix.columns].to_numpy())
        <= compute_loss(optimal_coef) * 1.001
    )
    np.testing.assert_allclose(result["odds_ratio"], np.exp(result["coefficient"]))


def test_training_ignores_test_rows_missing_features_and_partitioning(table, store):
    rng = np.random.default_rng(4)
    rows = [
        (f"c{n}", int(rng.integers(9)) + 3 * (n % 4 == 0), "ab"[n % 2], int(n % 4 == 0))
        for n in range(120)
    ]
    split_df = with_stratified_split(
        table(f"comment_id string, depth int, subreddit string, {TARGET} int", *rows),
        TARGET,
    )
    perturbed_df = split_df.withColumn(
        "depth", F.expr("if(split = 'test', 1000, depth)")
    ).repartition(3)
    base_models = engagement.train_models(
        engagement.FeatureTable(split_df, 1.0), "full", store
    )
    refit_models = engagement.train_models(
        engagement.FeatureTable(perturbed_df, 1.0), "full", store
    )
    assert dict(base_models[0].coefficients()) == pytest.approx(
        dict(refit_models[0].coefficients())
    )
    assert base_models[1].importances() == refit_models[1].importances()
    assert dict(EngagementModel.load(store, FOREST).importances()) == pytest.approx(
        dict(refit_models[1].importances())
    )
    assert store.read_json("feature_config")["numeric_features"] == ["depth"]


def test_single_class_input_produces_no_models_or_importances(table, store):
    df = table(f"comment_id string, depth int, {TARGET} int", ("a", 1, 0), ("b", 2, 0))
    assert (
        engagement.train_models(
            engagement.FeatureTable(df, None).split(), "full", store
        )
        == []
    )
    assert (
        engagement.load_top_importances(store).count()
        == engagement.write_importances(store).count()
        == 0
    )


@pytest.mark.parametrize(("low", "high"), [(1000, 7), (6, 1), (0, 11)])
def test_split_is_exact_stratified_and_independent_of_row_order(table, low, high):
    rows = [(f"c{i}", int(i < high)) for i in range(low + high)]
    forward, backward = (
        sorted(
            with_stratified_split(
                table("comment_id string, label int", *ordered_rows), "label"
            ).collect()
        )
        for ordered_rows in (rows, rows[::-1])
    )
    test_labels = [row.label for row in forward if row.split == "test"]
    assert forward == backward and len(test_labels) == math.ceil(len(rows) / 5)
    assert abs(sum(test_labels) - len(test_labels) * high / len(rows)) < 1


def test_split_job_preserves_all_comments_and_targets(
    spark, medium_dir, output, features
):
    split_df = (
        engagement.stratified_split(spark, medium_dir, output.root)
        .toPandas()
        .set_index("comment_id")
    )
    assert split_df[TARGET].sort_index().equals(features[TARGET].sort_index())


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    comments = spark.range(5000).selectExpr("string(id) AS comment_id")
    sample = set(deterministic_sample(comments, 50).collect())
    assert len(sample) == 50 and sample == set(
        deterministic_sample(comments.repartition(3), 50).collect()
    )
    assert deterministic_sample(comments, 6000).count() == 5000


def test_scaler_applies_saved_statistics_to_new_rows(table, store):
    schema = "x int, constant double, absent double"
    train_df = table(schema, (0, 0.1, None), (None, 0.1, None), (6, 0.1, None))
    NumericScaler.fit(train_df, train_df.columns).save(store)
    scaled_df = table(schema, (9, 5.0, 5.0), (None, None, None)).withColumns(
        NumericScaler.load(store).columns()
    )
    assert scaled_df.collect() == [(pytest.approx(6 / math.sqrt(6)), 0, 0), (0, 0, 0)]


def test_encoder_imputes_nulls_groups_rare_categories_and_ignores_unseen(table, store):
    schema = "colour string, absent string"
    train_df = table(
        schema,
        *[(colour, None) for colour in ["red", "red", "blue", "blue", "green", None]],
    )
    CategoricalEncoder.fit(train_df, train_df.columns, min_rows=3).save(store)
    encoded_df = CategoricalEncoder.load(store).transform(
        table(schema, (None, "x"), ("red", None), ("pink", None))
    )
    assert [row.active_slots for row in encoded_df.collect()] == [
        ["colour_blue"],
        ["colour_infrequent"],
        [],
    ]


def test_ranking_metrics_for_perfect_tied_and_single_class_rankings(table):
    rankings = {
        "perfect": [(2, 1), (1, 0), (None, 1)],
        "tied": [(1, 1), (1, 0), (1, 0), (1, 0)],
        "low": [(1, 0)],
    }
    df = table(
        "name string, score int, actual int",
        *[(name, *row) for name in rankings for row in rankings[name]],
    )
    assert sorted(
        compute_ranking_metrics(df, ["name"], "score", "actual").collect()
    ) == [
        ("low", 1, 0, None, None),
        ("perfect", 2, 1, 1.0, 1.0),
        ("tied", 4, 1, 0.5, 0.25),
    ]


def test_retraining_on_single_class_invalidates_saved_model(spark, small_dir, store):
    feature_table = engagement.FeatureTable(
        engagement.engagement_feature_table(spark, small_dir), 1.0
    ).split()
    engagement.train_models(feature_table, "full", store, [LOGISTIC])
    assert (
        engagement.write_scores(feature_table.rows, store).count()
        == feature_table.rows.count()
    )
    single_class_table = engagement.FeatureTable(
        feature_table.rows.where("high_engagement = 0"), 2.0
    )
    assert engagement.train_models(single_class_table, "full", store) == []
    assert engagement.write_scores(feature_table.rows, store).count() == 0


def test_comparison_retrains_only_when_input_changes(
    spark, small_dir, store, monkeypatch
):
    train_calls = []
    monkeypatch.setattr(
        engagement,
        "train_models",
        lambda table, feature_set, store: train_calls.append(feature_set) or [],
    )
    for rewrite_input, expected_call_count in [(True, 2), (False, 2), (True, 4)]:
        if rewrite_input:
            topics.attach_topic_labels(spark, small_dir, store.root)
        engagement.engagement_model_comparison(spark, small_dir, store.root)
        assert len(train_calls) == expected_call_count
