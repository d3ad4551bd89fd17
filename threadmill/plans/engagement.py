"""Engagement: features, the classifiers that predict top-decile scores, and their evaluation.

Models, predictions, metrics and feature importances are stored under ``engagement/<feature set>/``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.numbers import as_flag
from threadmill.operators import cleaning, metrics
from threadmill.operators.features import (
    ALL_FEATURES,
    FEATURE_SETS,
    TARGET,
    NumericScaler,
    CategoricalEncoder,
    select_features,
)
from threadmill.operators.models import (
    FOREST,
    MODEL_CLASSES,
    LOGISTIC,
    EngagementModel,
    TrainingSet,
)
from threadmill.operators.sampling import with_stratified_split
from threadmill.plans.workspace import FEATURES, TOPICS, Workspace
from threadmill.session import run_concurrently
from threadmill.sources.inputs import create_local_dataframe
from threadmill.sources.scratch import materialize, scratch_cleanup
from threadmill.sources.store import TableStore

PREDICTION_COLUMNS = {
    "comment_id": "string",
    "actual_high_engagement": "int",
    "predicted_high_engagement": "int",
    "predicted_probability": "double",
}
PREDICTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in PREDICTION_COLUMNS.items()
)
IMPORTANCE_SCHEMA = "feature string, importance double, importance_rank int"
REPORT_IMPORTANCE_LIMIT = 30
DASHBOARD_IMPORTANCE_LIMIT = 25

# Single-feature ranking baselines: 1 if higher values rank first, -1 if lower values do.
BASELINE_RANKINGS = {
    "comment_length_words": 1,
    "comment_length_chars": 1,
    "comment_hours_after_post": -1,
    "comment_order_within_post": -1,
    "depth": -1,
}
# The early-comment baseline predicts high engagement for the first N comments in a thread.
EARLY_CUTOFF = 10
EARLY_CUTOFFS = (1, 5, 10, 25, 100)


class FeatureTable(NamedTuple):
    """Feature rows and the score threshold at or above which the target is 1."""

    rows: DataFrame
    threshold: float | None

    @classmethod
    def of(cls, topic_labelled_df: DataFrame) -> FeatureTable:
        """Select the available features from ``topic_labelled_df`` and compute the target over its rows."""
        threshold = cleaning.compute_engagement_cutoff(topic_labelled_df)
        return cls(
            select_features(
                cleaning.with_engagement_target(topic_labelled_df, threshold)
            ),
            threshold,
        )

    def save(self, store: TableStore) -> None:
        """Write the feature table, which training jobs read when ``store`` is their output directory."""
        store.report(FEATURES, threshold=self.threshold)
        store.write(FEATURES, self.rows)

    def split(self) -> FeatureTable:
        """Materialize the table and add a stratified train/test ``split`` column."""
        return FeatureTable(
            with_stratified_split(materialize(self.rows, "features"), TARGET),
            self.threshold,
        )


def train_models(
    table: FeatureTable,
    feature_set: str,
    store: TableStore,
    learners: Sequence[str] = tuple(MODEL_CLASSES),
) -> list[EngagementModel]:
    """Fit each learner on the training split and save it. Return an empty list if a class is missing.

    The features, target and threshold are recorded in ``feature_config.json``. Existing models are
    invalidated first, so a stale model is never paired with the new configuration.
    """
    features = FEATURE_SETS[feature_set].present_in(table.rows)
    feature_lists = {
        f"{feature_type}_features": names
        for feature_type, names in asdict(features).items()
    }
    config = {
        **feature_lists,
        "target": TARGET,
        "high_engagement_threshold": table.threshold,
    }
    for learner in MODEL_CLASSES:
        EngagementModel.retire(store, learner)
    store.write_json("feature_config", config)
    training_set = TrainingSet.prepare(table.rows.filter("split = 'train'"), features)
    if not training_set:
        return []
    store.report(
        "training",
        rows=training_set.size,
        high_engagement_share=training_set.positives / training_set.size,
    )

    def fit_and_save(learner: str) -> EngagementModel:
        model = training_set.fit(learner)
        model.save(store, config)
        return model

    with training_set.cached():
        return run_concurrently(
            store.spark, [partial(fit_and_save, learner) for learner in learners]
        )


def write_predictions(
    models: Sequence[EngagementModel], table: FeatureTable, store: TableStore
) -> DataFrame:
    """Write each model's ``test_predictions`` with the features, and return their union with a ``model`` column."""
    test_df = table.rows.filter("split = 'test'").drop("split")

    def predict_and_write(model: EngagementModel) -> DataFrame:
        scored_df = store.write(
            f"{model.learner}/test_predictions", model.score(test_df)
        )
        return scored_df.select(
            F.lit(model.learner).alias("model"), *PREDICTION_COLUMNS
        )

    prediction_dfs = run_concurrently(
        store.spark, [partial(predict_and_write, model) for model in models]
    )
    empty_df = create_local_dataframe(
        store.spark, [], f"model string, {PREDICTION_SCHEMA}"
    )
    return reduce(DataFrame.unionByName, prediction_dfs, empty_df)


def write_metrics(predictions_df: DataFrame, store: TableStore) -> DataFrame:
    """Write ``metrics``, one row per model, and ``metrics.json``, which adds the classification reports."""
    actual = F.col("actual_high_engagement")
    predicted = F.col("predicted_high_engagement")
    confusion_df = predictions_df.groupBy("model").agg(
        *metrics.confusion_cells(actual, predicted)
    )
    ranking_df = metrics.compute_ranking_metrics(
        predictions_df, ["model"], "predicted_probability", "actual_high_engagement"
    )
    metrics_df = ranking_df.join(confusion_df, "model").selectExpr(
        "model",
        "comments AS test_rows",
        "roc_auc",
        "average_precision AS pr_auc",
        "(true_negatives + true_positives) / comments AS accuracy",
        *metrics.CONFUSION_CELLS,
    )
    metrics_df = store.write("metrics", metrics_df)
    metrics_by_model: dict[str, dict] = {}
    for row in metrics.classification_report(metrics_df).collect():
        matrix = [
            [row.true_negatives, row.false_positives],
            [row.false_negatives, row.true_positives],
        ]
        model_metrics = {
            "roc_auc": row.roc_auc,
            "pr_auc": row.pr_auc,
            "confusion_matrix": matrix,
        }
        report = metrics_by_model.setdefault(row.model, model_metrics).setdefault(
            "classification_report", {}
        )
        report[row.report_row] = {
            metric: row[metric] for metric in metrics.REPORT_METRICS
        }
    store.write_json("metrics", metrics_by_model)
    return metrics_df


def write_importances(store: TableStore) -> DataFrame:
    """Write ``feature_importance`` from the random forest saved in ``store``, or an empty table if there is none."""
    forest = EngagementModel.load(store, FOREST)
    importances = forest.importances() if forest else []
    store.report("feature_importance", top=dict(importances[:REPORT_IMPORTANCE_LIMIT]))
    ranked = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(importances, 1)
    ]
    return store.write(
        "feature_importance",
        create_local_dataframe(store.spark, ranked, IMPORTANCE_SCHEMA).coalesce(1),
    )


def load_top_importances(
    store: TableStore, count: int = DASHBOARD_IMPORTANCE_LIMIT
) -> DataFrame:
    """Return the top ``count`` rows of ``feature_importance``, or an empty DataFrame if the table is missing."""
    if not store.has("feature_importance"):
        return create_local_dataframe(store.spark, [], IMPORTANCE_SCHEMA)
    return store.read("feature_importance").filter(F.col("importance_rank") <= count)


def write_scores(
    rows: DataFrame, store: TableStore, learner: str = LOGISTIC
) -> DataFrame:
    """Score feature rows with the saved model and write ``scored_comments``, which is empty if no model exists."""
    model = EngagementModel.load(store, learner)
    scored_df = (
        model.score(rows)
        if model
        else create_local_dataframe(store.spark, [], PREDICTION_SCHEMA)
    )
    return store.write("scored_comments", scored_df)


def engagement_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble the 35 features and the target used to train the engagement models."""
    return _features(Workspace(spark, data_dir, output_dir), ALL_FEATURES.columns).rows


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign the modelling rows to a random 80/20 train/test split, stratified by the target."""
    features_df = _features(Workspace(spark, data_dir, output_dir), []).rows
    return with_stratified_split(features_df.select("comment_id", TARGET), TARGET)


def scale_numeric_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and standardise the numeric features, saving the fitted statistics to ``preparation/``."""
    work = Workspace(spark, data_dir, output_dir)
    topic_labelled_df = work.topic_members(["comment_id", *ALL_FEATURES.numeric])
    numeric_columns = ALL_FEATURES.present_in(topic_labelled_df).numeric
    features_df = materialize(
        topic_labelled_df.select("comment_id", *numeric_columns), "numeric-features"
    )
    scaler = NumericScaler.fit(features_df, numeric_columns)
    scaler.save(work.store.folder("preparation"))
    return features_df.withColumns(scaler.columns())


def encode_categorical_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical features, saving the imputation values and slots to ``preparation/``."""
    work = Workspace(spark, data_dir, output_dir)
    features_df = work.topic_members(["comment_id", *ALL_FEATURES.categorical])
    encoder = CategoricalEncoder.fit(
        features_df, ALL_FEATURES.present_in(features_df).categorical
    )
    encoder.save(work.store.folder("preparation"))
    return encoder.transform(features_df).select("comment_id", "active_slots")


def train_engagement_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate logistic regression and random forest models on all features; return test predictions."""
    return _train_and_evaluate(Workspace(spark, data_dir, output_dir), "full")


def train_engagement_content_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate both models without timing and thread position, to isolate the effect of content."""
    return _train_and_evaluate(Workspace(spark, data_dir, output_dir), "content_only")


@scratch_cleanup()
def engagement_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate both learners on both feature sets, to measure how much timing contributes to engagement.

    Training is skipped for feature sets whose metrics are up to date with the stage tables in ``output_dir``.
    """
    work = Workspace(spark, data_dir, output_dir)
    if stale_sets := [
        name for name in FEATURE_SETS if not _has_current_metrics(work, name)
    ]:
        table = _features(work, ALL_FEATURES.columns).split()
        run_concurrently(
            spark,
            [
                partial(_evaluate, table, name, _get_model_store(work, name))
                for name in stale_sets
            ],
        )
    metrics_dfs = {
        name: _get_model_store(work, name).read("metrics") for name in FEATURE_SETS
    }
    return reduce(
        DataFrame.union,
        [
            metrics_dfs[name].select(F.lit(name).alias("feature_set"), "*")
            for name in metrics_dfs
        ],
    )


def feature_importance_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank features by importance for the full-feature random forest saved in ``output_dir``.

    Without ``output_dir``, a random forest is trained first.
    """
    return write_importances(_prepare_forest_store(spark, data_dir, output_dir, "full"))


def feature_importance_content_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 25 most important features of the content-only random forest saved in ``output_dir``.

    Without ``output_dir``, a random forest is trained first.
    """
    store = _prepare_forest_store(spark, data_dir, output_dir, "content_only")
    write_importances(store)
    return load_top_importances(store)


@scratch_cleanup()
def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every topic-labelled comment with the logistic regression model saved in ``output_dir``.

    Without ``output_dir``, a model is trained first.
    """
    work = Workspace(spark, data_dir, output_dir)
    store = _get_model_store(work, "full")
    table = _features(work, ALL_FEATURES.columns)
    if not output_dir:
        table = table.split()
        train_models(table, "full", store, [LOGISTIC])
    return write_scores(table.rows.drop("split"), store).select(*PREDICTION_COLUMNS)


@scratch_cleanup()
def engagement_logistic_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit logistic regression on all rows and return each feature's coefficient and odds ratio."""
    features_df = materialize(
        engagement_feature_table(spark, data_dir, output_dir), "features"
    )
    training_set = TrainingSet.prepare(
        features_df, ALL_FEATURES.present_in(features_df)
    )
    coefficients = []
    if training_set:
        with training_set.cached():
            coefficients = training_set.fit(LOGISTIC).coefficients()
    coefficient_rows = [
        (feature, coefficient, math.exp(coefficient))
        for feature, coefficient in coefficients
    ]
    return create_local_dataframe(
        spark, coefficient_rows, "feature string, coefficient double, odds_ratio double"
    )


def engagement_ranking_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ranking metrics for five individual features, as a baseline for the engagement models."""
    comments_df = Workspace(spark, data_dir, output_dir).comments(
        [*BASELINE_RANKINGS, TARGET]
    )
    scores_df = comments_df.selectExpr(
        TARGET,
        *[f"{sign}D * {name} AS {name}" for name, sign in BASELINE_RANKINGS.items()],
    )
    unpivoted_df = scores_df.unpivot(
        TARGET, list(BASELINE_RANKINGS), "feature", "value"
    )
    feature_names_df = create_local_dataframe(
        spark, zip(BASELINE_RANKINGS), "feature string"
    )
    metrics_df = metrics.compute_ranking_metrics(
        unpivoted_df, ["feature"], "value", TARGET
    )
    return feature_names_df.join(metrics_df, "feature", "left").fillna(
        0, ["comments", "positives"]
    )


def engagement_classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report precision, recall and F1 for the baseline that classifies a thread's first ten comments as positive."""
    comments_df = Workspace(spark, data_dir, output_dir).comments(
        ["comment_order_within_post", TARGET]
    )
    confusion_df = comments_df.agg(*_early_baseline_confusion_cells(EARLY_CUTOFF))
    return metrics.classification_report(confusion_df).select(
        "report_row", *metrics.REPORT_METRICS
    )


def engagement_confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of the early-comment baseline at several cutoffs."""
    comments_df = Workspace(spark, data_dir, output_dir).comments(
        ["comment_order_within_post", TARGET]
    )
    matrices = F.array(
        *[
            F.struct(
                F.lit(cutoff).alias("cutoff"), *_early_baseline_confusion_cells(cutoff)
            )
            for cutoff in EARLY_CUTOFFS
        ]
    )
    confusion_df = comments_df.agg(matrices.alias("matrices")).select(
        F.inline_outer("matrices")
    )
    return confusion_df.selectExpr(
        "cutoff",
        """stack(2, 0, true_negatives, false_positives,
                    1, false_negatives, true_positives) AS (actual, predicted_0, predicted_1)""",
    )


def _features(work: Workspace, columns: Sequence[str]) -> FeatureTable:
    if stored_df := work.stored(FEATURES):
        return FeatureTable(
            stored_df, work.store.read_json(f"reports/{FEATURES}")["threshold"]
        )
    return FeatureTable.of(work.topic_members(["comment_id", "score", *columns]))


def _get_model_store(work: Workspace, feature_set: str) -> TableStore:
    return work.store.folder(f"engagement/{feature_set}")


@scratch_cleanup()
def _train_and_evaluate(work: Workspace, feature_set: str) -> DataFrame:
    table = _features(work, FEATURE_SETS[feature_set].columns).split()
    return _evaluate(table, feature_set, _get_model_store(work, feature_set))


def _has_current_metrics(work: Workspace, feature_set: str) -> bool:
    """Return whether the saved metrics are at least as recent as the stored upstream tables."""
    store = _get_model_store(work, feature_set)
    upstream_times = [
        work.store.finished_at(stage)
        for stage in (TOPICS, FEATURES)
        if work.stored(stage)
    ]
    return (
        bool(upstream_times)
        and store.has("metrics")
        and store.finished_at("metrics") >= max(upstream_times)
    )


def _evaluate(table: FeatureTable, feature_set: str, store: TableStore) -> DataFrame:
    predictions_df = write_predictions(
        train_models(table, feature_set, store), table, store
    )
    write_metrics(predictions_df, store)
    return predictions_df


@scratch_cleanup()
def _prepare_forest_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, feature_set: str
) -> TableStore:
    work = Workspace(spark, data_dir, output_dir)
    store = _get_model_store(work, feature_set)
    if not output_dir:
        train_models(
            _features(work, FEATURE_SETS[feature_set].columns).split(),
            feature_set,
            store,
            [FOREST],
        )
    return store


def _early_baseline_confusion_cells(cutoff: int) -> list[Column]:
    return metrics.confusion_cells(
        F.col(TARGET), as_flag(F.col("comment_order_within_post") <= cutoff)
    )
