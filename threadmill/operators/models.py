"""Training, scoring, persistence and interpretation of the engagement classifiers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.numbers import as_flag
from threadmill.operators.features import TARGET, FeatureSet, FeaturePreprocessor
from threadmill.operators.forest import Forest
from threadmill.operators.sampling import SEED, repartition_deterministically
from threadmill.sources.store import TableStore

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
MODEL_CLASSES = {
    LOGISTIC: LogisticRegressionModel,
    FOREST: RandomForestClassificationModel,
}

# Model hyperparameters. cacheNodeIds does not affect results; it avoids re-traversing every tree at each level.
LOGISTIC_PARAMS = {"maxIter": 1000, "standardization": False}
FOREST_SETTINGS = {
    "numTrees": 300,
    "maxDepth": 12,
    "minInstancesPerNode": 10,
    "seed": SEED,
    "cacheNodeIds": True,
}
PARTITION_ROWS = 100_000
# Spark ML stores several values per row and tree. Above this row count, use ``Forest`` with the same hyperparameters.
MAX_SPARK_ML_FOREST_ROWS = 100_000


@dataclass(frozen=True)
class EngagementModel:
    """A fitted classifier and its feature preprocessor."""

    learner: str
    preparation: FeaturePreprocessor
    classifier: LogisticRegressionModel | RandomForestClassificationModel | Forest

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the predicted class and probability, and rename the target to ``actual_high_engagement``."""
        features_df = self.preparation.transform(rows)
        if isinstance(self.classifier, Forest):
            arrays_df = features_df.withColumn(
                "_values", vector_to_array(F.col("features"))
            )
            scored_df = self.classifier.with_probability(
                arrays_df, "_values", "predicted_probability"
            )
        else:
            probability = vector_to_array(F.col("probability"))[1]
            scored_df = self.classifier.transform(features_df).withColumn(
                "predicted_probability", probability
            )
        return (
            scored_df.withColumn(
                "predicted_high_engagement",
                as_flag(F.col("predicted_probability") > 0.5),
            )
            .selectExpr(
                *rows.columns, "predicted_high_engagement", "predicted_probability"
            )
            .withColumnRenamed(TARGET, "actual_high_engagement")
        )

    def coefficients(self) -> list[tuple[str, float]]:
        """Return the logistic regression coefficient for each feature, followed by the intercept."""
        weights = zip(
            self.preparation.input_names,
            self.classifier.coefficients.toArray().tolist(),
            strict=True,
        )
        return [*weights, ("intercept", self.classifier.intercept)]

    def importances(self) -> list[tuple[str, float]]:
        """Return the forest's feature importances (mean decrease in impurity) in descending order."""
        forest = self.classifier
        values = (
            forest.importances()
            if isinstance(forest, Forest)
            else forest.featureImportances.toArray()
        )
        feature_importances = zip(
            self.preparation.input_names, values.tolist(), strict=True
        )
        return sorted(feature_importances, key=lambda pair: (-pair[1], pair[0]))

    def save(self, store: TableStore, config: Mapping[str, object]) -> None:
        """Save under ``<learner>/``, writing ``version`` (with ``config``) last to mark the model as current."""
        model_store = store.folder(self.learner)
        self.retire(store, self.learner)
        self.preparation.save(model_store)
        if save_as_table := isinstance(self.classifier, Forest):
            self.classifier.save(model_store, "trees")
        else:
            self.classifier.write().overwrite().save(model_store.path("classifier"))
        model_store.write_json(
            "version",
            {
                "trained": True,
                **config,
                **({"table": "trees"} if save_as_table else {}),
            },
        )

    @staticmethod
    def retire(store: TableStore, learner: str) -> None:
        """Mark ``learner`` as having no current model, even if artifacts from an earlier one remain."""
        store.folder(learner).write_json("version", {"trained": False})

    @classmethod
    def load(cls, store: TableStore, learner: str) -> EngagementModel | None:
        """Load the current model for ``learner``, or return None if there is none."""
        model_store = store.folder(learner)
        if not (
            model_store.has_json("version")
            and (version := model_store.read_json("version"))["trained"]
        ):
            return None
        if "table" in version:
            return cls(
                learner,
                FeaturePreprocessor.load(model_store),
                Forest.load(model_store, version["table"]),
            )
        return cls(
            learner,
            FeaturePreprocessor.load(model_store),
            MODEL_CLASSES[learner].load(model_store.path("classifier")),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors with balanced class weights, in a layout shared by all learners."""

    preparation: FeaturePreprocessor
    vectors: DataFrame
    size: int
    positives: int

    @classmethod
    def prepare(cls, rows: DataFrame, features: FeatureSet) -> TrainingSet | None:
        """Fit and apply the preprocessor on a materialized training table. Return None if either class is missing."""
        class_counts = dict(rows.groupBy(TARGET).count().collect())
        if len(class_counts) < 2:
            return None
        num_rows = sum(class_counts.values())
        weight = (
            num_rows
            / 2
            / F.when(F.col(TARGET) == 1, class_counts[1]).otherwise(class_counts[0])
        )
        preprocessor = FeaturePreprocessor.fit(rows, features)
        vectors_df = preprocessor.transform(rows).select(
            "comment_id", "features", TARGET, weight.alias("weight")
        )
        # Forest training is expensive per row, so even a small table benefits from many partitions. However,
        # each task sends statistics for every node, so the partition count must grow slowly.
        num_partitions = max(num_rows / PARTITION_ROWS, math.sqrt(num_rows) / 25)
        return cls(
            preprocessor,
            repartition_deterministically(vectors_df, num_partitions),
            num_rows,
            class_counts[1],
        )

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the vectors so that preprocessing, shuffling and sorting run once for all fits in the block."""
        try:
            self.vectors.persist().write.format("noop").mode("overwrite").save()
            yield
        finally:
            self.vectors.unpersist()

    def fit(self, learner: str) -> EngagementModel:
        """Fit a model for ``learner``, which must be a key of ``MODEL_CLASSES``."""
        if learner == FOREST and self.size > MAX_SPARK_ML_FOREST_ROWS:
            return EngagementModel(learner, self.preparation, self._large_forest())
        if learner == LOGISTIC:
            # Spark averages the loss, so regParam = 1/n equals an L2 penalty of 0.5 * ||w||^2 on the summed loss.
            estimator = LogisticRegression(**LOGISTIC_PARAMS, regParam=1 / self.size)
            # Each of the many iterations is a cheap Spark job, so coalesce to avoid the overhead of small tasks.
            vectors_df = self.vectors.coalesce(math.ceil(self.size / PARTITION_ROWS))
        else:
            estimator = RandomForestClassifier(**FOREST_SETTINGS)
            vectors_df = self.vectors
        classifier = (
            estimator.setLabelCol(TARGET).setWeightCol("weight").fit(vectors_df)
        )
        return EngagementModel(learner, self.preparation, classifier)

    def _large_forest(self) -> Forest:
        train_df = self.vectors.select(
            "comment_id", vector_to_array(F.col("features")), TARGET
        )
        class_weights = [
            self.size / 2 / count
            for count in (self.size - self.positives, self.positives)
        ]
        hyperparams = [
            FOREST_SETTINGS[name]
            for name in ("numTrees", "maxDepth", "minInstancesPerNode", "seed")
        ]
        return Forest.fit(
            train_df.toDF("comment_id", "values", "label"), class_weights, *hyperparams
        )
