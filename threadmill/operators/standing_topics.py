"""Assign comments to the curated standing topics and refit the topic centroids."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.vectors import (
    get_embedding_dimensions,
    is_valid_vector,
    find_nearest_centres,
    l2_normalize_rows,
)
from threadmill.operators.embeddings import map_unit_vectors, sum_embedding_batches
from threadmill.operators.joins import join_group_values
from threadmill.sources.inputs import create_local_dataframe

MAX_ITERATIONS = 20
TOPIC_LABEL_COLUMNS = ("topic_label", "topic_group", "use_in_dashboard")


class Centroids(NamedTuple):
    """Topic ids in ascending order, with one row of ``vectors`` per topic."""

    topic_ids: np.ndarray
    vectors: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as a DataFrame with the anchor table's schema."""
        rows = zip(self.topic_ids.tolist(), self.vectors.tolist())
        return create_local_dataframe(
            spark, rows, "topic_id bigint, anchor array<double>"
        )


def load_anchors(anchor_table: DataFrame) -> Centroids:
    """Load the valid anchor vectors, scaled to unit length."""
    dimensions = get_embedding_dimensions(anchor_table.sparkSession)
    valid_anchors = anchor_table.filter(
        is_valid_vector(F.col("anchor"), dimensions)
    ).select("topic_id", "anchor")
    anchors = sorted(valid_anchors.collect())
    vectors = np.array([row.anchor for row in anchors], dtype=np.float64).reshape(
        -1, dimensions
    )
    return Centroids(
        np.array([row.topic_id for row in anchors], dtype=np.int64),
        l2_normalize_rows(vectors),
    )


def assign_topics(
    embeddings: DataFrame,
    anchors: Centroids,
    keep_cols: Sequence[str] = ("comment_id",),
) -> DataFrame:
    """Return ``keep_cols`` with the ``topic_id`` and cosine ``similarity`` of each row's nearest anchor.

    Ties are broken by lowest topic id. The result is empty if there are no anchors.
    """

    def assign_batch(points: np.ndarray) -> list[np.ndarray]:
        nearest_idx = find_nearest_centres(points, anchors.vectors)
        return [
            anchors.topic_ids[nearest_idx],
            np.einsum("nd,nd->n", points, anchors.vectors[nearest_idx]),
        ]

    assignable = embeddings.filter(F.lit(len(anchors.topic_ids) > 0))
    return map_unit_vectors(
        assignable, assign_batch, "topic_id bigint, similarity double", keep_cols
    )


def update_centroids(
    embeddings: DataFrame, centroids: np.ndarray, max_iter: int
) -> np.ndarray:
    """Return the centroids after at most ``max_iter`` k-means iterations. Empty clusters keep their centroid.

    Each iteration scans ``embeddings`` once and returns only a sum and a count per centroid to the driver.
    """
    for _ in range(max_iter if len(centroids) else 0):

        def compute_cluster_totals(
            points: np.ndarray, centroids: np.ndarray = centroids
        ) -> np.ndarray:
            nearest_idx = find_nearest_centres(points, centroids)
            weights = [*points.T, np.ones(len(points))]
            return np.column_stack(
                [np.bincount(nearest_idx, weight, len(centroids)) for weight in weights]
            )

        totals = sum_embedding_batches(embeddings, compute_cluster_totals)
        if totals is None:
            break
        sums, counts = np.split(totals.reshape(len(centroids), -1), [-1], axis=1)
        previous, centroids = centroids, np.where(
            counts > 0, sums / np.maximum(counts, 1), centroids
        )
        if np.allclose(centroids, previous, rtol=0, atol=1e-14):
            break
    return centroids


def refine_topics(
    embeddings: DataFrame, anchors: Centroids, max_iter: int = MAX_ITERATIONS
) -> tuple[DataFrame, Centroids]:
    """Run k-means initialised from the anchors, so that topics adapt to the comments but keep their ids.

    Returns each comment's ``start_topic_id`` and final ``topic_id``, and the centroids of the final topics.
    """
    centroids = update_centroids(embeddings, anchors.vectors, max_iter - 1)
    assignments = map_unit_vectors(
        embeddings.filter(F.lit(len(centroids) > 0)),
        lambda points: [
            anchors.topic_ids[find_nearest_centres(points, vectors)]
            for vectors in (anchors.vectors, centroids)
        ],
        "start_topic_id bigint, topic_id bigint",
    )
    return assignments, Centroids(
        anchors.topic_ids, update_centroids(embeddings, centroids, 1)
    )


def with_topic_labels(comments: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Left-join the curated label, group and dashboard flag, which are null for unlabelled topics."""
    return join_group_values(
        comments,
        topic_labels.select("topic_id", *TOPIC_LABEL_COLUMNS),
        ["topic_id"],
        "left",
    )
