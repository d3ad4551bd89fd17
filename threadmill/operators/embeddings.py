"""Cache validation, batch aggregation and PCA for comment embeddings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.functions.vectors import (
    get_embedding_dimensions,
    is_valid_vector,
    to_matrix,
    to_vectors,
    l2_normalize_rows,
)

# Shorter comments have too little content to be assigned a topic.
MIN_TOPIC_WORDS = 8
COMPONENTS = 5


def is_topic_candidate() -> Column:
    """Check that a cleaned comment is long enough for topic modelling."""
    return F.col("comment_length_words") >= MIN_TOPIC_WORDS


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return the embedding cache entries that have a valid vector."""
    is_valid = is_valid_vector(
        F.col("embedding"), get_embedding_dimensions(embeddings.sparkSession)
    )
    return embeddings.filter(is_valid).select("comment_id", "embedding")


def cache_gaps(candidates: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return the ids whose embedding is ``missing``, ``unusable`` or ``unneeded``, with the text to encode, if any."""
    is_valid = is_valid_vector(
        F.col("embedding"), get_embedding_dimensions(embeddings.sparkSession)
    )
    status = """CASE WHEN comment_body IS NULL THEN 'unneeded'
                     WHEN usable IS NULL THEN 'missing'
                     WHEN NOT usable THEN 'unusable' END AS status"""
    return (
        candidates.select("comment_id", "comment_body")
        .join(
            embeddings.select("comment_id", is_valid.alias("usable")),
            "comment_id",
            "full",
        )
        .selectExpr("comment_id", status, "comment_body")
        .dropna(subset="status")
    )


def map_unit_vectors(
    df: DataFrame,
    batch_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    result_schema: str,
    keep: Sequence[str] = ("comment_id",),
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of L2-normalized embeddings and return the ``keep`` columns plus its results.

    ``result_schema`` is the DDL schema of the new columns; a two-dimensional result becomes an array column.
    """
    schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(result_schema)]
    )
    names = schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = batch_fn(l2_normalize_rows(to_matrix(batch["embedding"])))
            columns = [
                to_vectors(result) if result.ndim == 2 else pa.array(result)
                for result in results
            ]
            yield pa.record_batch(
                [*(batch[name] for name in keep), *columns], names=names
            )

    return df.select(*dict.fromkeys([*keep, "embedding"])).mapInArrow(
        map_partition, schema
    )


def sum_embedding_batches(
    df: DataFrame, agg_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Apply ``agg_fn`` to each batch of L2-normalized embeddings and sum the fixed-size results.

    Returns a flattened array, or None if ``df`` is empty.
    """
    return sum_batches(
        df.select("embedding"),
        lambda batch: agg_fn(l2_normalize_rows(to_matrix(batch["embedding"]))),
    )


def sum_batches(
    df: DataFrame, agg_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Apply ``agg_fn`` to each Arrow batch and sum the fixed-size results.

    Returns a flattened array, or None if ``df`` is empty.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(agg_fn, filter(len, batches)))
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"index": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums = df.mapInArrow(sum_partition, "index long, value double")
    totals = partial_sums.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("index")["value"].to_numpy() if totals.num_rows else None


@dataclass(frozen=True)
class PcaProjection:
    """The mean and leading principal components of L2-normalized embeddings."""

    mean: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, embeddings: DataFrame, n_components: int = COMPONENTS
    ) -> PcaProjection:
        """Fit PCA in a single pass, collecting only the second-moment matrix to the driver."""

        def compute_moments(vectors: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([vectors, np.ones(len(vectors))])
            return augmented.T @ augmented

        sums = sum_embedding_batches(embeddings, compute_moments)
        dimensions = get_embedding_dimensions(embeddings.sparkSession)
        if sums is None:
            return cls(np.zeros(dimensions), np.eye(n_components, dimensions))
        moments = sums.reshape(dimensions + 1, -1) / sums[-1]
        mean = moments[-1, :-1]
        components = np.linalg.eigh(
            moments[:-1, :-1] - np.outer(mean, mean)
        ).eigenvectors.T[::-1][:n_components]
        largest_loadings = components[
            np.arange(len(components)), np.abs(components).round(12).argmax(axis=1)
        ]
        return cls(mean, components * np.sign(largest_loadings)[:, None])

    def projector(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a closure that projects L2-normalized vectors, capturing only the arrays a task needs."""
        mean, components = self.mean, self.components
        # Unlike matmul, einsum gives identical results for equal vectors regardless of their position in a batch.
        return lambda vectors: np.einsum("nd,cd->nc", vectors - mean, components)

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Project the embeddings and return ``comment_id`` and the ``coordinates`` array."""
        project = self.projector()
        return map_unit_vectors(
            embeddings, lambda vectors: [project(vectors)], "coordinates array<double>"
        )
