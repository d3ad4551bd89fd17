"""Column expressions for embeddings, and executor-side conversions between Arrow batches and NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.literals import evaluate_once
from threadmill.functions.numbers import ratio_or_zero

DIMENSIONS_CONFIG_KEY = "spark.threadmill.embeddingDimensions"
DEFAULT_DIMENSIONS = 32
# Scores within this tolerance are ties: they differ only by floating-point summation order.
TIE_TOLERANCE = 1e-13
# Number of scores a task holds in memory at a time.
TILE_SIZE = 2_000_000
# Number of columns per group when searching a wide score matrix.
COLUMN_GROUP_SIZE = 16
# Unrolling a dot product over more dimensions would make the expression too large.
MAX_UNROLLED_DIMENSIONS = 32


def get_embedding_dimensions(spark: SparkSession) -> int:
    """Read the number of embedding dimensions from the session config."""
    return int(spark.conf.get(DIMENSIONS_CONFIG_KEY, str(DEFAULT_DIMENSIONS)))


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check whether a vector has exactly ``dimensions`` finite, non-null elements that are not all zero."""
    # array_contains returns true for a NaN and null for a null element, so false rules out both.
    has_no_nan_or_null = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (
        (F.array_size(vector) == dimensions)
        & has_no_nan_or_null
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return F.coalesce(is_valid, F.lit(False))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def fixed_dot(left: str, right: str, dimensions: int) -> Column:
    """Compute the dot product of two vector columns with exactly ``dimensions`` elements.

    Short sums are unrolled, in the same order as ``dot``, because Spark generates code for
    plain arithmetic but interprets lambdas.
    """
    if dimensions > MAX_UNROLLED_DIMENSIONS:
        return dot(F.col(left), F.col(right))
    products = [
        f"double(get({left}, {index})) * double(get({right}, {index}))"
        for index in range(dimensions)
    ]
    return F.expr(" + ".join(["0D", *products]))


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length in double precision. A zero vector stays zero."""
    return evaluate_once(
        norm(vector),
        lambda l2_norm: F.transform(vector, lambda x: ratio_or_zero(x, l2_norm)),
    )


def vector_sum(element_sql: str, dimensions: int) -> Column:
    """Build an element-wise sum aggregate of ``element_sql``, where ``{i}`` is a placeholder for the index."""
    return F.expr(
        f"array({', '.join(f'sum({element_sql.format(i=index)})' for index in range(dimensions))})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. A zero row stays zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def split_into_tiles(points: np.ndarray, scores_per_point: int) -> list[np.ndarray]:
    """Split the points into tiles that each produce roughly ``TILE_SIZE`` scores or fewer."""
    return np.array_split(
        points, max(math.ceil(len(points) * scores_per_point / TILE_SIZE), 1)
    )


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre by Euclidean distance, breaking ties by lowest index."""
    half_squared_norms = 0.5 * (centres * centres).sum(axis=1)
    labels = []
    for tile in split_into_tiles(points, len(centres)):
        scores = tile @ centres.T - half_squared_norms
        labels.append(
            (scores >= scores.max(axis=1, keepdims=True) - TIE_TOLERANCE).argmax(axis=1)
        )
    return np.concatenate(labels)


def bottom_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the ``count`` lowest scores in each row, unsorted.

    These must be in the ``count`` column groups with the lowest minima or in the ungrouped
    trailing columns, so only those candidates are ranked for wide rows.
    """
    num_rows, num_columns = scores.shape
    num_groups = num_columns // COLUMN_GROUP_SIZE
    if num_groups < 4 * count:
        return np.argpartition(scores, count - 1, axis=1)[:, :count].copy()
    group_minima = (
        scores[:, : num_groups * COLUMN_GROUP_SIZE]
        .reshape(num_rows, COLUMN_GROUP_SIZE, num_groups)
        .min(axis=1)
    )
    group_columns = (
        bottom_k_indices(group_minima, count)[:, :, None]
        + num_groups * np.arange(COLUMN_GROUP_SIZE)
    ).reshape(num_rows, count * COLUMN_GROUP_SIZE)
    candidate_columns = np.hstack(
        [
            group_columns,
            np.tile(
                np.arange(num_groups * COLUMN_GROUP_SIZE, num_columns), (num_rows, 1)
            ),
        ]
    )
    candidate_scores = scores.take(
        candidate_columns + num_columns * np.arange(num_rows)[:, None]
    )
    return np.take_along_axis(
        candidate_columns, bottom_k_indices(candidate_scores, count), axis=1
    )


def top_k_similar(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of the top ``count`` candidates per unit-length query, unsorted."""
    count = min(count, len(candidates))
    # Centre on the candidate mean so that even near-duplicates differ by more than float32 rounding error.
    origin = candidates.mean(axis=0)
    columns = np.ascontiguousarray((origin - candidates).T, dtype=np.float32)
    half_squared_norms = 0.5 * (columns * columns).sum(axis=0)
    top_indices, cosines = [], []
    for tile in split_into_tiles(
        queries, len(candidates) + count * candidates.shape[1]
    ):
        distances = (tile - origin).astype(np.float32) @ columns
        distances += half_squared_norms
        top_indices.append(bottom_k_indices(distances, count))
        cosines.append(np.einsum("nd,nkd->nk", tile, candidates[top_indices[-1]]))
    return np.concatenate(top_indices), np.concatenate(cosines)
