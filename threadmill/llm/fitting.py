"""Shared training utilities for the small classifiers: bounded sampling and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLE_BUCKETS = 1 << 40


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample about ``limit`` rows by hash, never more. Return all rows if ``df`` is within the limit."""
    bucket = F.pmod(F.xxhash64(*df.columns), _SAMPLE_BUCKETS)
    count, min_bucket = df.agg(F.count("*"), F.min(bucket)).first()
    return (
        df.filter(
            bucket <= max(limit / max(count, 1) * _SAMPLE_BUCKETS, min_bucket or 0)
        )
        .orderBy(bucket)
        .limit(limit)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise an objective with Adam (Kingma and Ba 2015), decaying the learning rate linearly to zero."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.001 * (grad * grad - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights
