"""Exact, linearly interpolated quantiles for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.ranking import with_running_sums
from threadmill.sources.scratch import materialize, materialize_with_size

# Spark's percentile holds a group's distinct values in one task's memory, so it is only used up to this limit.
MAX_DISTINCT_IN_MEMORY = 200_000

_WEIGHT_COLUMN = "_occurrences"


def build_frequency_table(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count rows per distinct combination of ``columns``. Summaries and quantiles use the counts as weights."""
    return rows.groupBy(*dict.fromkeys(columns)).agg(F.count("*").alias(_WEIGHT_COLUMN))


def row_weight(rows: DataFrame) -> Column:
    """Return each row's weight: its count if it comes from ``build_frequency_table``, otherwise 1."""
    return F.col(_WEIGHT_COLUMN) if _WEIGHT_COLUMN in rows.columns else F.lit(1)


def exact_quantile(rows: DataFrame, value: str, fraction: float) -> float | None:
    """Return the quantile of all non-null values, or None if there are none."""
    counts = _value_counts(rows, [], value)
    distinct_count, quantile = (
        counts.limit(MAX_DISTINCT_IN_MEMORY + 1)
        .agg(F.count("*"), F.percentile(value, fraction, F.col("n")))
        .first()
    )
    if distinct_count <= MAX_DISTINCT_IN_MEMORY:
        return quantile
    return _quantile_from_counts(
        materialize(counts, "value-counts"), [], value, fraction, "quantile"
    ).first()[0]


def group_quantiles(
    rows: DataFrame, group: Sequence[str], value: str, fraction: float, output_col: str
) -> DataFrame:
    """Return one row per group with non-null values, holding the group keys and the quantile in ``output_col``."""
    counts, size_bytes = materialize_with_size(
        _value_counts(rows, group, value), "value-counts"
    )
    # Each row stores an 8-byte count, so the size bounds the row count and small tables can skip count().
    if (
        size_bytes // 8 <= MAX_DISTINCT_IN_MEMORY
        or counts.count() <= MAX_DISTINCT_IN_MEMORY
    ):
        return counts.groupBy(*group).agg(
            F.percentile(value, fraction, F.col("n")).alias(output_col)
        )
    return _quantile_from_counts(counts, group, value, fraction, output_col)


def with_median_score(
    summary: DataFrame, rows: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Left-join the per-group ``median_score`` of ``rows`` to ``summary``. The ``group`` keys must be non-null."""
    return summary.join(
        group_quantiles(rows, group, "score", 0.5, "median_score"), list(group), "left"
    )


def _value_counts(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    return (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.sum(row_weight(rows)).alias("n"))
    )


def _quantile_from_counts(
    counts: DataFrame,
    group: Sequence[str],
    value: str,
    fraction: float,
    output_col: str,
) -> DataFrame:
    """Interpolate between the values around the target rank, located with distributed cumulative counts."""
    ranked = with_running_sums(counts, group, [value], ["n"])
    rank = (F.col("n_total") - 1) * fraction
    neighbours = ranked.filter(
        (F.col("n_running") > F.floor(rank))
        & (F.col("n_running") - F.col("n") <= F.ceil(rank))
    )
    lower = F.min(value)
    upper = F.max(value)
    weight = F.max(rank - F.floor(rank))
    quantile = F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )
    return neighbours.groupBy(*group).agg(quantile.alias(output_col))
