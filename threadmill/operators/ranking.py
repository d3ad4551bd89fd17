"""Ranking and running sums that stay parallel on skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from threadmill.sources.scratch import materialize, materialize_with_size

# Target rows per window partition. Slices grow beyond this once their number reaches MAX_SLICES.
SLICE_ROWS = 10_000
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 10
# A summary up to this uncompressed size fits in one task regardless of skew.
SMALL_SUMMARY_BYTES = 1 << 20

Keys = Sequence[Column | str]


def asc_nulls_last_keys(column: Column) -> list[Column]:
    """Return sort keys for ``with_position`` that order ascending with nulls last."""
    return [column.isNull(), column]


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Keys, count: int, position: str
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in the ``position`` column.

    Spark applies a literal limit on ``row_number`` in every map task before the shuffle, so a hot
    key shuffles at most ``count`` rows per task.
    """
    ranked = rows.withColumn(
        position, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(F.col(position) <= count)


def first_row_per_group(
    rows: DataFrame, group: Sequence[str], order: Keys
) -> DataFrame:
    """Return the first row of each group. Null keys are treated as equal."""
    return top_n_per_group(rows, group, order, 1, "_copy").drop("_copy")


def with_position(
    rows: DataFrame,
    group: Sequence[str],
    order: Keys,
    position: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, optionally, the group's size.

    See ``with_running_sums`` for the requirements on ``rows`` and ``order``.
    """
    counted = with_running_sums(
        rows.withColumn("_rows", F.lit(1)), group, order, ["_rows"]
    )
    renamed = counted.withColumnsRenamed(
        {"_rows_running": position, **({"_rows_total": size} if size else {})}
    )
    return renamed.drop("_rows", "_rows_total")


def with_summary_rank(
    summary: DataFrame, group: Sequence[str], order: Keys, output_col: str
) -> DataFrame:
    """Add an int rank, like ``with_position``, to an aggregate that grows with the data, e.g. one per community."""
    counted = with_summary_running_sums(
        summary.withColumn("_rows", F.lit(1)), group, order, ["_rows"]
    )
    return counted.select(
        *summary.columns, F.col("_rows_running").cast("int").alias(output_col)
    )


def with_summary_running_sums(
    summary: DataFrame, group: Sequence[str], order: Keys, columns: Sequence[str]
) -> DataFrame:
    """Materialize an aggregate and add the ``with_running_sums`` columns, checking for skew only if it is large."""
    materialized, size = materialize_with_size(summary, "summary")
    add_sums = _with_window_sums if size <= SMALL_SUMMARY_BYTES else with_running_sums
    return add_sums(materialized, group, order, columns)


def with_running_sums(
    rows: DataFrame, group: Sequence[str], order: Keys, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_running``, the inclusive cumulative sum, and ``<column>_total`` per group.

    A plain window processes each group in one task, so it is used only if counts show that all groups
    are small. Otherwise large groups are range-partitioned into slices of roughly equal size, ignoring group
    boundaries. Sums are computed per slice, then offset by the sums of the group's other slices.

    ``order`` must hold ascending sort keys (see ``asc_nulls_last_keys``) that uniquely identify each row in
    a group. The key columns are scanned several times, so ``rows`` should come from a materialized table.
    """
    group_sizes = rows.groupBy(*group).count()
    count, max_group_size = group_sizes.agg(F.sum("count"), F.max("count")).first()
    if not count or max_group_size <= (
        skew_threshold := max(SLICE_ROWS, count / MAX_SLICES)
    ):
        return _with_window_sums(rows, group, order, columns)

    slices = min(math.ceil(count / SLICE_ROWS), MAX_SLICES)
    partition_keys = [*group, "_slice"]
    # Only large groups need splitting, and there are fewer than MAX_SLICES of them.
    group_hash = F.xxhash64(F.lit(0), *group)
    is_large = group_hash.isin(
        [
            row[0]
            for row in group_sizes.filter(F.col("count") > skew_threshold)
            .select(group_hash)
            .collect()
        ]
    )
    sliced = _with_slice(rows, count, [*group, *order], slices, is_large)
    slice_sums = (
        sliced.filter(is_large)
        .groupBy(*partition_keys)
        .agg(*[F.sum(column).alias(column) for column in columns])
    )
    offsets = (
        _with_window_sums(slice_sums, group, ["_slice"], columns)
        .withColumn("_slices", F.count("*").over(Window.partitionBy(*group)))
        .filter("_slices > 1")
        .selectExpr(
            *[f"{key} AS _cut_{key}" for key in partition_keys],
            *[
                f"{column}_running - {column} AS _cut_{column}_running"
                for column in columns
            ],
            *[
                f"{column}_total - {column} AS _cut_{column}_total"
                for column in columns
            ],
        )
    )
    offsets = materialize(offsets, "cut-groups")
    # Each slice boundary splits at most one group, so the broadcast has at most two rows per boundary.
    joined = _with_window_sums(sliced, partition_keys, order, columns).join(
        F.broadcast(offsets),
        [F.col(key).eqNullSafe(F.col(f"_cut_{key}")) for key in partition_keys],
        "left",
    )
    output_cols = [
        f"{column}_{suffix}" for column in columns for suffix in ("running", "total")
    ]
    adjusted_sums = {
        name: F.expr(f"{name} + coalesce(_cut_{name}, 0)") for name in output_cols
    }
    return joined.withColumns(adjusted_sums).drop(*offsets.columns)


def _with_window_sums(
    rows: DataFrame, group: Sequence[str], order: Keys, columns: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{column}_{suffix}": F.sum(column).over(frame)
            for column in columns
            for suffix, frame in frames.items()
        }
    )


def _with_slice(
    rows: DataFrame, count: int, keys: Keys, slices: int, to_cut: Column
) -> DataFrame:
    """Add ``_slice``, a range id that is non-decreasing in key order, by binary search over sampled boundaries.

    The boundaries are literals in the query plan, so slice assignment is deterministic across task retries.
    They only affect load balancing; the sums are exact for any boundaries. Rows not matching ``to_cut`` get 0.
    """
    columns = {
        f"_key{index}": F.col(key) if isinstance(key, str) else key
        for index, key in enumerate(keys)
    }
    keyed = rows.withColumns(columns)
    sample_size = slices * SAMPLES_PER_SLICE
    sample = (
        keyed.select(F.struct(*columns).alias("key"))
        .sample(min(sample_size / count, 1.0), seed=0)
        .limit(2 * sample_size)
    )
    evenly_spaced = F.filter(
        F.sort_array(F.collect_list("key")),
        lambda _, index: index % SAMPLES_PER_SLICE == 0,
    )
    boundaries_json = sample.agg(F.to_json(evenly_spaced)).first()[0]
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(sample.schema["key"].dataType)
    )

    def advance_search(offset: Column, step: Column) -> Column:
        # Compare key by key, which is many times faster than comparing structs.
        boundary = F.get(boundaries, offset + step - 1)
        should_advance = F.when(boundary.isNull(), False)
        for name in columns:
            boundary_key = boundary[name]
            row_key = F.col(name)
            should_advance = should_advance.when(
                ~boundary_key.eqNullSafe(row_key),
                boundary_key.isNull() | (boundary_key < row_key),
            )
        return F.when(should_advance.otherwise(True), offset + step).otherwise(offset)

    steps = [1 << power for power in reversed(range((2 * slices).bit_length()))]
    slice_id = F.aggregate(F.lit(steps), F.lit(0), advance_search)
    return keyed.withColumn("_slice", F.when(to_cut, slice_id).otherwise(0)).drop(
        *columns
    )
