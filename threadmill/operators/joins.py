"""Skew-tolerant joins of per-group values back onto their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.sources.scratch import materialize, materialize_with_size

# Measured without compression or dictionary encoding.
MAX_BROADCAST_BYTES = 16 * 1024 * 1024
# A key is hot if its row count exceeds both HOT_KEY_ROWS and 1 / MAX_HOT_KEYS of all rows.
HOT_KEY_ROWS = 500_000
MAX_HOT_KEYS = 20_000


def join_group_values(
    rows: DataFrame,
    group_values_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key; ``how`` is ``inner`` or ``left``.

    The lookup table is materialized first to measure its size. A small table is broadcast to avoid
    shuffling ``rows``. A large one uses a salted join to spread the hot keys of ``rows`` across tasks.
    """
    lookup_df, size_bytes = materialize_with_size(group_values_df, "group-values")
    if size_bytes <= MAX_BROADCAST_BYTES:
        joined_df = rows.join(F.broadcast(lookup_df), list(join_keys), how)
    else:
        joined_df = _salted_join(rows, lookup_df, list(join_keys), how)
    return joined_df.select(*rows.columns, *lookup_df.drop(*join_keys).columns)


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows for every salt bucket.

    Rows with a null join key never match, so they can go to any partition.
    """
    key_counts_df = materialize(
        rows.groupBy(*join_keys).agg(F.count("*").alias("_rows")), "key-sizes"
    )
    rows_per_bucket = max(
        HOT_KEY_ROWS, (key_counts_df.agg(F.sum("_rows")).first()[0] or 0) / MAX_HOT_KEYS
    )
    # By construction, fewer than MAX_HOT_KEYS keys can exceed rows_per_bucket.
    hot_keys_df = F.broadcast(
        key_counts_df.select(
            *join_keys, F.ceil(F.col("_rows") / rows_per_bucket).alias("_parts")
        ).filter("_parts > 1")
    )
    num_buckets = F.coalesce("_parts", F.lit(1))
    # Spark cannot hash map columns, so cast them to strings.
    hash_cols = [
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in rows.dtypes
    ]
    salt = F.xxhash64(*hash_cols)
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in join_keys))
    salted_df = rows.join(hot_keys_df, join_keys, "left").withColumn(
        "_part", F.when(has_null_key, salt).otherwise(F.pmod(salt, num_buckets))
    )
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_part"], how)
