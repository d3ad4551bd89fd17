"""Deterministic sampling and splitting based on ids and a seed, independent of row order and storage layout."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.ranking import with_position

SEED = 42
MAX_PARTITIONS = 20_000
# Number of leading bits of an id's hash that determine its bucket.
BAND_BITS = 10


def deterministic_sample(comments: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of exactly ``size`` comments, or all of them if there are fewer.

    Selects the comments with the lowest id hashes. A hash threshold filters out unlikely candidates
    during the scan, so the final sort only processes a small multiple of ``size`` rows.
    """
    id_hash = F.xxhash64(F.lit(seed), "comment_id")
    fraction = (2 * size + 100) / max(comments.count(), 1)
    if fraction < 1:
        candidates = comments.filter(id_hash < int((2 * fraction - 1) * 2**63))
        comments = candidates if candidates.count() >= size else comments
    return comments.orderBy(id_hash, "comment_id").limit(size)


def with_stratified_split(
    comments: DataFrame, label: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``test_fraction`` of the rows, rounded up, and ``train`` for the rest.

    The split is stratified by the 0/1 column ``label``. Per-bucket counts locate the hash bucket holding
    each class's last test row. Only the ids in that bucket are ranked, so the full rows are not shuffled.
    """
    id_hash = F.xxhash64(F.lit(seed), "comment_id")
    bucket = F.shiftright(id_hash, 64 - BAND_BITS)
    bucket_counts = sorted(
        comments.groupBy(bucket, label).count().collect(), key=lambda row: row[0]
    )
    total = sum(size for *_, size in bucket_counts)
    test_size = math.ceil(round(total * test_fraction, 6))
    test_positives = round(
        test_size
        * sum(size for _, label_value, size in bucket_counts if label_value == 1)
        / max(total, 1)
    )

    cutoff_rank = F.lit(None).cast("long")
    running_counts = Counter()
    for bucket_id, label_value, size in bucket_counts:
        remaining = (
            test_positives if label_value == 1 else test_size - test_positives
        ) - running_counts[label_value]
        if 0 < remaining <= size:
            cutoff_rank = F.when(
                (F.col(label) == label_value) & (bucket == bucket_id), remaining
            ).otherwise(cutoff_rank)
        running_counts[label_value] += size
    candidates = comments.filter(cutoff_rank.isNotNull()).select(
        label, "comment_id", id_hash.alias("draw")
    )
    ranked = with_position(candidates, [label], ["draw", "comment_id"], "rank")
    is_test = F.lit(False)
    for cutoff in ranked.filter(F.col("rank") == cutoff_rank).collect():
        within_cutoff = (id_hash < cutoff.draw) | (
            (id_hash == cutoff.draw) & (F.col("comment_id") <= cutoff.comment_id)
        )
        is_test |= (F.col(label) == cutoff[label]) & within_cutoff
    return comments.withColumn("split", F.when(is_test, "test").otherwise("train"))


def repartition_deterministically(
    comments: DataFrame, num_partitions: float
) -> DataFrame:
    """Hash-partition the comments by id and sort each partition by id. ``num_partitions`` is rounded up.

    Spark ML seeds its random number generator per partition, so a fit is only reproducible on a fixed layout.
    """
    repartitioned = comments.repartition(
        min(math.ceil(num_partitions), MAX_PARTITIONS), "comment_id"
    )
    return repartitioned.sortWithinPartitions("comment_id")
