"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and pivot distance tables.

Each fingerprint is mapped to a vector of Hamming distances to fixed reference fingerprints (pivots). By the triangle
inequality, the difference between two vectors in any coordinate is a lower bound on the distance between their
fingerprints. This prunes nearly all pairs, and the remaining candidates are verified exactly.

A single table for the whole corpus would require a quadratic scan, so fingerprints are first partitioned into cells
of bounded size. If the bits that vary within a cell are split into ``max_distance + 1`` blocks, every near-duplicate
pair matches on at least one full block. Oversized cells are split recursively without losing any edges.
"""

from __future__ import annotations

from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm import arrays
from threadmill.llm.components import connected_components
from threadmill.operators.joins import join_group_values
from threadmill.session import compute_group_count
from threadmill.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_ROWS = 2_048
HASH_SEED = 42
PIVOTS = arrays.mix64(np.arange(1, 33, dtype=np.uint64))

_TASK_ROWS = 100_000
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash. Each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter than one shingle is treated as a
    single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash(text)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Reads ``doc_id`` and ``text``. Rows are connected if their fingerprints differ in at most ``max_distance`` bits,
    which includes identical texts, duplicate rows and all null or blank texts. Rows with null ids are connected like
    any others; a component with only null ids has a null ``component_id``. Empty input returns no rows. ``cell_rows``
    limits the pivot table size and does not affect the result.
    """
    fingerprints_df = docs_df.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = _with_component_roots(fingerprints_df, max_distance, cell_rows)
    components_df = fingerprints_df.groupBy("root").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("members")
    )
    joined_df = join_group_values(
        fingerprints_df,
        components_df.filter("members > 1").drop("members"),
        ["root"],
        "left",
    )
    return joined_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(smallest, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash of the text, and
    arbitrarily among duplicate rows.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    key_cols = [rank.alias("rank"), F.xxhash64("text").alias("digest")]
    fingerprints_df = docs_df.select(
        *key_cols, fingerprint("text", shingle_words).alias("fingerprint")
    )
    groups = _with_component_roots(fingerprints_df, max_distance, cell_rows).groupBy(
        "root"
    )
    retained_keys_df = groups.agg(
        F.min(F.struct("rank", "digest")).alias("first")
    ).select("first.*")
    row_number = F.row_number().over(
        Window.partitionBy("rank", "digest").orderBy("digest")
    )
    deduplicated_df = (
        docs_df.select(*key_cols, F.struct("*").alias("row"))
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated_df.join(
        retained_keys_df, ["rank", "digest"], "left_semi"
    ).select("row.*")


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return a sparse edge list (``a``, ``b``) with the same connectivity as all near-duplicate ``fingerprint`` pairs."""
    if cell_rows < 2**max_distance:
        raise ValueError(
            f"A cell must have room for {2**max_distance} fingerprints to be certain to split"
        )
    cells_df = _partition_into_cells(
        fingerprints_df.select("fingerprint").dropna().distinct(),
        max_distance + 1,
        cell_rows,
    )
    group_key = F.pmod(
        "cell", compute_group_count(cells_df.sparkSession, cells_df.count(), _TASK_ROWS)
    )
    return cells_df.groupBy(group_key).applyInArrow(
        lambda cells: _find_spanning_edges(cells, max_distance), "a long, b long"
    )


def _with_component_roots(
    df: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Add a ``root`` column with the representative fingerprint of each row's connected component."""
    df = materialize(df, "fingerprints")
    roots_df = connected_components(
        find_near_duplicate_edges(df, max_distance, cell_rows)
    ).withColumnRenamed("node", "fingerprint")
    return join_group_values(df, roots_df, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _partition_into_cells(
    distinct_df: DataFrame, num_blocks: int, cell_rows: int
) -> DataFrame:
    """Return ``cell`` and ``fingerprint`` rows where each near-duplicate pair shares a cell of at most ``cell_rows``."""
    pending_df = distinct_df.select(
        "fingerprint",
        F.lit(0).alias("cell"),
        _block_masks("-1L", num_blocks).alias("masks"),
    )
    completed_dfs = []
    while True:
        exploded_df = pending_df.select(
            "fingerprint", "cell", F.explode("masks").alias("mask")
        )
        cell_id = F.expr("xxhash64(cell, mask, fingerprint & mask)").alias("cell")
        assigned_df = materialize(exploded_df.select("fingerprint", cell_id), "cells")
        varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "varying"
        )
        oversized_df = (
            assigned_df.groupBy("cell")
            .agg(F.count("*").alias("members"), varying_bits)
            .filter(F.col("members") > cell_rows)
        )
        oversized_df = oversized_df.select(
            "cell", _block_masks("varying", num_blocks).alias("masks")
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, completed_dfs, assigned_df)
        joined_df = join_group_values(assigned_df, oversized_df, ["cell"], "left")
        completed_dfs.append(joined_df.filter("masks IS NULL").drop("masks"))
        pending_df = joined_df.filter("masks IS NOT NULL")


def _block_masks(bits_sql: str, num_blocks: int) -> Column:
    """Distribute the set bits of a SQL expression round-robin across ``num_blocks`` bitmasks."""
    positions_sql = f"filter(sequence(0, 63), place -> getbit({bits_sql}, place) = 1)"
    block_positions_sql = (
        f"filter({positions_sql}, (place, turn) -> turn % {num_blocks} = block)"
    )
    mask_sql = f"aggregate({block_positions_sql}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    return F.expr(f"transform(sequence(0, {num_blocks - 1}), block -> {mask_sql})")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _find_spanning_edges(cells: pa.Table, max_distance: int) -> pa.Table:
    """Search a batch of cells with one pivot table and link each fingerprint to the minimum of its local component."""
    cell_ids, fingerprints = cells["cell"].to_numpy(), cells[
        "fingerprint"
    ].to_numpy().view(np.uint64)
    distances = np.column_stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]
    ).view(np.int8)
    order = np.lexsort((distances[:, 0], cell_ids))
    cell_ids, fingerprints, distances = (
        cell_ids[order],
        fingerprints[order],
        distances[order],
    )
    unique_fingerprints, node_ids = np.unique(
        fingerprints.view(np.int64), return_inverse=True
    )
    roots = np.arange(len(unique_fingerprints))
    left = np.arange(len(fingerprints))
    # Each cell is sorted by distance to the first pivot, so a row's scan can stop once that bound exceeds max_distance.
    for gap in count(1):
        left = left[left + gap < len(fingerprints)]
        left = left[
            (cell_ids[left] == cell_ids[left + gap])
            & (distances[left + gap, 0] - distances[left, 0] <= max_distance)
        ]
        if not len(left):
            break
        candidates = left[
            np.abs(distances[left] - distances[left + gap]).max(axis=1) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + gap])
            <= max_distance
        ]
        _union_sets(roots, node_ids[matches], node_ids[matches + gap])
    non_root_nodes = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "a": unique_fingerprints[non_root_nodes],
            "b": unique_fingerprints[roots[non_root_nodes]],
        }
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's union-find sets in place, compressing paths so every node points to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
