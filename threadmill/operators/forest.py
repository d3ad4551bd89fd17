"""A binary random forest classifier for large tables, trained on histograms with one aggregation per level.

Each task counts its rows by tree, node, candidate feature, bin and class. The histograms are then merged per tree
to select each node's best split. Every tree trains on a bootstrap sample of all rows, but no per-row, per-tree state
is stored: a row's sample count is derived from its id. Counts are integers, so the result does not depend on
partitioning or row order.

Nodes are numbered from 1, and the children of ``n`` are ``2n`` and ``2n + 1``. An unsplit node sends all rows left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.vectors import to_matrix, to_vectors
from threadmill.operators.sampling import deterministic_sample
from threadmill.sources.store import TableStore

# As in Spark ML, each feature is discretized into at most BINS quantile bins, using a sample of QUANTILE_ROWS rows.
BINS = 32
QUANTILE_ROWS = 10_000
TASK_ROWS = 1_000_000
# Approximate number of rows a task processes across all trees at a time.
BLOCK_ROWS = 30_000
# The top levels have so few nodes that it is fastest to test all rows at every node, 64 at a time. At most 7.
BITWISE_LEVELS = 7
# Gains below this fraction of a node's impurity are treated as rounding error.
MIN_GAIN = 1e-12

# Lookup table from 16 random bits to a Poisson(1) bootstrap sample count.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_SPLIT_SCHEMA = "tree int, node long, input long, bin long, gain double, left array<double>, right array<double>"


@dataclass(frozen=True)
class Forest:
    """Per-tree arrays of split features, split thresholds, leaf probabilities of class 1 and feature gains."""

    inputs: np.ndarray
    thresholds: np.ndarray
    probabilities: np.ndarray
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        class_weights: Sequence[float],
        num_trees: int,
        depth: int,
        min_leaf_rows: int,
        seed: int,
    ) -> Forest:
        """Fit by weighted Gini impurity on a materialized table of ``comment_id``, ``values`` (array) and ``label``.

        Each node considers a random subset of sqrt(num_features) features.
        """
        bin_edges = _compute_bin_edges(rows, seed)
        weights = np.array(class_weights)
        rng = np.random.default_rng(seed)
        bins = np.isfinite(bin_edges).sum(axis=1) + 1
        num_features = len(bin_edges)
        salts = rng.integers(1 << 64, size=num_trees, dtype=np.uint64) | np.uint64(1)
        split_features = np.zeros((num_trees, 1 << depth), np.int32)
        split_bins = np.full((num_trees, 1 << depth), BINS - 1, np.uint8)
        probabilities, gains, is_active = (
            np.full((num_trees, 1), 0.5),
            np.zeros((num_trees, num_features)),
            np.ones((num_trees, 1), bool),
        )
        binned_df = _bin_features(rows, bin_edges, seed).persist()
        try:
            for level in range(depth):
                active_nodes = [
                    np.flatnonzero(mask) + (1 << level) for mask in is_active
                ]
                probabilities, is_active = probabilities.repeat(2, axis=1), np.zeros(
                    (num_trees, 2 << level), bool
                )
                active_trees = {
                    tree: (
                        salts[tree],
                        split_features[tree],
                        split_bins[tree],
                        nodes,
                        _sample_candidate_features(rng, len(nodes), num_features),
                    )
                    for tree, nodes in enumerate(active_nodes)
                    if len(nodes)
                }
                if not active_trees:
                    continue
                splits = _find_best_splits(
                    binned_df, active_trees, level, bins, weights, min_leaf_rows
                )
                tree, node, best_feature, best_bin, gain = (
                    column.to_numpy() for column in splits.columns[:5]
                )
                split_features[tree, node], split_bins[tree, node] = (
                    best_feature,
                    best_bin,
                )
                np.add.at(gains, (tree, best_feature), gain)
                for side, name in enumerate(("left", "right")):
                    counts, child_idx = to_matrix(splits[name]), 2 * node + side - (
                        2 << level
                    )
                    probabilities[tree, child_idx] = _safe_divide(
                        counts[:, 1] * weights[1], (counts * weights).sum(axis=1)
                    )
                    is_active[tree, child_idx] = (
                        (gain > 0)
                        & counts.all(axis=1)
                        & (counts.sum(axis=1) >= 2 * min_leaf_rows)
                    )
        finally:
            binned_df.unpersist()
        return cls(
            split_features, bin_edges[split_features, split_bins], probabilities, gains
        )

    def with_probability(
        self, rows: DataFrame, features_col: str, output_col: str
    ) -> DataFrame:
        """Add the probability of class 1, averaged over all trees, for the array column ``features_col``."""
        broadcast_model = rows.sparkSession.sparkContext.broadcast(
            (self.inputs, self.thresholds, self.probabilities)
        )
        num_trees, num_leaves = self.probabilities.shape

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            flat_values = to_matrix(vectors).T.ravel()
            total = np.zeros(len(vectors))
            row_offsets = np.arange(len(vectors))
            num_rows = np.int64(len(vectors))
            for split_features, thresholds, leaf_probs in zip(*broadcast_model.value):
                total += leaf_probs[
                    _traverse_tree(
                        flat_values,
                        row_offsets,
                        split_features * num_rows,
                        thresholds,
                        num_leaves.bit_length() - 1,
                    )
                    - num_leaves
                ]
            return pa.array(total / num_trees)

        return rows.withColumn(output_col, predict_probability(features_col))

    def importances(self) -> np.ndarray:
        """Return each feature's normalized impurity decrease, averaged over the trees with at least one split."""
        totals = _safe_divide(self.gains, self.gains.sum(axis=1, keepdims=True)).sum(
            axis=0
        )
        return _safe_divide(totals, totals.sum())

    def save(self, store: TableStore, table_name: str) -> None:
        """Save as a table with one row per tree."""
        columns = {field: to_vectors(values) for field, values in vars(self).items()}
        store.write(
            table_name,
            store.spark.createDataFrame(
                pa.table({"tree": np.arange(len(self.inputs)), **columns})
            ),
        )

    @classmethod
    def load(cls, store: TableStore, table_name: str) -> Forest:
        split_features, *other_fields = map(
            to_matrix, store.read(table_name).toArrow().sort_by("tree").columns[1:]
        )
        return cls(split_features.astype(np.int32), *other_fields)


def _compute_bin_edges(rows: DataFrame, seed: int) -> np.ndarray:
    """Return each feature's inclusive upper bin edges, padded with infinity from the last bin onward."""
    percentiles = ", ".join(f"{i / BINS}D" for i in range(1, BINS))
    edges_sql = f"""if(size(collect_set(col)) > {BINS},
                    array_distinct(percentile(col, array({percentiles}))),
                    array_union(array(min(col)), array_remove(collect_set(col), max(col))))"""
    # Offset the seed: reusing the train/test split's seed would target the ids held out for testing.
    sample_df = deterministic_sample(rows, QUANTILE_ROWS, seed + 1).select(
        F.posexplode("values")
    )
    feature_edges = sorted(
        sample_df.groupBy("pos").agg(F.sort_array(F.expr(edges_sql))).collect()
    )
    return np.array(
        [[*edges, *[math.inf] * (BINS - len(edges))] for _, edges in feature_edges]
    )


def _bin_features(rows: DataFrame, bin_edges: np.ndarray, seed: int) -> DataFrame:
    """Return ``key`` (the hashed id), ``label`` and ``bins`` (one byte per feature) for each row."""

    @F.arrow_udf("binary")
    def bucketize(vectors: pa.Array) -> pa.Array:
        bin_indices = [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, to_matrix(vectors).T)
        ]
        return pa.array(
            [row.tobytes() for row in np.column_stack(bin_indices)], pa.binary()
        )

    # Hash differently from sampling and train/test splitting so that the bootstrap is independent of both.
    key = F.xxhash64("comment_id", F.lit(seed)).alias("key")
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(rows.count() / TASK_ROWS / parallelism)
    return rows.select(key, "label", bucketize("values").alias("bins")).repartition(
        num_partitions, "key"
    )


def _sample_candidate_features(
    rng: np.random.Generator, num_nodes: int, num_features: int
) -> np.ndarray:
    """Sample each node's candidate split features without replacement."""
    num_candidates = math.ceil(math.sqrt(num_features))
    return np.sort(
        np.argpartition(rng.random((num_nodes, num_features)), num_candidates - 1)[
            :, :num_candidates
        ]
    ).astype(np.int32)


def _find_best_splits(
    binned_df: DataFrame,
    active_trees: dict[int, tuple],
    level: int,
    bins: np.ndarray,
    weights: np.ndarray,
    min_leaf_rows: int,
) -> pa.Table:
    """Return one ``_SPLIT_SCHEMA`` row per active node, with its best split and each child's class counts."""
    broadcast_trees = binned_df.sparkSession.sparkContext.broadcast(active_trees)

    def select_tree_splits(group: pa.Table) -> pa.Table:
        *_, nodes, candidates = broadcast_trees.value[tree := group["tree"][0].as_py()]
        counts = sum(
            np.frombuffer(histogram.as_py(), np.int32).astype(float)
            for histogram in group["counts"]
        )
        best_splits = _select_node_splits(
            counts.reshape(2, -1).T, candidates, bins, weights, min_leaf_rows
        )
        return pa.table(
            {"tree": np.full(len(nodes), tree, np.int32), "node": nodes, **best_splits}
        )

    histograms_df = binned_df.mapInArrow(
        lambda batches: _compute_histograms(
            batches, broadcast_trees.value, level, bins
        ),
        "tree int, counts binary",
    )
    try:
        parallelism = binned_df.sparkSession.sparkContext.defaultParallelism
        return (
            histograms_df.repartition(parallelism, "tree")
            .groupBy("tree")
            .applyInArrow(select_tree_splits, _SPLIT_SCHEMA)
            .toArrow()
        )
    finally:
        broadcast_trees.destroy()


class _BinnedBlock(NamedTuple):
    """A block of binned rows, encoded once and shared by all trees.

    ``values`` is a feature-major matrix of ``2 * bin + label``. ``marks`` holds a bitmask per row of the features
    with a nonzero bin index.
    ``above[first_line[feature] + bin]`` is a bitmap of the rows whose bin index for that feature exceeds ``bin``.
    """

    keys: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    marks: np.ndarray
    above: np.ndarray
    first_line: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, bins: np.ndarray) -> _BinnedBlock:
        packed = pa.concat_arrays(rows["bins"].chunks).cast(pa.binary(len(bins)))
        by_row = np.frombuffer(
            packed.buffers()[1], np.uint8, len(rows) * len(bins)
        ).reshape(len(rows), -1)
        by_feature = np.ascontiguousarray(by_row.T)
        above = np.vstack(
            [
                bin_indices > np.arange(num_bins, dtype=np.uint8)[:, None]
                for bin_indices, num_bins in zip(by_feature, bins)
            ]
        )
        keys = rows["key"].to_numpy().view(np.uint64)
        labels = rows["label"].to_numpy().astype(np.uint8)
        return cls(
            keys,
            labels,
            2 * by_feature + labels,
            _bits(by_row > 0),
            _bits(above),
            np.append(0, bins.cumsum()),
        )

    def reached(
        self,
        rows: np.ndarray,
        split_features: np.ndarray,
        split_bins: np.ndarray,
        level: int,
    ) -> np.ndarray:
        """Return the node that each of ``rows`` reaches at ``level`` of one tree."""
        split_features = split_features[: 1 << level].astype(np.int64)
        bitwise_levels = min(level, BITWISE_LEVELS)
        num_rows = len(self.keys)
        node_masks = ~np.zeros_like(self.above[:1])
        nodes = np.ones(num_rows, np.uint8)
        for step in range(bitwise_levels):
            level_nodes = slice(1 << step, 2 << step)
            bitmap_idx = np.minimum(
                self.first_line[split_features[level_nodes]] + split_bins[level_nodes],
                self.first_line[split_features[level_nodes] + 1] - 1,
            )
            right_masks = self.above.take(bitmap_idx, axis=0)
            right_masks &= node_masks
            nodes += nodes + np.unpackbits(
                np.bitwise_or.reduce(right_masks).view(np.uint8),
                count=num_rows,
                bitorder="little",
            )
            if step + 1 < bitwise_levels:
                node_masks = np.stack(
                    [node_masks ^ right_masks, right_masks], axis=1
                ).reshape(2 << step, -1)
        return _traverse_tree(
            self.values.ravel(),
            rows,
            split_features * num_rows,
            2 * split_bins + 1,
            level - bitwise_levels,
            _take_unchecked(nodes, rows),
        )


class _SplitHistogram:
    """One tree's bootstrap sample counts by active node, candidate feature, bin and class.

    Most features are sparse indicators, so a row is counted only for the candidates with a nonzero bin index.
    The counts for bin 0 are derived by subtracting the other bins from the node's total.
    """

    def __init__(
        self, nodes: np.ndarray, candidates: np.ndarray, level: int, bins: np.ndarray
    ):
        # All inactive nodes share one extra slot, which has no candidate features.
        self.places = np.full(2 << level, len(nodes))
        self.places[nodes] = np.arange(len(nodes))
        is_candidate = np.zeros((len(nodes) + 1, len(bins)), bool)
        np.put_along_axis(is_candidate[:-1], candidates, True, axis=1)
        self.candidates = candidates
        self.wanted = _bits(is_candidate)
        popcounts = np.bitwise_count(self.wanted).ravel().astype(np.int64)
        sizes = 2 * bins[candidates].ravel()
        self.first_candidate = popcounts.cumsum() - popcounts
        self.first_count = sizes.cumsum() - sizes
        self.in_nodes = np.zeros(2 * len(is_candidate), np.int32)
        self.in_bins = np.zeros(sizes.sum(), np.int32)

    def add(
        self,
        block: _BinnedBlock,
        rows: np.ndarray,
        nodes: np.ndarray,
        sample_counts: np.ndarray,
    ) -> None:
        """Add the block's ``rows`` to their nodes' histograms, weighted by ``sample_counts``."""
        slots = _take_unchecked(self.places, nodes)
        num_words = self.wanted.shape[1]
        np.add.at(
            self.in_nodes,
            slots + slots + _take_unchecked(block.labels, rows),
            sample_counts,
        )
        masks = _take_unchecked(block.marks, rows).ravel()
        masks &= _take_unchecked(self.wanted, slots).ravel()
        nonzero_idx = np.flatnonzero(masks != 0)
        row_idx = nonzero_idx // num_words
        word_idx = nonzero_idx + (_take_unchecked(slots, row_idx) - row_idx) * num_words
        masks, rows, sample_counts = (
            _take_unchecked(masks, nonzero_idx),
            _take_unchecked(rows, row_idx),
            _take_unchecked(sample_counts, row_idx),
        )
        candidate_masks = self.wanted.ravel()
        feature_offsets = self.candidates.ravel() * np.int64(len(block.keys))
        while len(masks):
            # Candidates are sorted, so counting the candidate bits below the lowest set bit gives its rank in the word.
            lower_bits = masks - 1
            masks &= lower_bits
            lower_bits ^= masks
            lower_bits &= _take_unchecked(candidate_masks, word_idx)
            candidate_idx = _take_unchecked(
                self.first_candidate, word_idx
            ) + np.bitwise_count(lower_bits)
            encoded_bins = _take_unchecked(
                block.values.ravel(),
                _take_unchecked(feature_offsets, candidate_idx) + rows,
            )
            np.add.at(
                self.in_bins,
                _take_unchecked(self.first_count, candidate_idx) + encoded_bins,
                sample_counts,
            )
            remaining = np.flatnonzero(masks != 0)
            masks, word_idx, rows, sample_counts = (
                _take_unchecked(array, remaining)
                for array in (masks, word_idx, rows, sample_counts)
            )

    def counts(self) -> np.ndarray:
        """Return the full histogram, including bin 0, with one row per class."""
        counts = self.in_bins.reshape(-1, 2).T.copy()
        first_bins = self.first_count // 2
        for class_counts, node_totals in zip(
            counts, self.in_nodes.reshape(-1, 2)[:-1].T
        ):
            class_counts[first_bins] = node_totals.repeat(
                self.candidates.shape[1]
            ) - np.add.reduceat(class_counts, first_bins)
        return counts


def _compute_histograms(
    batches: Iterator[pa.RecordBatch],
    active_trees: dict[int, tuple],
    level: int,
    bins: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's bootstrap sample counts, ordered by class, active node, candidate feature and bin."""
    histograms = {
        tree: _SplitHistogram(nodes, candidates, level, bins)
        for tree, (*_, nodes, candidates) in active_trees.items()
    }
    for block in _iter_blocks(batches, bins):
        for tree, (salt, split_features, split_bins, *_) in active_trees.items():
            sample_counts = _take_unchecked(
                _BOOTSTRAP_COUNT_LOOKUP, (block.keys * salt >> 48).view(np.int64)
            )
            rows = np.flatnonzero(sample_counts > 0)
            nodes = block.reached(rows, split_features, split_bins, level)
            histograms[tree].add(
                block,
                rows,
                nodes,
                _take_unchecked(sample_counts, rows).astype(np.int32),
            )
    for tree, histogram in histograms.items():
        yield pa.record_batch(
            {
                "tree": pa.array([tree], pa.int32()),
                "counts": [histogram.counts().tobytes()],
            }
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], bins: np.ndarray
) -> Iterator[_BinnedBlock]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield _BinnedBlock.of(pa.Table.from_batches(buffer), bins)
            buffer = []
    if buffer:
        yield _BinnedBlock.of(pa.Table.from_batches(buffer), bins)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words, least significant bit first."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view("<u8")


def _select_node_splits(
    counts: np.ndarray,
    candidates: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
    min_leaf_rows: int,
) -> dict[str, np.ndarray | pa.Array]:
    """Select each node's best split from one tree's merged histogram, which has one column per class."""

    def weighted_gini(rows: np.ndarray) -> np.ndarray:
        negative, positive = (rows * weights).T
        return _safe_divide(2 * negative * positive, negative + positive)

    num_bins = bins[candidates].ravel()
    offsets = num_bins.cumsum() - num_bins
    candidate_idx = np.arange(len(num_bins)).repeat(num_bins)
    cumulative = counts.cumsum(axis=0)
    totals = np.add.reduceat(counts, offsets)[candidate_idx]
    left = cumulative - (cumulative - counts)[offsets][candidate_idx]
    right = totals - left
    parent_impurity = weighted_gini(totals)
    gain = parent_impurity - weighted_gini(left) - weighted_gini(right)
    gain[
        (np.minimum(left.sum(axis=1), right.sum(axis=1)) < min_leaf_rows)
        | (gain <= MIN_GAIN * parent_impurity)
    ] = 0
    best_idx = np.lexsort((-gain, candidate_idx // candidates.shape[1]))[
        offsets[:: candidates.shape[1]]
    ]
    should_split = gain[best_idx] > 0
    best_right = right[best_idx] * should_split[:, None]
    return {
        "input": candidates.ravel()[candidate_idx[best_idx]].astype(np.int64),
        "bin": np.where(
            should_split, best_idx - offsets[candidate_idx[best_idx]], BINS - 1
        ),
        "gain": gain[best_idx],
        "left": to_vectors(totals[best_idx] - best_right),
        "right": to_vectors(best_right),
    }


def _traverse_tree(
    values: np.ndarray,
    row_offsets: np.ndarray,
    feature_offsets: np.ndarray,
    thresholds: np.ndarray,
    steps: int,
    top: ArrayLike = 1,
) -> np.ndarray:
    """Return the node each row reaches ``steps`` levels below ``top``. Offsets index the flattened ``values``."""
    nodes = np.full(len(row_offsets), top, np.int64)
    for _ in range(steps):
        nodes += nodes + (
            _take_unchecked(
                values, row_offsets + _take_unchecked(feature_offsets, nodes)
            )
            > _take_unchecked(thresholds, nodes)
        )
    return nodes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without bounds checks, which halves the cost. Indices must be in range."""
    return values.take(indices, axis=0, mode="wrap")


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)
