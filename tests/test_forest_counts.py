"""Compare the random forest's training histograms with brute-force counts on synthetic rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from threadmill.operators import forest


@pytest.mark.parametrize("level", [0, 3, 7, 10])
def test_sparse_histogram_counting_matches_brute_force(monkeypatch, level):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 130)
    rng = np.random.default_rng(level)
    bins = np.array([32, 5, *[2] * 130, 17])
    values = (
        rng.integers(0, bins, (333, len(bins))) * (rng.random((333, len(bins))) < 0.5)
    ).astype(np.uint8)
    keys = rng.integers(-(2**63), 2**63 - 1, 333)
    labels = rng.integers(0, 2, 333)
    split_features = rng.choice([0, 1, 2, 70, 132], 1 << 11).astype(np.int32)
    split_thresholds = np.where(
        rng.random(1 << 11) < 0.1, 31, rng.integers(0, bins[split_features])
    ).astype(np.uint8)
    nodes = np.arange(1 << level, 2 << level)[::2]
    candidates = forest._sample_candidate_features(rng, len(nodes), len(bins))

    expected = np.zeros((2, *candidates.shape, forest.BINS), np.int32)
    for row, key, label in zip(values, keys.view(np.uint64), labels):
        node = 1
        for _ in range(level):
            node = 2 * node + int(row[split_features[node]] > split_thresholds[node])
        for node_index in np.flatnonzero(nodes == node):
            expected[
                label,
                node_index,
                range(candidates.shape[1]),
                row[candidates[node_index]],
            ] += forest._BOOTSTRAP_COUNT_LOOKUP[key >> 48]

    arrow_table = pa.table(
        {"key": keys, "label": labels, "bins": [row.tobytes() for row in values]}
    )
    active_trees = {
        0: (np.uint64(1), split_features, split_thresholds, nodes, candidates)
    }
    for batch_size in (50, 150):
        (result,) = forest._compute_histograms(
            iter(arrow_table.to_batches(batch_size)), active_trees, level, bins
        )
        assert (
            result["counts"][0].as_py()
            == expected[
                :, np.arange(forest.BINS) < bins[candidates][..., None]
            ].tobytes()
        )
