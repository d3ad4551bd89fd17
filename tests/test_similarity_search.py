"""Tests for similarity search over cells grouped by region, using synthetic vectors."""

from __future__ import annotations

import numpy as np
import pytest

from threadmill.functions import vectors


@pytest.mark.parametrize("width", [5, 320, 1003, 9001])
def test_bottom_k_indices_is_exact_for_wide_rows(width):
    scores = np.random.default_rng(0).integers(0, 2000, (50, width)).astype(np.float32)
    indices = vectors.bottom_k_indices(scores, 5)
    assert (
        np.sort(np.take_along_axis(scores, indices, 1)) == np.sort(scores)[:, :5]
    ).all()
    assert all(len(set(row)) == 5 for row in indices)
