from __future__ import annotations

import numpy as np
import pytest

from threadmill.operators import features


def test_scaler_aggregates_column_moments_without_per_value_lookups(table, monkeypatch):
    monkeypatch.delattr(features, "look_up")
    df = table(
        "a int, b double, c double",
        (1, 2.0, None),
        (None, 2.0, None),
        (2, None, None),
        (9, 2.0, None),
    )
    scales = features.NumericScaler.fit(df, ["a", "b", "c"]).scales
    assert tuple(scales["a"]) == pytest.approx((2, 3.5, np.std([1, 2, 2, 9])))
    assert scales["b"] == (2, 2, 0) and scales["c"] == (0, 0, 0)
    assert features.NumericScaler.fit(df.limit(0), ["a"]).scales == {"a": (0, 0, 0)}
    assert features.NumericScaler.fit(df, []).scales == {}
