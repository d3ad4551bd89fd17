from __future__ import annotations

import pytest

from threadmill.operators import sampling


@pytest.mark.parametrize("bits", [3, 10])
def test_stratified_split_holds_out_lowest_hashes_without_ranking_all_ids(
    spark, monkeypatch, bits
):
    ranked_counts = []
    original_with_position = sampling.with_position

    def spy_with_position(df, *args):
        ranked_counts.append(df.count())
        return original_with_position(df, *args)

    monkeypatch.setattr(sampling, "with_position", spy_with_position)
    monkeypatch.setattr(sampling, "BAND_BITS", bits)
    comments_df = spark.range(2000).selectExpr(
        "string(id) AS comment_id", "int(id % 10 = 0) AS high"
    )
    rows = (
        sampling.with_stratified_split(comments_df, "high")
        .selectExpr("high", "xxhash64(42, comment_id)", "split")
        .collect()
    )
    assert [row.split for row in sorted(rows)] == ["test"] * 360 + ["train"] * 1440 + [
        "test"
    ] * 40 + ["train"] * 160
    assert sum(ranked_counts) < 400
