from __future__ import annotations

from threadmill.operators import ranking


def test_with_position_slices_only_large_groups(spark, monkeypatch):
    sliced_dfs = []
    original_with_slice = ranking._with_slice

    def spy_with_slice(*args):
        sliced_dfs.append(original_with_slice(*args))
        return sliced_dfs[-1]

    monkeypatch.setattr(ranking, "_with_slice", spy_with_slice)
    monkeypatch.setattr(ranking, "SLICE_ROWS", 20)
    df = spark.range(400).selectExpr(
        "id", "CASE WHEN id >= 200 THEN id DIV 5 WHEN id >= 100 THEN 0 END AS post"
    )
    actual = sorted(
        ranking.with_position(df, ["post"], ["id"], "place", "size").collect()
    )
    group_sizes = [100] * 200 + [5] * 200
    assert [(row.place, row.size) for row in actual] == [
        (i % size + 1, size) for i, size in enumerate(group_sizes)
    ]
    assert (
        sliced_dfs[0].filter("post > 0 AND _slice != 0").isEmpty()
        and sliced_dfs[0].select("_slice").distinct().count() > 4
    )
