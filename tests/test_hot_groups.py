"""Tests that skew-aware operators return exact results and distribute hot keys across partitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from threadmill.operators import joins, ranking
from threadmill.operators.quantiles import exact_quantile, group_quantiles


@pytest.fixture(params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("large_data_paths")


@pytest.fixture
def skewed(table):
    """Return a DataFrame with ties and nulls, where about half the rows share one hot key."""
    rng = np.random.default_rng(3)
    group_keys = rng.choice(["hot", None, *"abcdefgh"], 400, p=[0.5, 0.1, *[0.05] * 8])
    values = [
        None if value < -25 else float(value) for value in rng.integers(-30, 30, 400)
    ]
    return table(
        "id int, name string, value double", *zip(range(400), group_keys, values)
    )


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def count_hot_key_partitions(df) -> int:
    return len(
        {
            row.task
            for row in df.withColumn("task", F.spark_partition_id()).collect()
            if row.name == "hot"
        }
    )


@pytest.mark.usefixtures("either_path")
def test_with_position_adds_row_numbers_and_group_sizes(skewed):
    order_by = [*ranking.asc_nulls_last_keys(F.col("value")), "id"]
    actual = (
        ranking.with_position(skewed, ["name"], order_by, "place", "rows")
        .toPandas()
        .sort_values(["value", "id"])
    )
    groups = actual.groupby("name", dropna=False)
    assert actual["place"].tolist() == (groups.cumcount() + 1).tolist()
    assert actual["rows"].tolist() == groups["id"].transform("size").tolist()
    assert len(actual) == 400


@pytest.mark.usefixtures("either_path")
def test_running_sums_without_group_keys(skewed):
    actual = (
        ranking.with_running_sums(skewed, [], [-F.col("id")], ["id"])
        .toPandas()
        .sort_values("id", ascending=False)
    )
    assert actual["id_running"].tolist() == actual["id"].cumsum().tolist()
    assert set(actual["id_total"]) == {sum(range(400))}


@pytest.mark.usefixtures("either_path")
def test_quantiles_are_exact_and_interpolated(skewed, table):
    assert exact_quantile(
        table("x double", (1.0,), (2.0,), (None,), (3.0,), (4.0,)), "x", 0.9
    ) == pytest.approx(3.7)
    assert exact_quantile(table("x double", (None,)), "x", 0.9) is None
    actual = (
        group_quantiles(skewed.dropna(), ["name"], "value", 0.35, "value")
        .toPandas()
        .set_index("name")
    )
    pd.testing.assert_frame_equal(
        actual.sort_index(), skewed.toPandas().groupby("name")[["value"]].quantile(0.35)
    )


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_group_values_matches_standard_join(skewed, table, how):
    lookup_df = table(
        "name string, extra int", ("hot", 1), ("a", 2), ("unused", 3), (None, 4)
    )
    expected_df = skewed.join(lookup_df, "name", how).select(*skewed.columns, "extra")
    assert sorted(
        joins.join_group_values(skewed, lookup_df, ["name"], how).collect()
    ) == sorted(expected_df.collect())


@pytest.mark.usefixtures("large_data_paths", "fixed_partitions")
def test_hot_key_is_distributed_across_partitions(skewed, table):
    assert (
        count_hot_key_partitions(
            ranking.with_position(skewed, ["name"], ["id"], "place")
        )
        >= 4
    )
    lookup_df = table("name string, extra int", ("hot", 1))
    assert (
        count_hot_key_partitions(joins.join_group_values(skewed, lookup_df, ["name"]))
        >= 4
    )


def test_first_row_per_group_deduplicates_before_shuffle(skewed, capsys):
    ranking.first_row_per_group(skewed, ["name"], ["id"]).explain()
    _, _, pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
