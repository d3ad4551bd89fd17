from __future__ import annotations

from pathlib import Path

from tests.forum import write_inputs
from threadmill.operators import joins
from threadmill.plans.workspace import Workspace
from threadmill.sources.csv_tables import read_csv


def test_cleaning_shuffles_once_unless_ids_are_skewed(
    spark, store, monkeypatch, capsys
):
    workspace = Workspace(spark, write_inputs(store))
    (single_shuffle_df := workspace.clean()).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    (skew_aware_df := workspace.clean()).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out.rpartition("Exchange")[2]
    assert set(single_shuffle_df.collect()) == set(skew_aware_df.collect())


def test_compressed_csv_round_trip(spark, table, store):
    df = table("id string, text string", ("1", 'two\r\nlines, "quoted"'), ("2", None))
    store.write_csv("texts.csv", df, compression="snappy")
    assert list(Path(store.path("texts.csv")).glob("*.csv.snappy"))
    assert sorted(read_csv(spark, store.path("texts.csv")).collect()) == df.collect()
