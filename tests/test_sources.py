from __future__ import annotations

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from threadmill.session import run_concurrently
from threadmill.sources import csv_folder, files, keyed_table, scratch
from threadmill.sources.csv_tables import read_csv, write_csv
from threadmill.sources.inputs import InputTables
from threadmill.sources.keyed_table import KeyedTable


def generate_csv_edge_cases(count: int) -> list[str]:
    """Generate random strings from characters that commonly break CSV parsers."""
    rng = random.Random(5)
    return [
        "".join(rng.choices('a ,""\\\n\r\t#é🙂\u2028\ufeff', k=1 + i % 6))
        for i in range(count)
    ]


def test_csv_round_trip_preserves_arbitrary_text(table, store):
    texts = [
        "NA",
        "null",
        "nan",
        "007",
        " padded ",
        "\0",
        None,
        *generate_csv_edge_cases(1500),
    ]
    df = table(
        "first string, id int, last string",
        *zip(texts, range(len(texts)), reversed(texts)),
    )
    assert store.export_csv("texts.csv", df).orderBy("id").collect() == df.collect()


def test_write_csv_does_not_overwrite_existing_directory(table, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(table("id int", (1,)), str(tmp_path))


def test_read_csv_accepts_byte_order_mark(spark, tmp_path):
    (tmp_path / "marked.csv").write_text(
        'id,text\n1,"a\nb"\n2,\n', encoding="utf-8-sig"
    )
    assert [row.asDict() for row in read_csv(spark, str(tmp_path)).collect()] == [
        {"id": "1", "text": "a\nb"},
        {"id": "2", "text": None},
    ]


def test_csv_folder_round_trip_preserves_records(spark, table, tmp_path):
    texts = generate_csv_edge_cases(400)
    records = [
        ["a\nb", "c"],
        *[[*texts[start : start + 1 + start % 3], ""] for start in range(0, 400, 2)],
    ]
    contents = {}
    for name, line_ending, bom in [
        ("plain.csv", "\n", ""),
        ("_a b+%41:/é.csv", "\r\n", "\ufeff"),
        ("notes.txt", "\n", ""),
    ]:
        buffer = io.StringIO()
        for record in records:
            csv.writer(buffer, lineterminator=line_ending * 2).writerow(record)
        contents[name] = bom + buffer.getvalue()
    csv_folder.unpack_files(
        table("file_name string, content string", *contents.items()), str(tmp_path)
    )

    actual = (
        csv_folder.read_csv_records(spark, str(tmp_path))
        .orderBy("source_file", "position")
        .collect()
    )
    expected = [
        (name, record)
        for name in ("_a b+%41:/é.csv", "plain.csv")
        for record in records
    ]
    assert [
        (row.source_file, [cell or "" for cell in row.cells]) for row in actual
    ] == expected


@pytest.mark.parametrize("records", [100, 40_000])
def test_unescaped_quote_and_carriage_return_are_literal_for_any_file_size_or_name(
    spark, tmp_path, records
):
    padding = "x" * 900
    (tmp_path / "_b.csv").write_text(
        '0,my 27" screen\r!\r\n'
        + "".join(f"{n},{padding}\n" for n in range(1, records))
    )
    records_df = csv_folder.read_csv_records(spark, str(tmp_path))
    assert records_df.groupBy("source_file").count().collect() == [("_b.csv", records)]
    assert records_df.filter("position = 0").first().cells == ["0", 'my 27" screen\r!']


def test_table_without_success_marker_is_treated_as_missing(store, table):
    store.write("half", table("id int", (1,)))
    Path(store.path("half/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError, match="half"):
        store.read("half")


def test_empty_write_skips_table_creation_and_clears_existing_data(store, table):
    store.write_unless_empty("errors", table("id int"))
    assert not Path(store.path("errors")).exists()
    store.write_unless_empty("errors", table("id int", (1,)))
    store.write_unless_empty("errors", table("id int"))
    assert not store.has("errors") and not any(Path(store.path("errors")).iterdir())


def test_errors_identify_missing_tables_and_columns(spark, small_dir):
    with pytest.raises(FileNotFoundError, match="no_such_table"):
        InputTables(spark, small_dir).read("no_such_table")
    with pytest.raises(ValueError, match="stop_words lacks the column.* weight"):
        InputTables(spark, small_dir).read("stop_words", needs=["word", "weight"])


def test_upserts_replace_by_key_across_snapshots(store, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    scores_table = KeyedTable(store, "scores", ["id"])
    expected = {}
    for batch_id, ids in enumerate([["a", None], ["b"], [None], ["a", "c"], ["b"]]):
        updates = dict.fromkeys(ids, batch_id)
        scores_table.upsert(table("id string, score int", *updates.items()))
        expected |= updates
        assert sorted(scores_table.read().collect(), key=repr) == sorted(
            expected.items(), key=repr
        )


def test_upsert_is_atomic_and_idempotent(store, table):
    scores_table = KeyedTable(store, "scores", ["id"])
    scores_table.upsert(table("id string, score int", ("a", 1)), version=0)
    scores_table.upsert(table("id string, score int", ("a", 2), ("b", 2)), version=1)
    next(Path(store.path("scores")).glob("*changes/_SUCCESS")).unlink()
    assert scores_table.read().collect() == [("a", 1)]
    for _ in range(2):
        scores_table.upsert(table("id string, score int", ("a", 3)), version=1)
    assert scores_table.read().collect() == [("a", 3)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    for path in scratch.materialize(spark.range(3), "numbers").inputFiles():
        assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_cleanup_deletes_only_scratch_tables_created_in_scope(spark, store):
    def input_files_exist(df) -> bool:
        return all(files.exists(spark, path) for path in df.inputFiles())

    existing_df = scratch.materialize(spark.range(3), "earlier")
    with scratch.scratch_cleanup():
        (scoped_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(existing_df, "inside")]
        )
        result_df = store.write("result", scoped_df)
    assert [input_files_exist(df) for df in (existing_df, scoped_df, result_df)] == [
        True,
        False,
        True,
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(yarn_session)
