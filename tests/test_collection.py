from __future__ import annotations

import csv
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from threadmill.plans import collection


def reference_combine(files: dict[str, str]) -> tuple[dict[tuple, dict], int]:
    """Return the first well-formed record per (post_id, comment_id) and the number of malformed records."""
    records_by_key, malformed_count = {}, 0
    for name in sorted(name for name in files if name.endswith(".csv")):
        records = [
            record
            for record in csv.reader(
                io.StringIO(files[name].removeprefix("\ufeff"), "")
            )
            if record
        ]
        for record in records[1:]:
            if len(record) != len(records[0]):
                malformed_count += 1
                continue
            fields = {column: cell for column, cell in zip(records[0], record) if cell}
            records_by_key.setdefault(
                (fields.get("post_id"), fields.get("comment_id")),
                fields | {"source_file": name},
            )
    return records_by_key, malformed_count


def test_tracker_cleanup_repairs_headers(spark, small_dir, tmp_path, store):
    sheets_dir = tmp_path / "sheets"
    sheets_dir.mkdir()
    (sheets_dir / "first.csv").write_text(
        "r/,Comments,URL\njobs,1.1K, https://FORUM.example/a \njobs,7,https://other/b\n"
    )
    (sheets_dir / "second.csv").write_text(
        "My list,,\n url ,TITLE,title\nforum-example/c,kept,ignored\nforum.example/d\n"
    )
    (sheets_dir / "third.csv").write_text(
        "Title,Link\nx,forum.example/e\ny,forum.example/f\n"
    )

    posts = collection.tracker_cleanup(spark, small_dir, store.root, str(sheets_dir))
    assert posts.orderBy("sheet", "line_id").select(
        "url", "subreddit", "title", "comments_numeric"
    ).collect() == [
        ("https://FORUM.example/a", "jobs", None, 1100),
        ("forum-example/c", None, "kept", 0),
        ("forum.example/d", None, None, 0),
    ]
    assert store.read("tracker_errors").collect() == [("third.csv", "no url column")]
