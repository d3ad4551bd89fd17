"""Tests that streaming jobs converge to the batch result regardless of file arrival order or restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import datasets
from tests.comparing import assert_same_table, run_sql
from threadmill.streaming import comments, final_tables_sql, posts, topics

STREAMS = {
    comments.stream_combine_comments: (
        "raw_comments",
        final_tables_sql.DEDUPLICATED_COMMENTS_SQL,
    ),
    comments.stream_weak_labels: ("raw_comments", final_tables_sql.LIVE_LABELS_SQL),
    comments.stream_daily_activity: (
        "raw_comments",
        final_tables_sql.DAILY_ACTIVITY_SQL,
    ),
    posts.stream_post_metadata_upsert: (
        "fetched_posts",
        final_tables_sql.LATEST_POSTS_SQL,
    ),
    topics.stream_topic_assignment: (
        "comment_vectors",
        final_tables_sql.LIVE_TOPIC_STATS_SQL,
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_resumes_after_uncommitted_batch(spark, dirty_dir, tmp_path, store, job):
    table_name, expected_sql = STREAMS[job]
    input_dir = datasets.copy_with_transforms(dirty_dir, tmp_path / "input")
    landing_path = input_dir / f"{table_name}.parquet"
    source_table = pq.read_table(landing_path)
    landing_path.unlink()
    landing_path.mkdir()
    batch_indices = np.array_split(
        np.random.default_rng(6).permutation(len(source_table)), 3
    )

    for batch_id in (0, 1):
        pq.write_table(
            source_table.take(batch_indices[batch_id]),
            landing_path / f"{batch_id}.parquet",
        )
    job(spark, input_dir, store.root)
    # Simulate a crash after the second micro-batch is written but before it is committed to the checkpoint.
    commits_dir = next(Path(store.path("checkpoints")).glob("*/commits"))
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink()
    pq.write_table(source_table.take(batch_indices[2]), landing_path / "2.parquet")

    assert_same_table(
        job(spark, input_dir, store.root).toArrow(), run_sql(expected_sql, dirty_dir)
    )


def test_stream_ingests_rows_appended_to_single_input_file(
    spark, dirty_dir, tmp_path, store
):
    input_dir = datasets.copy_with_transforms(
        dirty_dir, tmp_path / "input", raw_comments=lambda raw: raw.slice(0, 300)
    )
    comments.stream_weak_labels(spark, input_dir, store.root)
    datasets.copy_with_transforms(dirty_dir, input_dir)
    result_df = comments.stream_weak_labels(spark, input_dir, store.root)
    assert_same_table(
        result_df.toArrow(), run_sql(final_tables_sql.LIVE_LABELS_SQL, dirty_dir)
    )
