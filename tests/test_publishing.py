"""Tests that compare alternative dashboard pipelines with the standard pipeline's SQL on manually prepared tables."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import datasets
from tests.comparing import assert_same_table, encode_unbatched, run_sql
from threadmill.operators.dashboard import DASHBOARD_COLUMNS, REMOVED_TEXT
from threadmill.plans import cleaning_sql, views, views_sql
from threadmill.plans.dashboard import SUMMARIES
from threadmill.plans.dashboard_sql import DASHBOARD_DATASET
from threadmill.plans.topics_sql import TOPIC_LABELLED_COMMENTS_SQL


def write_landed_inputs(
    source: Path, target: Path, rows: list[dict], cached_vectors: dict[str, list[float]]
) -> Path:
    """Write input tables with ``rows`` in ingestion order, using ``cached_vectors`` to override computed embeddings."""

    def build_raw_comments(original: pa.Table) -> pa.Table:
        string_columns = [
            field.name for field in original.schema if field.type == pa.string()
        ]
        records = [
            {
                name: None if row.get(name) is None else str(row[name])
                for name in string_columns
            }
            for row in rows
        ]
        return pa.Table.from_pylist(
            [row | {"row_id": i, "landed_at": 0} for i, row in enumerate(records)],
            original.schema,
        )

    input_dir = datasets.copy_with_transforms(
        source, target, raw_comments=build_raw_comments
    )
    cleaned = run_sql(cleaning_sql.CLEAN_FEATURES, input_dir).to_pydict()
    vectors = (
        dict(
            zip(
                cleaned["comment_id"],
                encode_unbatched(source, cleaned["comment_body"]).tolist(),
            )
        )
        | cached_vectors
    )
    embeddings = pa.array(vectors.values(), pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"comment_id": list(vectors), "embedding": embeddings}),
        input_dir / "comment_vectors.parquet",
    )
    return input_dir


def assert_same_shared_columns(actual: pa.Table, expected: pa.Table) -> None:
    shared_columns = [
        name for name in actual.column_names if name in expected.column_names
    ]
    assert len(shared_columns) > 5
    assert_same_table(actual.select(shared_columns), expected.select(shared_columns))


def assert_has_dashboard(store) -> None:
    assert (
        store.read("dashboard").columns
        == store.read("dashboard_with_hidden_topics").columns
        == [*DASHBOARD_COLUMNS]
    )
    assert all(store.has(f"summaries/{name}") for name in SUMMARIES)


def test_public_pages_require_only_public_export_and_saved_views(
    spark, small_dir, tmp_path, store
):
    panels_df = views.run_public_dashboard(spark, small_dir, store.root)
    metrics = "comments, high_engagement_rate, avg_severity"
    expected_sql = f"""
        SELECT view_id, 'overview' AS panel, 1::BIGINT AS list_position, NULL::VARCHAR AS label, {metrics}
        FROM ({views_sql.OVERVIEW_KPIS_SQL})
        UNION ALL SELECT view_id, chart, volume_rank, label, {metrics}
        FROM ({views_sql.OVERVIEW_CHARTS_SQL}) WHERE chart IN ('subreddit', 'topic_group')
        UNION ALL SELECT view_id, dimension, volume_rank, label, {metrics} FROM ({views_sql.IMPACT_RANKINGS_SQL})
        UNION ALL SELECT view_id, 'topic', volume_rank, topic_label, {metrics} FROM ({views_sql.TOPIC_SUMMARY_SQL})
        UNION ALL SELECT view_id, 'opened_topic', 1, topic_label, {metrics} FROM ({views_sql.TOPIC_DRILLDOWN_SQL})
        UNION ALL SELECT view_id, 'top_comments', list_position, comment_id, NULL, NULL, NULL
        FROM ({views_sql.TOP_COMMENTS_SQL})"""
    assert_same_table(
        panels_df.filter("panel != 'explorer'").drop("display_text").toArrow(),
        run_sql(expected_sql, small_dir),
    )
    assert {
        row.display_text for row in panels_df.filter("panel = 'explorer'").collect()
    } == {REMOVED_TEXT}

    consumer_dir = tmp_path / "reader"
    consumer_dir.mkdir()
    shutil.copy(small_dir / "saved_views.parquet", consumer_dir)
    with pytest.raises(FileNotFoundError, match="No dashboard dataset"):
        views.write_dashboard_pages(spark, consumer_dir, str(consumer_dir))
    shutil.copytree(store.path("public"), consumer_dir / "public")
    assert_same_table(
        views.write_dashboard_pages(spark, consumer_dir, str(consumer_dir)).toArrow(),
        panels_df.toArrow(),
    )
    assert "feature-only" in (consumer_dir / "pages/reports/pages.json").read_text()
    kpis_df = views.view_overview_kpis(spark, consumer_dir, str(consumer_dir))
    assert_same_table(
        kpis_df.toArrow(), run_sql(views_sql.OVERVIEW_KPIS_SQL, small_dir)
    )
