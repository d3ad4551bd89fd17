from __future__ import annotations

import csv
import re
from pathlib import Path

import pandas as pd
import pytest

from tests import datasets
from tests.comparing import assert_same_table, run_sql
from threadmill import cli
from threadmill.plans import cleaning, dashboard, stages, stages_sql
from threadmill.plans.workspace import (
    CLEAN,
    DASHBOARD,
    LABELS,
    MASTER,
    SENTIMENT,
    STAGES,
    Workspace,
)


def test_interrupted_run_resumes_at_incomplete_stage(
    spark, small_dir, store, monkeypatch
):
    def get_finish_times() -> dict[str, int]:
        return {stage: store.finished_at(stage) for stage in STAGES if store.has(stage)}

    def run_and_get_rebuilt_stages(**options) -> list[str]:
        previous_times = get_finish_times()
        stages.run_all_stages(spark, small_dir, store.root, **options)
        return [
            stage
            for stage, finished_at in get_finish_times().items()
            if finished_at != previous_times.get(stage)
        ]

    def raise_interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dashboard, "write_summary", raise_interrupt)
        stages.run_all_stages(spark, small_dir, store.root)

    assert run_and_get_rebuilt_stages() == [DASHBOARD] and store.has("summaries/topic")
    stage_counts_df = stages.run_all_stages(spark, small_dir, store.root)
    assert_same_table(
        stage_counts_df.toArrow(), run_sql(stages_sql.STAGE_COUNTS_SQL, small_dir)
    )
    Path(store.path(f"{LABELS}/_SUCCESS")).unlink()
    assert run_and_get_rebuilt_stages() == list(STAGES[STAGES.index(LABELS) :])
    assert run_and_get_rebuilt_stages(min_words=5) == list(STAGES)


def test_stale_table_is_skipped_when_upstream_stage_is_newer(
    spark, small_dir, store, table
):
    workspace = Workspace(spark, small_dir, store.root)
    for stage in (CLEAN, SENTIMENT):
        store.write(stage, table("stage string", (stage,)))
    assert workspace.stored(SENTIMENT, CLEAN).first().stage == SENTIMENT
    store.write(CLEAN, table("stage string", (CLEAN,)))
    assert workspace.stored(SENTIMENT, CLEAN).first().stage == CLEAN


def test_master_table_is_sorted_by_subreddit_post_and_comment_time(
    spark, dirty_dir, store
):
    cleaning.prepare_master_dataset(spark, dirty_dir, store.root)
    sort_columns = ["subreddit", "post_created_utc", "post_id", "created_utc"]
    master_pdf = pd.read_parquet(store.path(MASTER), columns=sort_columns)
    assert master_pdf.sort_values(sort_columns).index.is_monotonic_increasing
    assert (
        store.read_json(f"reports/{MASTER}")["posts"] == master_pdf["post_id"].nunique()
    )


def test_features_with_missing_input_columns_are_skipped(spark, small_dir, tmp_path):
    input_dir = datasets.copy_with_transforms(
        small_dir, tmp_path, raw_comments=lambda raw: raw.drop(["score", "created_utc"])
    )
    columns = set(cleaning.prepare_master_dataset(spark, input_dir).columns)
    assert {"scraped_comment_count", "post_created_datetime"} <= columns
    assert columns.isdisjoint(
        {"high_engagement", "comment_order_within_post", "comment_minutes_after_post"}
    )


@pytest.mark.parametrize("job", [cleaning.approx_engagement_thresholds])
def test_report_prunes_comment_body_before_shuffle(spark, small_dir, capsys, job):
    job(spark, small_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "comment_body" in columns for columns in shuffle_inputs
    )


def test_cli_forwards_options_and_exports_csv(
    spark, small_dir, store, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--output-dir",
        store.root,
        "--min-words",
        "40",
        "--csv",
        str(tmp_path / "csv"),
        "--show",
        "1",
    ]
    cli.main(["clean_comment_features", str(small_dir), *options])
    assert "comment_length_words" in capsys.readouterr().out and store.has(CLEAN)
    with next((tmp_path / "csv").glob("*.csv")).open(newline="") as file:
        assert (
            min(int(record["comment_length_words"]) for record in csv.DictReader(file))
            >= 40
        )
