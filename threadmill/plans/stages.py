"""Restartable entry point that runs every pipeline stage, from landed data to the dashboard."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.cleaning import MIN_WORDS
from threadmill.operators.combining import COMMENT_KEY, LANDING_ORDER
from threadmill.plans.cleaning import write_clean, write_master
from threadmill.plans.combining import write_combined
from threadmill.plans.dashboard import write_dashboard
from threadmill.plans.labelling import write_labels, write_sentiment
from threadmill.plans.topics import write_topic_labelled_comments
from threadmill.plans.workspace import (
    CLEAN,
    COMBINED,
    DASHBOARD,
    LABELS,
    LANDED,
    MASTER,
    SENTIMENT,
    TOPICS,
    Workspace,
)
from threadmill.sources.inputs import create_local_dataframe
from threadmill.sources.store import TableStore

log = logging.getLogger("threadmill")


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_words: int = MIN_WORDS,
    rebuild: bool = False,
) -> DataFrame:
    """Run each stage on the previous stage's output and return row and distinct post counts per stage.

    A rerun with the same ``output_dir`` and settings skips completed stages,
    unless ``rebuild`` is set.
    """
    work = Workspace(spark, data_dir, output_dir)
    store = work.store
    # Snapshot the landed rows so that a restart sees the same input even if new data has arrived.
    stages: dict[str, Callable[[], DataFrame]] = {
        LANDED: lambda: store.write(LANDED, work.landed()),
        COMBINED: lambda: write_combined(
            store.read(LANDED, needs=[*COMMENT_KEY, *LANDING_ORDER]), store
        ),
        MASTER: lambda: write_master(store.read(COMBINED, needs=LANDING_ORDER), store),
        CLEAN: lambda: write_clean(
            store.read(MASTER, needs=["comment_id", "comment_body"]), store, min_words
        ),
        SENTIMENT: lambda: write_sentiment(
            store.read(CLEAN, needs=["comment_body"]), work.lexicon, store
        ),
        LABELS: lambda: write_labels(
            store.read(SENTIMENT, needs=["comment_body"]), work.rules, store
        ),
        TOPICS: lambda: write_topic_labelled_comments(
            store.read(LABELS, needs=["comment_id"]), work.vectors, work, store
        ),
        DASHBOARD: lambda: write_dashboard(store.read(TOPICS, needs=["score"]), store),
    }
    upstream_id = f"{data_dir} with min_words={min_words}"
    stage_dfs = []
    for name, run_stage in stages.items():
        manifest = None if rebuild else _read_stage_manifest(store, name)
        if manifest and manifest["built_from"] == upstream_id:
            log.info("Stage %s is already finished", name)
            stage_df = store.read(name)
        else:
            store.write_json(f"receipts/{name}", None)
            stage_df = run_stage()
            manifest = {"built_from": upstream_id, "run": uuid.uuid4().hex}
            store.write_json(f"receipts/{name}", manifest)
        upstream_id = manifest["run"]
        stage_dfs.append(stage_df.select(F.lit(name).alias("stage"), "post_id"))

    stage_counts = (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy("stage")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("post_id").alias("posts")
        )
    )
    stage_order = create_local_dataframe(
        spark,
        [(name, index) for index, name in enumerate(stages, 1)],
        "stage string, stage_order int",
    )
    return stage_order.join(stage_counts, "stage", "left").fillna(0)


def _read_stage_manifest(store: TableStore, stage: str) -> dict[str, str] | None:
    """Return the manifest written when a stage completes, or None if it or the stage's table is incomplete.

    The manifest records the upstream run ID, so rerunning a stage invalidates all downstream stages.
    """
    try:
        return store.read_json(f"receipts/{stage}") if store.has(stage) else None
    except (FileNotFoundError, ValueError):
        return None
