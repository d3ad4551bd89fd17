"""Cleaning jobs: build the master and clean tables, quarantine dropped rows, and compute the engagement threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import cleaning, profiling, summaries
from threadmill.operators.cleaning import MIN_WORDS
from threadmill.plans.workspace import (
    CLEAN,
    MASTER,
    GLOBAL_COLUMN_DEPENDENCIES,
    Workspace,
)
from threadmill.sources.scratch import materialize, scratch_cleanup
from threadmill.sources.store import TableStore

MASTER_COLUMNS = (
    "row_id",
    "post_id",
    "comment_id",
    "subreddit",
    "score",
    "created_utc",
    "post_created_utc",
    "post_created_datetime",
    "comment_created_datetime",
    "comment_minutes_after_post",
    "comment_order_within_post",
    "scraped_comment_count",
    "high_engagement",
)
CLEAN_COLUMNS = (
    "comment_id",
    "row_id",
    "post_id",
    "subreddit",
    "comment_body",
    "score",
    "comment_length_words",
    "comment_length_chars",
    "comment_hours_after_post",
    "comment_order_within_post",
    "comment_month",
    "post_month",
    "high_engagement",
    "engagement_threshold_90p",
)


@scratch_cleanup()
def write_master(combined: DataFrame, store: TableStore) -> DataFrame:
    """Write the sorted ``master`` table and record its size in the run report."""
    comments = materialize(cleaning.prepare_comments_with_text(combined), "readable")
    comments = cleaning.with_engagement_target(
        comments, cleaning.compute_engagement_cutoff(comments)
    )
    master = store.write(
        MASTER,
        cleaning.sort_comments(
            cleaning.with_thread_position(comments, thread_size=True)
        ),
    )
    distinct_columns = {"posts": "post_id", "subreddits": "subreddit"}
    metrics = master.agg(
        F.count("*").alias("rows"),
        *[
            F.count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
            if column in master.columns
        ],
    )
    store.report(MASTER, columns=len(master.columns), **metrics.first().asDict())
    return master


def with_position_and_target(clean: DataFrame) -> DataFrame:
    """Add thread positions and the engagement target, computed over the cleaned comments only."""
    df = materialize(
        clean.drop(*GLOBAL_COLUMN_DEPENDENCIES, "engagement_threshold_90p"), "clean"
    )
    return cleaning.with_thread_position(
        cleaning.with_engagement_target(df, cleaning.compute_engagement_cutoff(df))
    )


@scratch_cleanup()
def write_clean(
    readable: DataFrame, store: TableStore, min_words: int = MIN_WORDS
) -> DataFrame:
    """Write the ``clean`` table, preserving all input columns."""
    return store.write(
        CLEAN, with_position_and_target(cleaning.clean_comments(readable, min_words))
    )


def prepare_master_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``master``: comments that still have text, with typed columns, thread timing and the engagement target."""
    workspace = Workspace(spark, data_dir, output_dir)
    master = write_master(workspace.combined(), workspace.store)
    return master.select(
        *[column for column in MASTER_COLUMNS if column in master.columns]
    )


def clean_comment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Write ``clean``, the base table for all analysis: one row per comment ID, with length, timing and target."""
    workspace = Workspace(spark, data_dir, output_dir)
    clean = write_clean(workspace.readable(), workspace.store, min_words)
    return clean.select(
        *[column for column in CLEAN_COLUMNS if column in clean.columns]
    )


def quarantine_dropped_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Write ``quarantine``: every raw row dropped during cleaning, with the reason."""
    workspace = Workspace(spark, data_dir, output_dir)
    quarantine = workspace.store.write(
        "quarantine", cleaning.get_dropped_comments(workspace.landed(), min_words)
    )
    return quarantine.select("row_id", "source_file", "post_id", "comment_id", "reason")


def engagement_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact 90th-percentile score and report how ties and null scores affect class balance."""
    scores = Workspace(spark, data_dir, output_dir).comments(["score"])
    return profiling.compute_class_balance(
        scores, cleaning.compute_engagement_cutoff(scores)
    )


def approx_engagement_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the 50th, 90th and 99th score percentiles, overall and per community, in one pass."""
    return profiling.approximate_score_quantiles(
        Workspace(spark, data_dir, output_dir).clean(text=False)
    )


def engagement_by_timing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise engagement by time since the post was created and by thread depth."""
    columns = ["comment_hours_after_post", "depth", "score", "high_engagement"]
    return summaries.summarise_by_timing(
        Workspace(spark, data_dir, output_dir).comments(columns)
    )
