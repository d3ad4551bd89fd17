"""Streaming jobs that incrementally update tables from incoming comment files.

No watermarks are used: comments can arrive months after they were created, and late data must not be
dropped. A job restarted with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import has_min_words
from threadmill.functions.times import (
    SECONDS_PER_DAY,
    epoch_to_timestamp,
    parse_epoch,
    utc_date,
)
from threadmill.operators.cleaning import MIN_WORDS
from threadmill.operators.combining import COMMENT_KEY, LANDING_ORDER
from threadmill.operators.labelling import with_weak_labels
from threadmill.operators.rules import Rules
from threadmill.plans.workspace import Workspace
from threadmill.sources.inputs import InputTables
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.store import TableStore
from threadmill.streaming.arrivals import (
    read_input_stream,
    run_available_now,
    deduplicate_stream,
    create_upsert_writer,
)

LATE_THRESHOLD_SECONDS = 7 * SECONDS_PER_DAY
LIVE_LABEL_COLUMNS = (
    "label_source",
    "primary_disruption_category",
    "occupation_bucket",
    "impact_severity",
    "any_workforce_risk_flag",
)


def deduplicate_landed_comments(landed: DataFrame) -> DataFrame:
    """Keep the first row per comment key in landing order, with the distinct row count in ``copies``."""
    first_row = F.min_by(F.struct(*landed.columns), F.struct(*LANDING_ORDER))
    return (
        deduplicate_stream(landed, ["row_id"])
        .groupBy(*COMMENT_KEY)
        .agg(first_row.alias("first"), F.count("*").alias("copies"))
        .select("first.*", "copies")
    )


def live_labels(landed: DataFrame, rules: Rules) -> DataFrame:
    """Return the main weak labels for rows with at least ``MIN_WORDS`` words, deduplicated by ``row_id``."""
    labelled = with_weak_labels(
        landed.filter(has_min_words(F.col("comment_body"), MIN_WORDS)), rules
    )
    return deduplicate_stream(
        labelled.select("row_id", *COMMENT_KEY, *LIVE_LABEL_COLUMNS), ["row_id"]
    )


def daily_activity(landed: DataFrame) -> DataFrame:
    """Compute exact distinct counts of comments, posts and late comments per creation date and subreddit.

    Structured Streaming does not support distinct aggregations, so each row is unpivoted into up to
    three rows (comment ID, post ID and on-time comment ID), which are deduplicated and then counted.
    """
    created_epoch = F.col("written")
    delay_micros = F.unix_micros("landed_at") - F.unix_micros(
        epoch_to_timestamp(created_epoch)
    )
    unpivoted = (
        landed.withColumn("written", parse_epoch(F.col("created_utc")))
        .dropna(subset=["subreddit", "comment_id", "written"])
        .withColumn("activity_date", utc_date(created_epoch))
        .withColumn(
            "on_time",
            F.when(
                delay_micros <= LATE_THRESHOLD_SECONDS * 1_000_000, F.col("comment_id")
            ),
        )
        .unpivot(
            ["activity_date", "subreddit"],
            ["comment_id", "post_id", "on_time"],
            "kind",
            "id",
        )
        .filter("id IS NOT NULL")
    )
    deduplicated = deduplicate_stream(unpivoted, unpivoted.columns)
    return deduplicated.groupBy("activity_date", "subreddit").agg(
        F.expr("count_if(kind = 'comment_id') AS comments"),
        F.expr("count_if(kind = 'post_id') AS posts"),
        F.expr(
            "count_if(kind = 'comment_id') - count_if(kind = 'on_time') AS late_comments"
        ),
    )


def stream_combine_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert deduplicated comments into ``live_combined``, producing the same rows as the batch job."""
    store = TableStore(spark, output_dir)
    table = KeyedTable(store, "live_combined", COMMENT_KEY)
    updates = deduplicate_landed_comments(
        read_input_stream(InputTables(spark, data_dir), "raw_comments", store)
    )
    run_available_now(
        spark,
        create_upsert_writer(updates, table),
        store.path("checkpoints/live_combined"),
    )
    return table.read().select(
        "row_id",
        *COMMENT_KEY,
        "source_file",
        "subreddit",
        "comment_body",
        "score",
        "created_utc",
        "copies",
    )


def stream_weak_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append labels to ``live_labels`` as comments arrive, so severe reports are visible without a batch run."""
    workspace = Workspace(spark, data_dir, output_dir)
    labelled = live_labels(
        read_input_stream(workspace.inputs, "raw_comments", workspace.store),
        workspace.rules,
    )
    writer = labelled.writeStream.format("parquet").option(
        "path", workspace.store.path("live_labels")
    )
    run_available_now(spark, writer, workspace.store.path("checkpoints/live_labels"))
    return spark.read.schema(labelled.schema).parquet(
        workspace.store.path("live_labels")
    )


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert counts into ``daily_activity``, keeping past dates correct when late or duplicate comments arrive."""
    store = TableStore(spark, output_dir)
    table = KeyedTable(store, "daily_activity", ["activity_date", "subreddit"])
    updates = daily_activity(
        read_input_stream(InputTables(spark, data_dir), "raw_comments", store)
    )
    run_available_now(
        spark,
        create_upsert_writer(updates, table),
        store.path("checkpoints/daily_activity"),
    )
    return table.read()
