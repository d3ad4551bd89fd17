"""Maintain the latest post metadata from the stream of fetch attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.sources.inputs import InputTables
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.store import TableStore
from threadmill.streaming.arrivals import (
    read_input_stream,
    run_available_now,
    create_upsert_writer,
)

RESPONSE_COLUMNS = (
    "fetch_id",
    "fetched_at",
    "post_id",
    "title",
    "score",
    "num_comments",
)


def get_latest_posts(attempts: DataFrame) -> DataFrame:
    """Return attempt and failure counts, the latest attempt's error and the latest successful response per URL."""
    fetch_order = F.struct("fetched_at", "fetch_id")
    return (
        attempts.groupBy("url")
        .agg(
            F.count("*").alias("attempts"),
            F.count("error").alias("failures"),
            F.max_by("error", fetch_order).alias("last_error"),
            F.max_by(
                F.struct(*RESPONSE_COLUMNS),
                F.when(F.col("error").isNull(), fetch_order),
            ).alias("answer"),
        )
        .select("url", "attempts", "failures", "last_error", "answer.*")
    )


def stream_post_metadata_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one row per URL into ``live_posts``; failed or stale fetches never overwrite newer metadata."""
    store = TableStore(spark, output_dir)
    table = KeyedTable(store, "live_posts", ["url"])
    updates = get_latest_posts(
        read_input_stream(InputTables(spark, data_dir), "fetched_posts", store)
    )
    run_available_now(
        spark,
        create_upsert_writer(updates, table),
        store.path("checkpoints/live_posts"),
    )
    return table.read()
