"""Assign predefined topics to comments as their embeddings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.embeddings import filter_valid_embeddings
from threadmill.operators.standing_topics import assign_topics, with_topic_labels
from threadmill.plans.workspace import Workspace
from threadmill.sources.keyed_table import KeyedTable
from threadmill.streaming.arrivals import read_input_stream, run_available_now


def stream_topic_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append topic assignments to ``live_assignments`` and update counts and similarity stats in ``live_topics``."""
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.store
    totals_table = KeyedTable(store, "live_topics", ["topic_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently: both writes are keyed by batch ID and use only earlier batches' state."""
        partial_totals = store.write(
            f"live_assignments/batch={batch_id}", batch_df
        ).selectExpr(
            "topic_id",
            "1L AS comments",
            "similarity AS similarity_sum",
            "similarity AS min_similarity",
        )
        if totals_table.exists(before=batch_id):
            partial_totals = partial_totals.unionByName(
                totals_table.read(before=batch_id)
            )
        running_totals = partial_totals.groupBy("topic_id").agg(
            F.sum("comments").alias("comments"),
            F.sum("similarity_sum").alias("similarity_sum"),
            F.min("min_similarity").alias("min_similarity"),
        )
        totals_table.replace(running_totals, batch_id)

    assignments = assign_topics(
        filter_valid_embeddings(
            read_input_stream(workspace.inputs, "comment_vectors", store)
        ),
        workspace.anchors,
    )
    run_available_now(
        spark,
        assignments.writeStream.foreachBatch(process_batch),
        store.path("checkpoints/live_topics"),
    )
    return with_topic_labels(totals_table.read(), workspace.topic_labels).selectExpr(
        "topic_id",
        "topic_label",
        "comments",
        "similarity_sum / comments AS avg_similarity",
        "min_similarity",
    )
