"""Helpers for reading input tables as file streams and writing streams to tables."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from threadmill.session import is_single_machine
from threadmill.sources import files
from threadmill.sources.inputs import SCHEMAS, InputTables
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.scratch import materialize
from threadmill.sources.store import TableStore

# Aim to process a backlog in at least this many micro-batches, each with a bounded number of files.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1000

# Duplicates can arrive arbitrarily late, so state is never evicted and must be stored on disk.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_input_stream(
    inputs: InputTables, table_name: str, store: TableStore
) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A directory is monitored for new files. A single-file table is first split into several staging files in
    ``store``, and later runs append any new rows there.
    """
    spark = inputs.spark
    source_path = inputs.path(table_name)
    if files.is_file(spark, source_path):
        staging_table = f"arrivals/{table_name}"
        source_path = store.path(staging_table)
        input_df = inputs.read(table_name)
        if not store.has(staging_table):
            rows_per_file = math.ceil(
                input_df.count() / (MIN_BATCHES * spark.sparkContext.defaultParallelism)
            )
            store.write(staging_table, input_df, maxRecordsPerFile=rows_per_file)
        elif not (
            new_rows := materialize(
                input_df.exceptAll(store.read(staging_table)), "arrivals"
            )
        ).isEmpty():
            store.append(staging_table, new_rows)
    num_files = len(
        spark.read.schema(SCHEMAS[table_name]).parquet(source_path).inputFiles()
    )
    files_per_batch = min(
        max(math.ceil(num_files / MIN_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row per key across all micro-batches.

    Spark shuffles every duplicate to the task that holds its key's state, so each task first
    deduplicates its own Arrow batches to reduce the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def create_upsert_writer(updates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Create a writer that upserts the rows of a streaming aggregation updated by each micro-batch."""
    return updates.writeStream.outputMode("update").foreachBatch(table.upsert)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all data available since the offsets saved in ``checkpoint_dir``, then stop.

    Settings explicitly configured on the session are not overridden.
    """
    defaults = dict(STATE_STORE_SETTINGS)
    if is_single_machine(spark):
        # Each state partition adds a commit per micro-batch, and local mode gains nothing from the default 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
