"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They outlive any executor, and unlike an RDD checkpoint they can be read back one column at a time.
"""

from __future__ import annotations

import functools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.session import is_single_machine
from threadmill.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Target chunk size. Chunks grow beyond it when needed to stay within MAX_CHUNKS.
ROWS_PER_CHUNK = 250_000
MAX_CHUNKS = 4

_scoped_scratch_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch_tables"
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_machine(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    return files.join(
        _get_application_folder(spark, get_scratch_root(spark)),
        f"{label}-{uuid.uuid4().hex[:12]}",
    )


def materialize(rows: DataFrame, label: str, **options: object) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, truncating their lineage.

    ``options`` are passed to the Parquet writer.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, label), options)


def materialize_with_size(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its size in bytes.

    Compression and dictionary encoding are disabled so that repeated values count in full.
    """
    path = new_scratch_path(rows.sparkSession, label)
    stored_df = _write_and_reload(
        rows, path, {"compression": "none", "parquet.enable.dictionary": False}
    )
    return stored_df, files.get_folder_size(rows.sparkSession, path)


def materialize_step(step: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``step`` with zstd compression, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_cleanup():
        return outer_context.run(materialize, step(), label, compression="zstd")


def materialize_in_chunks(
    rows: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame], label: str
) -> DataFrame:
    """Hash-partition materialized ``rows`` into chunks by ``key``, apply ``transform`` to each and union the results.

    Intended for transforms that shuffle many times their input size: under ``shuffle_cleanup``, only one chunk's
    shuffle files are on disk at a time. Any other inputs are reread for each chunk, so the chunk count is capped.
    """
    num_chunks = min(math.ceil(rows.count() / ROWS_PER_CHUNK), MAX_CHUNKS) or 1
    chunks = [
        rows.filter(F.pmod(F.xxhash64(key), num_chunks) == chunk_id)
        for chunk_id in range(num_chunks)
    ]
    results = [
        materialize_step(functools.partial(transform, chunk), label) for chunk in chunks
    ]
    return functools.reduce(DataFrame.union, results)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in the block as soon as it commits."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_cleanup() -> Iterator[None]:
    """On exit, delete the scratch tables materialized within the block or decorated function.

    Use when the final result is persisted elsewhere, as intermediate tables can be as large as the dataset.
    """
    scratch_tables: list[tuple[SparkSession, str]] = []
    token = _scoped_scratch_tables.set(scratch_tables)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for spark, path in scratch_tables:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _write_and_reload(
    rows: DataFrame, path: str, options: Mapping[str, object]
) -> DataFrame:
    rows.write.mode("errorifexists").options(**options).parquet(path)
    _scoped_scratch_tables.get([]).append((rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@functools.cache
def _get_application_folder(spark: SparkSession, root: str) -> str:
    app_dir = files.join(root, f"threadmill-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, app_dir)
    return app_dir
