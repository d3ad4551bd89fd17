"""Record-level reader for directories of CSV files that are edited by hand or subject to schema drift.

Spark's CSV source applies one schema to all files, loses record order, cannot distinguish missing fields from
empty ones, and skips file names that start with an underscore. This makes it unsuitable for per-post files and
tracker sheets, so files are distributed across tasks and streamed through Python's CSV reader, regardless of size.

A source file is either a regular file or a ``file_name=<name>`` partition directory of part files, which
is how the collection job stores a post.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.sources import files
from threadmill.sources.inputs import create_local_dataframe

FILE_PARTITION_PREFIX = "file_name="
BYTES_PER_TASK = 64 * 1024 * 1024

_FILE_SCHEMA = "source_file string, part string, landed_at timestamp"
_RECORD_SCHEMA = f"{_FILE_SCHEMA}, position bigint, record string, cells array<string>"
_RECORDS_PER_BATCH = 5_000
# File systems limit names to 255 bytes.
_MAX_PARTITION_VALUE_LENGTH = 255 - len(FILE_PARTITION_PREFIX)
# Only LF and CRLF end a line. csv.reader also treats a lone CR as a terminator, so mask it with a surrogate.
_LONE_RETURN = re.compile(r"\r(?!\n?\Z)")
_RETURN_STAND_IN = "\ud800"


def read_csv_records(spark: SparkSession, directory: str) -> DataFrame:
    """Read all non-blank records, including headers, from the ``.csv`` files under ``directory``.

    Columns: ``source_file`` (logical file name), ``part`` (physical file path), ``landed_at`` (its modification
    time), ``position`` (record index within the part), ``record`` (raw text) and ``cells`` (parsed fields, null
    if empty). A quote is special only at the start of a field.
    """
    uri = files.to_arrow_uri(spark, directory)
    fs, root = FileSystem.from_uri(uri)
    entries = fs.get_file_info(FileSelector(root, allow_not_found=True, recursive=True))
    parts = [
        part for part in entries if part.is_file and part.base_name.endswith(".csv")
    ]
    # Skip uncommitted output left in Spark's _temporary directory.
    parts = [
        part for part in parts if "/_temporary/" not in part.path.removeprefix(root)
    ]
    if not parts:
        raise FileNotFoundError(f"No CSV files found in {directory}")
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, _ = FileSystem.from_uri(uri)
        for file in (file for batch in batches for file in batch.to_pylist()):
            with fs.open_input_stream(file["part"], compression=None) as stream:
                lines = io.TextIOWrapper(
                    stream, "utf-8-sig", errors="replace", newline="\n"
                )
                for position, (record, cells) in enumerate(_parse_records(lines)):
                    yield file | {
                        "position": position,
                        "record": record,
                        "cells": cells,
                    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_records(batches)
        while rows := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        sum(part.size for part in parts) // BYTES_PER_TASK,
    )
    files_df = create_local_dataframe(
        spark,
        [(_get_source_file_name(part.path), part.path, part.mtime) for part in parts],
        _FILE_SCHEMA,
    )
    return files_df.repartition(min(num_tasks, len(parts))).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def encode_partition_value(file_name: Column) -> Column:
    """Percent-encode a file name for use as a partition value.

    Encoding is lossless unless the name exceeds the file system limit, when it is truncated and given a hash suffix.
    """
    encoded = F.replace(
        F.replace(F.url_encode(file_name), F.lit("+"), F.lit("%20")),
        F.lit("*"),
        F.lit("%2A"),
    )
    truncated = F.concat(
        F.left(encoded, F.lit(90)), F.lit("-"), F.sha2(file_name, 256), F.lit(".csv")
    )
    return F.when(
        F.length(_escape_partition_value(encoded)) <= _MAX_PARTITION_VALUE_LENGTH,
        encoded,
    ).otherwise(truncated)


def get_partition_folder(file_name: Column) -> Column:
    """Return the name of the partition directory Spark creates for ``encode_partition_value(file_name)``."""
    return F.concat(
        F.lit(FILE_PARTITION_PREFIX),
        _escape_partition_value(encode_partition_value(file_name)),
    )


def unpack_files(files_df: DataFrame, directory: str) -> None:
    """Write ``(file_name, content)`` rows as files in a shared directory. Invalid names get a partition directory."""
    name = F.col("file_name")
    is_valid_name = ~name.rlike(r"[/\x00]|\A\.{0,2}\z") & (
        F.octet_length(name) <= _MAX_PARTITION_VALUE_LENGTH
    )
    part_suffix = F.when(name.endswith(".csv"), "/part-0.csv").otherwise("/part-0")
    path = F.when(is_valid_name, name).otherwise(
        F.concat(get_partition_folder(name), part_suffix)
    )
    write_files(files_df.select(path.alias("path"), "content"), directory)


def write_files(files_df: DataFrame, directory: str) -> None:
    """Write each row's ``content`` to its ``path`` under a shared directory, from the executors.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """
    uri = files.to_arrow_uri(files_df.sparkSession, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                fs.create_dir(f"{root}/{path}".rpartition("/")[0])
                with fs.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df.select("path", "content").mapInArrow(
        write_partition, "files long"
    ).write.format("noop").mode("append").save()


def _parse_records(lines: Iterable[str]) -> Iterator[tuple[str, list[str | None]]]:
    """Yield the raw text and parsed fields of each non-blank record."""
    csv.field_size_limit(2**31 - 1)
    line_buffer: list[str] = []

    def iter_masked_lines() -> Iterator[str]:
        for line in lines:
            line_buffer.append(line)
            yield _LONE_RETURN.sub(_RETURN_STAND_IN, line)

    for cells in csv.reader(iter_masked_lines()):
        if cells:
            record = "".join(line_buffer).removesuffix("\n").removesuffix("\r")
            yield record, [
                cell.replace(_RETURN_STAND_IN, "\r") or None for cell in cells
            ]
        line_buffer.clear()


def _get_source_file_name(path: str) -> str:
    *_, parent, name = path.split("/")
    return (
        unquote(unquote(parent.removeprefix(FILE_PARTITION_PREFIX)))
        if parent.startswith(FILE_PARTITION_PREFIX)
        else name
    )


def _escape_partition_value(value: Column) -> Column:
    return F.replace(value, F.lit("%"), F.lit("%25"))
