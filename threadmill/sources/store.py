"""Storage for a job's outputs: named Parquet and CSV tables, JSON documents and run reports."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from threadmill.sources import csv_tables, files
from threadmill.sources.scratch import materialize, new_scratch_path

log = logging.getLogger("threadmill")

SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def require_columns(
    rows: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``rows`` unchanged, or raise ValueError naming the table and any missing ``columns``."""
    missing = [column for column in columns if column not in rows.columns]
    if missing:
        raise ValueError(f"Table {table_name} lacks the column(s) {', '.join(missing)}")
    return rows


class TableStore:
    """Named tables under a root directory. A table exists only once its write has committed."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return files.join(self.root, name)

    def folder(self, name: str) -> TableStore:
        """Return a store rooted at the given subdirectory."""
        return TableStore(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return files.exists(self.spark, files.join(self.root, name, SUCCESS_MARKER))

    def finished_at(self, name: str) -> int:
        """Return the commit time of an existing table in epoch milliseconds."""
        return files.get_modification_time(
            self.spark, files.join(self.root, name, SUCCESS_MARKER)
        )

    def read(self, name: str, needs: Iterable[str] = ()) -> DataFrame:
        """Read a table and validate that it has the columns in ``needs``."""
        if not self.has(name):
            raise FileNotFoundError(f"No finished table at {self.path(name)}")
        return require_columns(
            self.spark.read.parquet(self.path(name)), needs, self.path(name)
        )

    def write(self, name: str, rows: DataFrame, **options: Any) -> DataFrame:
        """Overwrite a table and return it read back from storage."""
        writer = rows.write.mode("overwrite").option(_SUCCESS_MARKER_SETTING, True)
        writer.options(**options).parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def write_counted(self, name: str, rows: DataFrame) -> tuple[DataFrame, int]:
        """Overwrite a table and return it with its row count."""
        stored_df = self.write(name, rows)
        return stored_df, stored_df.count()

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table as new files."""
        rows.write.mode("append").parquet(self.path(name))

    def write_unless_empty(
        self, name: str, rows: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        """Write a table if ``rows`` is non-empty; otherwise clear any table left by a previous run.

        Pass ``row_count``, if known, to avoid materializing a scratch table just to count the rows.
        """
        if row_count is None:
            rows = materialize(rows, "pending")
            row_count = rows.count()
        if row_count:
            return self.write(name, rows)
        if self.has(name):
            # An empty partitioned write creates no files, leaving an empty directory with no success marker.
            empty_writer = (
                self.spark.range(0)
                .selectExpr("id", "id AS part")
                .write.partitionBy("part")
            )
            empty_writer.mode("overwrite").option(
                _SUCCESS_MARKER_SETTING, False
            ).parquet(self.path(name))
        return rows

    def write_csv(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write a directory of CSV files, overwriting any existing output."""
        csv_tables.write_csv(
            rows, self.path(name), partition_by, mode="overwrite", **options
        )

    def export_csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as CSV and return them read back from the exported files."""
        self.write_csv(name, rows)
        return csv_tables.read_csv(self.spark, self.path(name), rows.schema)

    def write_json(self, name: str, content: Any) -> None:
        files.write_json(self.spark, self.path(f"{name}.json"), content)

    def has_json(self, name: str) -> bool:
        return files.exists(self.spark, self.path(f"{name}.json"))

    def read_json(self, name: str) -> Any:
        return files.read_json(self.spark, self.path(f"{name}.json"))

    def report(self, job: str, **metrics: Any) -> None:
        """Log a job's final metrics and save them under ``reports/``."""
        log.info("%s: %s", job, metrics)
        self.write_json(f"reports/{job}", metrics)
