"""Read and write CSV tables with UTF-8 encoding, a header row, doubled-quote escaping and multiline fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Multiline CSV files are not splittable across tasks, so cap their size.
MAX_RECORDS_PER_FILE = 500_000


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    compression: str = "none",
) -> None:
    """Write a directory of CSV files, serializing arrays as JSON. ``read_csv`` supports any ``compression``."""
    rows = rows.withColumns(
        {
            name: F.to_json(name)
            for name, dtype in rows.dtypes
            if dtype.startswith("array")
        }
    )
    # Without quoteAll, a lone carriage return would be written unquoted and read as a record terminator.
    writer = rows.write.mode(mode).options(
        **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(
        path, compression=compression
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with or without a byte-order mark. Only empty fields are read as null.

    Without a schema, column names come from the header and all columns are strings.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True)
    return (reader if schema is None else reader.schema(schema)).csv(path)
