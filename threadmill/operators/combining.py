"""Combine per-post files into a single table of deduplicated comments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from threadmill.functions.numbers import parse_number
from threadmill.functions.text import row_digest
from threadmill.operators.joins import join_group_values
from threadmill.operators.ranking import first_row_per_group, with_position
from threadmill.sources.inputs import COMMENT_FILE_COLUMNS, SCHEMAS
from threadmill.sources.scratch import materialize

COMMENT_KEY = ("post_id", "comment_id")
# Deduplication keeps the first row in this order, so the result does not depend on arrival time.
LANDING_ORDER = ("source_file", "row_id")
# The equivalent order for records read directly from the source files.
RECORD_ORDER = ("source_file", "part", "position")


def deduplicate_comments(landed: DataFrame) -> DataFrame:
    """Deduplicate by post and comment id, keeping the first row from the file whose name sorts first."""
    return first_row_per_group(landed, COMMENT_KEY, LANDING_ORDER)


def get_file_headers(records: DataFrame) -> DataFrame:
    """Return the header (first record) of each physical file read by ``read_csv_records``."""
    headers = first_row_per_group(records, ["part"], ["position"])
    return headers.selectExpr("part", "position AS header_position", "cells AS header")


def align_records(
    records: DataFrame, headers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map fields to columns using each file's header.

    Returns the well-formed records, with the standard columns plus any extra columns found in any file,
    and the malformed records, whose field count does not match their header.
    """
    data = join_group_values(records, headers, ["part"]).filter(
        "position > header_position"
    )
    header_names = headers.select(F.explode("header").alias("name")).dropna().distinct()
    extra_cols = sorted(
        {row.name for row in header_names.collect()} - set(COMMENT_FILE_COLUMNS)
    )
    lineage_cols = [*RECORD_ORDER, "landed_at"]
    fields = [
        F.get("cells", (F.array_position("header", name) - 1).cast("int")).alias(column)
        for name, column in _resolve_column_names(
            [*COMMENT_FILE_COLUMNS, *extra_cols], lineage_cols
        ).items()
    ]
    well_formed = data.filter("size(cells) = size(header)").select(
        *fields, *lineage_cols
    )
    malformed = data.filter("size(cells) != size(header)").selectExpr(
        "source_file",
        "position",
        "record",
        "size(cells) AS fields",
        "size(header) AS expected_fields",
    )
    return well_formed, malformed


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate the well-formed records from ``align_records`` in the same way as ``deduplicate_comments``."""
    return first_row_per_group(records, COMMENT_KEY, RECORD_ORDER)


def to_landed_rows(records: DataFrame) -> DataFrame:
    """Convert well-formed records from ``align_records`` to the landing schema, numbered from 1 in file order."""
    schema = StructType.fromDDL(SCHEMAS["raw_comments"])
    numeric_cols = {
        name: parse_number(F.col(name)).try_cast(schema[name].dataType)
        for name in COMMENT_FILE_COLUMNS
        if isinstance(schema[name].dataType, NumericType)
    }
    typed = records.select(
        *COMMENT_FILE_COLUMNS, *RECORD_ORDER, "landed_at"
    ).withColumns(numeric_cols)
    return with_position(typed, [], RECORD_ORDER, "row_id").select(*schema.names)


def get_new_rows(incoming: DataFrame, landed: DataFrame) -> DataFrame:
    """Return rows from ``to_landed_rows`` not yet landed from the same file, numbered after the highest ``row_id``."""
    digest = row_digest("source_file", *COMMENT_FILE_COLUMNS)
    new_rows = incoming.join(
        landed.select(digest.alias("_landed")).distinct(),
        digest == F.col("_landed"),
        "left_anti",
    )
    numbered = with_position(
        materialize(new_rows, "new-rows"), [], ["row_id"], "_number"
    )
    max_row_id = landed.agg(F.max("row_id")).first()[0] or 0
    return numbered.withColumn("row_id", F.col("_number") + max_row_id).select(
        *incoming.columns
    )


def count_duplicates_by_file(landed: DataFrame) -> DataFrame:
    """Count the landed, redelivered, duplicate and kept rows for each source file."""
    deliveries = landed.groupBy(*COMMENT_KEY, *LANDING_ORDER).agg(
        F.count("*").alias("deliveries")
    )
    counts = deliveries.selectExpr(
        "source_file", "deliveries", "1 AS distinct_row", "0 AS kept"
    )
    deduplicated = landed.groupBy(*COMMENT_KEY).agg(
        F.min("source_file").alias("source_file")
    )
    return (
        counts.unionByName(
            deduplicated.selectExpr(
                "source_file", "0 AS deliveries", "0 AS distinct_row", "1 AS kept"
            )
        )
        .groupBy("source_file")
        .agg(
            F.expr("sum(deliveries) AS rows_landed"),
            F.expr("sum(deliveries - distinct_row) AS rows_redelivered"),
            F.expr("sum(distinct_row - kept) AS rows_duplicate"),
            F.expr("sum(kept) AS rows_kept"),
        )
    )


def _resolve_column_names(
    header_names: Iterable[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map headers to unique column names, appending underscores on collision. Spark names are case-insensitive."""
    used_names = set(reserved)
    columns = {}
    for name in header_names:
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns[name] = column
    return columns
