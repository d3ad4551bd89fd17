"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.sources import files
from threadmill.sources.store import require_columns

# The columns of a per-post comment file, in file order.
COMMENT_FILE_COLUMNS = (
    "post_id",
    "post_title",
    "post_url",
    "subreddit",
    "post_created_utc",
    "post_created_time_readable",
    "post_score",
    "post_upvote_ratio",
    "post_num_comments_reported",
    "comment_id",
    "comment_body",
    "author",
    "score",
    "created_utc",
    "created_time_readable",
    "parent_id",
    "link_id",
    "is_submitter",
    "edited",
    "depth",
    "controversiality",
)

# Schemas of the tables that can also be read as file streams.
SCHEMAS = {
    "raw_comments": """
        row_id bigint, source_file string, landed_at timestamp, post_id string, post_title string,
        post_url string, subreddit string, post_created_utc string, post_created_time_readable string,
        post_score double, post_upvote_ratio double, post_num_comments_reported bigint, comment_id string,
        comment_body string, author string, score string, created_utc string, created_time_readable string,
        parent_id string, link_id string, is_submitter string, edited string, depth int, controversiality int
    """,
    "fetched_posts": """
        fetch_id bigint, url string, fetched_at timestamp, error string, post_id string, title string,
        subreddit string, author string, score bigint, upvote_ratio double, num_comments bigint,
        created_utc double, is_self boolean, selftext string, permalink string
    """,
    "comment_vectors": "comment_id string, embedding array<float>",
}


class InputTables:
    """Reader for a directory of input tables, each stored as a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def read(self, name: str, needs: Iterable[str] = ()) -> DataFrame:
        """Read a table and validate that it has the columns in ``needs``."""
        if not self.has(name):
            raise FileNotFoundError(
                f"Input table {name} not found at {self.path(name)}"
            )
        return require_columns(self.spark.read.parquet(self.path(name)), needs, name)

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its declared schema if it has no data files."""
        has_data = any(
            not child.startswith("_")
            for child in files.list_child_names(self.spark, self.path(name))
        )
        return (
            self.read(name)
            if has_data
            else create_local_dataframe(self.spark, [], SCHEMAS[name])
        )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few in-memory rows, such as model coefficients."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
