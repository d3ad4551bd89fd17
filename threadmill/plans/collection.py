"""Collection jobs: build per-post comment files, metadata and error tables from tracker sheets and the fetch log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import fetches, tracker
from threadmill.operators.combining import RECORD_ORDER
from threadmill.operators.joins import join_group_values
from threadmill.operators.ranking import with_position
from threadmill.operators.tracker import FORUM_HOST
from threadmill.session import run_concurrently
from threadmill.sources.csv_folder import (
    get_partition_folder,
    encode_partition_value,
    read_csv_records,
    write_files,
)
from threadmill.sources.inputs import COMMENT_FILE_COLUMNS, InputTables
from threadmill.sources.scratch import materialize, scratch_cleanup
from threadmill.sources.store import TableStore

log = logging.getLogger("threadmill")

MIN_COMMENTS = 100
POST_FILES = "post_files"

COLLECTED_COLUMNS = (
    "line_id",
    "fetch_id",
    "post_id",
    "post_title",
    "post_url",
    "subreddit",
    "post_author",
    "post_score",
    "post_upvote_ratio",
    "post_num_comments_reported",
    "post_created_time_readable",
    "post_is_self",
    "post_selftext",
    "post_permalink",
    "tracker_title",
    "tracker_subreddit",
    "tracker_comments_numeric",
    "comments_saved",
)
METADATA_EXTRAS = (
    "post_created_utc",
    "post_approx_upvotes",
    "post_approx_downvotes",
    "saved_file",
)


def write_post_files(comments: DataFrame, posts: DataFrame, store: TableStore) -> int:
    """Write each post's comments as CSV in listing order and return the number of comments written.

    Very large posts span several part files, posts without comments get a header-only file, and null IDs are skipped.
    """
    # A post may be tracked under two URLs, so keep only the latest fetch for each file.
    latest_posts = fetches.latest_attempt(
        posts.dropna(subset="file_name"), "post_id", "file_name"
    )
    file_names = latest_posts.select(
        "fetch_id", encode_partition_value(F.col("file_name")).alias("file_name")
    )
    # Use a fixed partition count instead of sizing by bytes, since file creation costs more than writing the data.
    num_partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    sort_columns = ["file_name", "listing_id"]
    partitioned = join_group_values(
        comments, file_names, ["fetch_id"]
    ).repartitionByRange(num_partitions, *sort_columns)
    sorted_comments = partitioned.sortWithinPartitions(*sort_columns).select(
        "file_name", *COMMENT_FILE_COLUMNS
    )
    store.write_csv(POST_FILES, sorted_comments, partition_by=["file_name"])

    written_count, min_comments_saved = latest_posts.agg(
        F.sum("comments_saved"), F.min("comments_saved")
    ).first()
    if min_comments_saved == 0:
        path = F.concat(
            get_partition_folder(F.col("file_name")), F.lit("/header.csv")
        ).alias("path")
        header = F.lit(",".join(COMMENT_FILE_COLUMNS) + "\n").alias("content")
        write_files(
            latest_posts.filter("comments_saved = 0").select(path, header),
            store.path(POST_FILES),
        )
    return written_count or 0


def tracker_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tracker_dir: str | None = None,
    host: str = FORUM_HOST,
) -> DataFrame:
    """Combine manually maintained tracker sheets into one table of posts on ``host``, with numeric comment counts.

    Sheets are read from the CSV files in ``tracker_dir`` if set, otherwise from the ``tracker_rows`` table.
    Sheets without a URL column are recorded in ``tracker_errors``.
    """
    if tracker_dir:
        records = materialize(read_csv_records(spark, tracker_dir), "tracker-lines")
        lines = with_position(records, [], RECORD_ORDER, "line_id").withColumnRenamed(
            "source_file", "sheet"
        )
    else:
        lines = InputTables(spark, data_dir).read(
            "tracker_rows", needs=["line_id", "sheet", "cells"]
        )
    headers = materialize(tracker.sheet_headers(lines), "sheet-headers")
    store = TableStore(spark, output_dir)
    if error_count := store.write_unless_empty(
        "tracker_errors", tracker.sheet_errors(headers)
    ).count():
        log.error(
            "%d tracker sheet(s) have no url column; see %s",
            error_count,
            store.path("tracker_errors"),
        )
    return tracker.tracked_posts(lines, headers, host)


@scratch_cleanup()
def collect_tracked_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tracker_dir: str | None = None,
    host: str = FORUM_HOST,
    min_comments: int = MIN_COMMENTS,
) -> DataFrame:
    """Save the latest successful fetch of each high-volume tracked post; return one row per matching tracker line.

    Writes each post's comments as CSV under ``post_files/file_name=<name>/``, and the tables
    ``post_metadata``, ``collected_comments`` and ``fetch_errors``, the last two only if non-empty.
    Comments from a fetch that has no post ID, or was superseded by a fetch under another URL, appear only in
    ``collected_comments``; the run report counts them.
    """
    inputs = InputTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    tracked = tracker_cleanup(spark, data_dir, store.root, tracker_dir, host)
    selected = materialize(fetches.busy_posts(tracked, min_comments), "selected-posts")
    attempts = inputs.read("fetched_posts")
    listings = inputs.read("fetched_comments")
    posts = materialize(
        fetches.latest_answers(
            selected, fetches.answered_posts(attempts, host), listings
        ),
        "answers",
    )

    def write_comments() -> dict[str, int]:
        total_count = posts.agg(F.sum("comments_saved")).first()[0] or 0
        comments = fetches.comment_rows(posts, listings, "fetch_id", "listing_id")
        csv_count = write_post_files(
            store.write_unless_empty("collected_comments", comments, total_count),
            posts,
            store,
        )
        return {
            "comments": total_count,
            "comments_in_files": csv_count,
            "comments_in_no_file": total_count - csv_count,
        }

    def write_metadata() -> tuple[DataFrame, int]:
        output_path = F.concat(
            F.lit(f"{store.path(POST_FILES)}/"),
            get_partition_folder(F.col("file_name")),
        )
        posts_with_path = posts.withColumn("saved_file", output_path)
        joined = join_group_values(
            selected.withColumnRenamed("url", "post_url"), posts_with_path, ["post_url"]
        )
        return store.write_counted(
            "post_metadata", joined.selectExpr(*COLLECTED_COLUMNS, *METADATA_EXTRAS)
        )

    def write_errors() -> int:
        return store.write_unless_empty(
            "fetch_errors", fetches.fetch_errors(selected, attempts)
        ).count()

    comment_counts, (metadata, post_count), error_count = run_concurrently(
        spark, [write_comments, write_metadata, write_errors]
    )
    store.report("collection", posts=post_count, **comment_counts, errors=error_count)
    return metadata.selectExpr(*COLLECTED_COLUMNS)


def fetch_error_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tracker_dir: str | None = None,
    host: str = FORUM_HOST,
    min_comments: int = MIN_COMMENTS,
) -> DataFrame:
    """List high-volume tracked posts with no successful fetch, for retry; write ``fetch_errors`` if non-empty."""
    store = TableStore(spark, output_dir)
    selected = fetches.busy_posts(
        tracker_cleanup(spark, data_dir, store.root, tracker_dir, host), min_comments
    )
    errors = fetches.fetch_errors(
        selected, InputTables(spark, data_dir).read("fetched_posts")
    )
    return store.write_unless_empty("fetch_errors", errors)


def flatten_fetched_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten fetched comments into the comment file schema, including each post's metadata."""
    inputs = InputTables(spark, data_dir)
    posts = fetches.answered_posts(inputs.read("fetched_posts"))
    return fetches.comment_rows(posts, inputs.read("fetched_comments"), "listing_id")


def post_vote_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fetched post's upvotes and downvotes from its net score and upvote ratio."""
    return fetches.answered_posts(
        InputTables(spark, data_dir).read("fetched_posts")
    ).selectExpr(
        "fetch_id",
        "post_id",
        "post_score AS score",
        "post_upvote_ratio AS upvote_ratio",
        "post_approx_upvotes",
        "post_approx_downvotes",
    )


def post_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each fetched post's file name from its ID, community and title."""
    posts = fetches.answered_posts(InputTables(spark, data_dir).read("fetched_posts"))
    return posts.filter("post_id IS NOT NULL").select(
        "fetch_id", "post_id", "subreddit_slug", "title_slug", "file_name"
    )
