"""Clean combined comments for analysis: parse types and add timing, length and engagement target columns.

Features with a missing input column are skipped, because older exports lack some columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.numbers import as_flag, parse_number
from threadmill.functions.text import has_min_words, is_one_of, word_count
from threadmill.functions.times import epoch_to_timestamp, parse_epoch, utc_month
from threadmill.operators import joins
from threadmill.operators.combining import LANDING_ORDER, deduplicate_comments
from threadmill.operators.quantiles import exact_quantile
from threadmill.operators.ranking import (
    first_row_per_group,
    asc_nulls_last_keys,
    with_position,
)

MIN_WORDS = 3
ENGAGEMENT_QUANTILE = 0.9
# Sampled row count at which an id is treated as a hot key. The sample is sized so that a key with
# HOT_KEY_ROWS rows is expected to reach this count.
HOT_ID_SAMPLE_COUNT = 100

# Placeholder bodies for missing and deleted text, matched case-insensitively.
EMPTY_TEXT_VALUES = ("", "nan")
DELETED_MARKERS = ("[deleted]", "[removed]")

# Parsers for numeric columns that are ingested as strings.
NUMBER_PARSERS = {
    "score": parse_number,
    "created_utc": parse_epoch,
    "post_created_utc": parse_epoch,
}


def with_parsed_numbers(comments: DataFrame) -> DataFrame:
    """Parse scores and epoch times as doubles; unparseable values become null."""
    return comments.withColumns(
        {
            column: parse(F.col(column))
            for column, parse in NUMBER_PARSERS.items()
            if column in comments.columns
        }
    )


def has_text() -> Column:
    """Check that the body is not a placeholder for missing or deleted text."""
    return ~is_one_of(F.col("comment_body"), EMPTY_TEXT_VALUES + DELETED_MARKERS)


def prepare_comments_with_text(combined: DataFrame) -> DataFrame:
    """Filter to comments with text, parse numeric columns, and add timestamps and minutes since the post."""
    return _with_typed_values(
        combined.filter(has_text()) if "comment_body" in combined.columns else combined
    )


def clean_comments(
    comments: DataFrame,
    min_words: int = MIN_WORDS,
    order_by: Sequence[str] = LANDING_ORDER,
) -> DataFrame:
    """Drop null ids and comments under ``min_words`` words, deduplicate, and add length and timing features.

    Keeps the first valid row per comment id, ordered by ``order_by``.
    """
    deduplicated = first_row_per_group(
        comments.filter(_is_valid_comment(min_words)), ["comment_id"], order_by
    )
    return _with_timing(_with_lengths(deduplicated))


def repartition_by_comment_id(landed: DataFrame) -> DataFrame:
    """Drop null comment ids and repartition by id so that deduplication and cleaning share one shuffle.

    Skips the repartition if any id is a hot key, so each step can drop duplicates map-side before its own shuffle.
    """
    df = landed.filter(F.col("comment_id").isNotNull())
    sample = df.select("comment_id").sample(
        min(HOT_ID_SAMPLE_COUNT / joins.HOT_KEY_ROWS, 1.0), seed=0
    )
    max_count = sample.groupBy("comment_id").count().agg(F.max("count")).first()[0] or 0
    return (
        df.repartition("comment_id")
        if max_count < min(HOT_ID_SAMPLE_COUNT, joins.HOT_KEY_ROWS)
        else df
    )


def clean_comments_without_text(
    landed: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Build the ``clean_comments`` rows directly from landed rows, for jobs that do not need the body.

    The body is validated and measured during the scan, then dropped to keep it out of both shuffles.
    """
    flagged = _with_lengths(landed).withColumn(
        "_usable", has_text() & _is_valid_comment(min_words)
    )
    valid = (
        deduplicate_comments(flagged.drop("comment_body"))
        .filter("_usable")
        .drop("_usable")
    )
    return _with_timing(
        _with_typed_values(first_row_per_group(valid, ["comment_id"], LANDING_ORDER))
    )


def with_thread_position(
    comments: DataFrame,
    thread_size: bool = False,
    order_by: Sequence[str] = LANDING_ORDER,
) -> DataFrame:
    """Add ``comment_order_within_post`` and optionally ``scraped_comment_count``; both are null for a null post id.

    Timestamp ties are broken by ``order_by``. Scans ``comments`` more than once, so it should be materialized.
    """
    if "post_id" not in comments.columns:
        return comments
    has_time = "created_utc" in comments.columns
    order_by = [
        *(asc_nulls_last_keys(F.col("created_utc")) if has_time else []),
        *order_by,
    ]
    output_cols = [
        "comment_order_within_post",
        *(["scraped_comment_count"] if thread_size else []),
    ]
    numbered = with_position(
        comments.drop(*output_cols), ["post_id"], order_by, *output_cols
    )
    numbered = numbered.withColumns(
        {name: F.expr(f"if(post_id IS NULL, NULL, {name})") for name in output_cols}
    )
    return numbered if has_time else numbered.drop("comment_order_within_post")


def compute_engagement_cutoff(comments: DataFrame) -> float | None:
    """Return the 90th percentile score, or None if there are no scores."""
    return (
        exact_quantile(comments, "score", ENGAGEMENT_QUANTILE)
        if "score" in comments.columns
        else None
    )


def with_engagement_target(comments: DataFrame, cutoff: float | None) -> DataFrame:
    """Add ``high_engagement`` and ``engagement_threshold_90p``. Null scores are never flagged as high engagement."""
    if "score" not in comments.columns:
        return comments
    threshold = F.lit(cutoff).cast("double")
    return comments.withColumns(
        {
            "high_engagement": as_flag(F.col("score") >= threshold),
            "engagement_threshold_90p": threshold,
        }
    )


def sort_comments(comments: DataFrame) -> DataFrame:
    """Sort comments by subreddit, post and time, with nulls last."""
    keys = ["subreddit", "post_created_utc", "post_id", "created_utc", *LANDING_ORDER]
    return comments.orderBy(
        *[F.asc_nulls_last(key) for key in keys if key in comments.columns]
    )


def get_dropped_comments(landed: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return the distinct landed rows that cleaning drops, each with the first applicable ``reason``."""
    body = F.col("comment_body")
    drop_reason = (
        F.when(body.isNull() | is_one_of(body, EMPTY_TEXT_VALUES), "no_text")
        .when(is_one_of(body, DELETED_MARKERS), "deleted")
        .when(F.col("comment_id").isNull(), "no_id")
        .when(~has_min_words(body, min_words), "too_short")
    )
    # Deduplicate without the body so that the text is shuffled only once, when the reasons are joined back.
    deduplicated = deduplicate_comments(
        landed.select(
            "post_id", "comment_id", *LANDING_ORDER, drop_reason.alias("fault")
        )
    )
    valid = first_row_per_group(
        deduplicated.filter("fault IS NULL"), ["comment_id"], LANDING_ORDER
    )
    reasons = deduplicated.selectExpr(
        "row_id", "coalesce(fault, 'duplicate_id') AS reason"
    )
    return (
        first_row_per_group(landed, ["row_id"], ["source_file"])
        .join(valid.select("row_id"), "row_id", "left_anti")
        .join(reasons, "row_id", "left")
        .fillna({"reason": "duplicate_in_post"})
    )


def _is_valid_comment(min_words: int) -> Column:
    return F.col("comment_id").isNotNull() & has_min_words(
        F.col("comment_body"), min_words
    )


def _with_lengths(comments: DataFrame) -> DataFrame:
    body = F.col("comment_body")
    return comments.withColumns(
        {
            "comment_length_words": word_count(body),
            "comment_length_chars": F.length(body),
        }
    )


def _with_typed_values(comments: DataFrame) -> DataFrame:
    return _with_available_features(
        with_parsed_numbers(comments),
        post_created_datetime=(
            epoch_to_timestamp(F.col("post_created_utc")),
            "post_created_utc",
        ),
        comment_created_datetime=(
            epoch_to_timestamp(F.col("created_utc")),
            "created_utc",
        ),
        comment_minutes_after_post=(
            F.expr("(created_utc - post_created_utc) / 60"),
            "created_utc",
            "post_created_utc",
        ),
    )


def _with_timing(comments: DataFrame) -> DataFrame:
    return _with_available_features(
        comments,
        comment_hours_after_post=(
            F.expr("(created_utc - post_created_utc) / 3600"),
            "created_utc",
            "post_created_utc",
        ),
        comment_month=(utc_month(F.col("created_utc")), "created_utc"),
        post_month=(utc_month(F.col("post_created_utc")), "post_created_utc"),
    )


def _with_available_features(
    comments: DataFrame, **features: tuple[Column, *tuple[str, ...]]
) -> DataFrame:
    """Add each feature, given as ``(expression, *input_columns)``, if all of its input columns exist."""
    available = set(comments.columns)
    return comments.withColumns(
        {
            name: expr
            for name, (expr, *inputs) in features.items()
            if available >= set(inputs)
        }
    )
