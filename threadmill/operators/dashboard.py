"""Build the dashboard dataset and its public variants, and fill in missing columns on load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.numbers import parse_number
from threadmill.functions.times import parse_iso_timestamp
from threadmill.operators.cleaning import (
    compute_engagement_cutoff,
    with_engagement_target,
)
from threadmill.operators.taxonomy import FINAL_FLAGS, SUMMARY_FLAGS

# Dashboard schema: column names and types, in output order.
DASHBOARD_COLUMNS = {
    "comment_id": "string",
    "post_id": "string",
    "post_title": "string",
    "subreddit": "string",
    "comment_body": "string",
    "score": "double",
    "high_engagement": "int",
    "topic_id": "bigint",
    "topic_label": "string",
    "topic_group": "string",
    "use_in_dashboard": "string",
    "primary_disruption_category": "string",
    "comment_primary_disruption_category": "string",
    "occupation_bucket": "string",
    "occupation_bucket_source": "string",
    "impact_severity": "int",
    "sentiment_label": "string",
    "sentiment_compound": "double",
    "comment_length_words": "int",
    "comment_length_chars": "int",
    "comment_hours_after_post": "double",
    "comment_order_within_post": "bigint",
    "depth": "int",
    "created_time_readable": "string",
    "post_created_time_readable": "string",
    "comment_created_datetime": "timestamp",
    "post_created_datetime": "timestamp",
    "comment_month": "string",
    "post_month": "string",
    **dict.fromkeys([*FINAL_FLAGS, *SUMMARY_FLAGS], "int"),
}

# Columns with user-written text or identifying information, which must not be published.
PRIVATE_COLUMNS = (
    "comment_body",
    "post_title",
    "post_selftext",
    "author",
    "post_author",
    "post_url",
    "post_permalink",
)
EXCERPT_LENGTH = 120

REMOVED_TEXT = "Comment text removed from public dataset."
# Default values for missing columns.
SENTIMENT_DEFAULTS = {"sentiment_compound": 0.0, "sentiment_label": "unknown"}
LOADING_DEFAULTS = {
    "comment_body": REMOVED_TEXT,
    "post_title": "Post title unavailable",
    "use_in_dashboard": "yes",
    **SENTIMENT_DEFAULTS,
}


def select_dashboard_columns(
    labelled_comments: DataFrame, cutoff: float | None
) -> DataFrame:
    """Select the available dashboard columns, deriving the engagement target from ``cutoff``. Keeps hidden topics."""
    enriched = _with_defaults(
        with_engagement_target(labelled_comments, cutoff), SENTIMENT_DEFAULTS
    )
    return enriched.selectExpr(
        *[column for column in DASHBOARD_COLUMNS if column in enriched.columns]
    )


def is_topic_visible() -> Column:
    """Check that a comment's topic has not been hidden by the curators."""
    return F.expr("use_in_dashboard IS NULL OR use_in_dashboard = 'yes'")


def filter_visible_topics(df: DataFrame) -> DataFrame:
    """Filter out comments whose topic has been hidden by the curators."""
    return df.filter(is_topic_visible()) if "use_in_dashboard" in df.columns else df


def comment_excerpt(length: int = EXCERPT_LENGTH) -> Column:
    """Return the first ``length`` characters of the comment, which replace the full body in public samples."""
    return F.substring("comment_body", 1, length).alias("comment_excerpt")


def validate_no_private_columns(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if it contains private columns."""
    private_cols = [
        column for column in df.columns if column.lower() in PRIVATE_COLUMNS
    ]
    if private_cols:
        raise ValueError(
            f"Refusing to publish the private column(s) {', '.join(private_cols)}"
        )
    return df


def prepare_for_display(df: DataFrame) -> DataFrame:
    """Parse column types, add defaults for missing columns and add ``display_text`` to a private or public dataset."""
    typed = df.withColumns(
        {
            name: (
                parse_iso_timestamp(F.col(name))
                if dtype == "timestamp"
                else parse_number(F.col(name)).try_cast(dtype)
            )
            for name, dtype in DASHBOARD_COLUMNS.items()
            if dtype != "string" and (name, "string") in df.dtypes
        }
    )
    if "high_engagement" not in typed.columns:
        typed = with_engagement_target(typed, compute_engagement_cutoff(typed))
    enriched = _with_defaults(typed, LOADING_DEFAULTS)
    with_text = enriched.filter(~F.col("comment_body").eqNullSafe(REMOVED_TEXT))
    use_excerpts = "comment_excerpt" in enriched.columns and with_text.isEmpty()
    return enriched.withColumn(
        "display_text", F.col("comment_excerpt" if use_excerpts else "comment_body")
    )


def _with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in df.columns
        }
    )
