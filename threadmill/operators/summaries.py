"""Aggregate metrics for the dashboard dataset.

The ``within`` parameter lists extra grouping columns, such as the view id, whose values are summarised separately.
Inputs may be individual comments or weighted rows from ``build_frequency_table``. Plain windows are only
used on aggregates by curated label or by month, which stay small at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.text import display_name
from threadmill.operators.quantiles import row_weight, with_median_score
from threadmill.operators.ranking import with_summary_rank

CATEGORY = "primary_disruption_category"
OCCUPATION = "occupation_bucket"
FACETS = ("subreddit", "topic_group", CATEGORY, OCCUPATION)
TOPIC_KEYS = ("topic_id", "topic_label", "topic_group")
METRIC_INPUT_COLUMNS = ("score", "high_engagement", "impact_severity")

# Bucket label -> inclusive lower bound, for hours since the post and for thread depth.
HOURS_BUCKETS = {
    "48+": 48,
    "12-48": 12,
    "3-12": 3,
    "1-3": 1,
    "0-1": 0,
    "before": float("-inf"),
}
DEPTH_BUCKETS = {"3+": 3, "2": 2, "1": 1, "0": 0}


def summarise(rows: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute the comment count, mean score, engagement rate, mean severity and ``extra_aggs`` per group."""
    return rows.groupBy(*keys).agg(
        F.sum(row_weight(rows)).alias("comments"),
        mean(rows, "score").alias("avg_score"),
        mean(rows, "high_engagement").alias("high_engagement_rate"),
        mean(rows, "impact_severity").alias("avg_severity"),
        *extra_aggs,
    )


def mean(rows: DataFrame, column: str) -> Column:
    """Return an aggregate expression for the mean of a column's non-null values, weighted by ``row_weight``."""
    weight = row_weight(rows)
    return F.sum(F.col(column) * weight) / F.sum(
        F.when(F.col(column).isNotNull(), weight)
    )


def label_rank(metric: str, label: str, within: Sequence[str] = ()) -> Column:
    """Rank curated labels by descending ``metric``. Their cardinality stays low at any data size."""
    return F.row_number().over(
        Window.partitionBy(*within).orderBy(F.desc(metric), label)
    )


def summarise_by_label(rows: DataFrame, label: str) -> DataFrame:
    """Summarise by category or occupation and rank by volume."""
    return summarise(rows.dropna(subset=label), [label]).withColumn(
        "volume_rank", label_rank("comments", label)
    )


def summarise_by_community(rows: DataFrame) -> DataFrame:
    """Summarise by community, including the distinct post count, and rank by volume."""
    summary = summarise(
        rows.dropna(subset="subreddit"),
        ["subreddit"],
        F.count_distinct("post_id").alias("posts"),
    )
    return with_summary_rank(
        summary, [], [-F.col("comments"), "subreddit"], "volume_rank"
    )


def summarise_by_topic(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Summarise labelled topics, including median score and mean sentiment (if available), and rank by volume."""
    labelled = rows.dropna(subset=list(TOPIC_KEYS))
    sentiment = (
        {"avg_sentiment": mean(rows, "sentiment_compound")}
        if "sentiment_compound" in rows.columns
        else {}
    )
    summary = summarise(
        labelled,
        [*within, *TOPIC_KEYS],
        *[value.alias(name) for name, value in sentiment.items()],
    )
    return with_median_score(summary, labelled, [*within, "topic_id"]).select(
        *summary.drop(*sentiment).columns,
        "median_score",
        *sentiment,
        label_rank("comments", "topic_id", within).alias("volume_rank"),
    )


def get_facet_options(rows: DataFrame) -> DataFrame:
    """Return each filter's options with their display names and sort positions, plus the severity range."""
    options = (
        rows.unpivot([], list(FACETS), "facet", "option_value").dropna().distinct()
    )
    value = F.col("option_value")
    return with_summary_rank(
        options, ["facet"], ["option_value"], "list_position"
    ).select(
        "facet",
        "option_value",
        F.when(F.col("facet").isin(CATEGORY, OCCUPATION), display_name(value))
        .otherwise(value)
        .alias("display_name"),
        "list_position",
        rows.agg(F.min("impact_severity")).scalar().alias("severity_min"),
        rows.agg(F.max("impact_severity")).scalar().alias("severity_max"),
    )


def compute_monthly_trends(rows: DataFrame) -> DataFrame:
    """Compute each category's share of monthly comments and its change in count from the previous calendar month."""
    summary = summarise(
        rows.dropna(subset="comment_month"), ["comment_month", CATEGORY]
    )
    month_index = F.expr(
        "int(substr(comment_month, 1, 4)) * 12 + int(substr(comment_month, 6, 2))"
    )
    previous_count = F.sum("comments").over(
        Window.partitionBy(CATEGORY).orderBy("month").rangeBetween(-1, -1)
    )
    is_after_first_month = F.col("month") > F.min("month").over(Window.partitionBy())
    return summary.withColumn("month", month_index).select(
        "comment_month",
        CATEGORY,
        "comments",
        F.expr(
            "comments / sum(comments) OVER (PARTITION BY comment_month) AS share_of_month"
        ),
        "high_engagement_rate",
        "avg_severity",
        F.when(
            is_after_first_month,
            F.col("comments") - F.coalesce(previous_count, F.lit(0)),
        ).alias("comments_change"),
    )


def summarise_occupation_by_category(rows: DataFrame) -> DataFrame:
    """Compute each category's share of an occupation's comments and its lift over the category's overall share."""
    share = f"comments / sum(comments) OVER (PARTITION BY {OCCUPATION})"
    overall_share = (
        f"sum(comments) OVER (PARTITION BY {CATEGORY}) / sum(comments) OVER ()"
    )
    return summarise(rows, [OCCUPATION, CATEGORY]).selectExpr(
        "*", f"{share} AS share_of_occupation", f"({share}) / ({overall_share}) AS lift"
    )


def summarise_by_timing(comments: DataFrame) -> DataFrame:
    """Summarise engagement and scores, bucketed by hours since the post and thread depth."""
    buckets = {
        "hours_band": _bucketise("comment_hours_after_post", HOURS_BUCKETS),
        "depth_band": _bucketise("depth", DEPTH_BUCKETS),
    }
    bucketed = comments.withColumns(buckets)
    summary = bucketed.groupBy(*buckets).agg(
        F.expr("count(*) AS comments"),
        F.expr("avg(high_engagement) AS high_engagement_rate"),
        F.expr("avg(score) AS avg_score"),
    )
    return with_median_score(summary, bucketed, list(buckets))


def _bucketise(column: str, lower_bounds: dict[str, float]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col(column) >= bound, bucket)
            for bucket, bound in lower_bounds.items()
        ],
        F.lit("unknown"),
    )
