"""Volume and data quality metrics for landed, combined and cleaned comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import is_blank
from threadmill.operators.cleaning import NUMBER_PARSERS, has_text
from threadmill.operators.combining import deduplicate_comments
from threadmill.operators.fetches import CLOSED_ACCOUNT

# A sketch retains 2**15 hashes: exact up to that many distinct values, with about 0.6% error above it.
SKETCH_SIZE_LOG2 = 15
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def profile_table(comments_df: DataFrame) -> DataFrame:
    """Return a one-row summary with the row, column, post and subreddit counts and the column names."""
    return comments_df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(comments_df.columns)).alias("column_count"),
        F.count_distinct("post_id").alias("unique_posts"),
        F.count_distinct("subreddit").alias("unique_subreddits"),
        F.lit(comments_df.columns).alias("column_names"),
    )


def profile_columns(landed_df: DataFrame) -> DataFrame:
    """Count null, blank and unparseable values in a single scan, returning one row per column."""

    def build_column_stats(name: str, dtype: str) -> Column:
        column = landed_df[name]
        blank = is_blank(column) if dtype == "string" else F.lit(False)
        unparseable_count = F.lit(None).cast("long")
        if name in NUMBER_PARSERS:
            unparseable_count = F.count_if(
                column.isNotNull() & ~blank & NUMBER_PARSERS[name](column).isNull()
            )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.count_if(blank).alias("blank_count"),
            unparseable_count.alias("unreadable_count"),
        )

    profile_df = landed_df.agg(
        F.array(
            *[build_column_stats(name, dtype) for name, dtype in landed_df.dtypes]
        ).alias("columns")
    )
    return profile_df.select(F.inline_outer("columns"))


def compute_collection_coverage(landed_df: DataFrame) -> DataFrame:
    """Compare each post's reported comment count with the number collected and the number that still have text."""
    # Evaluate has_text before deduplicating to keep the comment text out of the shuffle.
    return (
        deduplicate_comments(
            landed_df.filter("post_id IS NOT NULL").withColumn("has_text", has_text())
        )
        .groupBy("post_id")
        .agg(
            F.max("post_num_comments_reported").alias("reported_comments"),
            F.count("*").alias("collected_comments"),
            F.count_if("has_text").alias("scraped_comment_count"),
        )
        .selectExpr(
            "*",
            "if(reported_comments < collected_comments, 0, reported_comments - collected_comments) AS missing_comments",
            "if(reported_comments > 0, collected_comments / reported_comments, NULL) AS coverage",
        )
    )


def compute_class_balance(comments_df: DataFrame, cutoff: float | None) -> DataFrame:
    """Return a one-row summary of engagement class balance, including non-null scores and ties at ``cutoff``."""
    threshold = F.lit(cutoff).cast("double")
    return comments_df.agg(
        F.count("*").alias("comments"),
        F.count("score").alias("scored_comments"),
        threshold.alias("engagement_threshold_90p"),
        F.count_if(F.col("score") >= threshold).alias("high_comments"),
        F.count_if(F.col("score") == threshold).alias("tied_comments"),
    ).withColumn("high_engagement_rate", F.try_divide("high_comments", "comments"))


def approximate_score_quantiles(comments_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 scores, overall and per subreddit, using mergeable sketches."""
    quantiles = F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return _overall_and_by_community(
        comments_df.filter("score IS NOT NULL"),
        F.count("*").alias("scored_comments"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ],
    )


def approximate_distinct_counts(landed_df: DataFrame) -> DataFrame:
    """Estimate distinct post, comment and author counts, overall and per subreddit, without shuffling ids.

    Theta sketches depend only on the set of values, so duplicates and row order do not affect the estimates.
    """
    id_cols = {
        "approx_posts": F.col("post_id"),
        "approx_comments": F.col("comment_id"),
        "approx_authors": F.nullif(F.col("author"), F.lit(CLOSED_ACCOUNT)),
    }
    # Hash the values first, because sketches ignore empty strings.
    sketches_df = landed_df.groupBy("subreddit").agg(
        F.count("*").alias("landed_rows"),
        *[
            F.theta_sketch_agg(
                F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_SIZE_LOG2
            ).alias(name)
            for name, column in id_cols.items()
        ],
    )
    return _overall_and_by_community(
        sketches_df,
        F.sum("landed_rows").alias("landed_rows"),
        *[
            F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_SIZE_LOG2)).alias(
                name
            )
            for name in id_cols
        ],
    )


def _overall_and_by_community(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    scope = (
        F.when(F.grouping("subreddit") == 1, "all")
        .otherwise("subreddit")
        .alias("scope")
    )
    rollup_df = df.rollup("subreddit").agg(scope, *agg_exprs)
    return rollup_df.filter("scope = 'all' OR subreddit IS NOT NULL").select(
        "scope", "subreddit", *rollup_df.columns[2:]
    )
