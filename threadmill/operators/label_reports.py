"""Reports on label distributions and label sources.

Window functions run over per-label aggregates, whose size is bounded by the number of targets in the rule packs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.labelling import with_keyword_labels, with_weak_labels
from threadmill.operators.rules import Rules
from threadmill.operators.taxonomy import THEMES


def compute_distributions(
    labelled_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute each label's comment count and share, ranked by descending count (severity by ascending level)."""
    counts_df = (
        labelled_df.select(*[F.col(name).cast("string") for name in dimensions])
        .unpivot([], list(dimensions), "dimension", "label")
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("comments"))
    )
    dimension_window = Window.partitionBy("dimension")
    rank_window = dimension_window.orderBy(
        F.expr("if(dimension = 'impact_severity', 0, -comments)"), "label"
    )
    return counts_df.withColumns(
        {
            "share": F.col("comments") / F.sum("comments").over(dimension_window),
            "list_position": F.row_number().over(rank_window),
        }
    )


def collect_label_counts(
    labelled_df: DataFrame, dimensions: Sequence[str], top: int | None = None
) -> dict[str, dict[str, int]]:
    """Collect ``compute_distributions`` counts for a run report, optionally only the ``top`` labels per dimension."""
    distributions_df = compute_distributions(labelled_df, dimensions)
    counts: dict[str, dict[str, int]] = {name: {} for name in dimensions}
    top_labels_df = (
        distributions_df.filter(F.col("list_position") <= top)
        if top
        else distributions_df
    )
    for row in sorted(top_labels_df.collect(), key=lambda row: row.list_position):
        counts[row.dimension][row.label] = row.comments
    return counts


def audit_title_fallback(labelled_df: DataFrame) -> DataFrame:
    """Report each category's use of the post-title fallback and the largest contribution from a single post."""
    post_counts_df = labelled_df.groupBy("primary_disruption_category", "post_id").agg(
        F.count("*").alias("comments"),
        F.expr("count_if(label_source = 'post_title_fallback') AS fallback"),
    )
    return post_counts_df.groupBy("primary_disruption_category").agg(
        F.expr("sum(comments) AS comments"),
        F.expr("sum(comments - fallback) AS from_comment"),
        F.expr("sum(fallback) AS from_fallback"),
        F.expr("sum(fallback) / sum(comments) AS fallback_share"),
        F.expr("count_if(post_id IS NOT NULL AND fallback > 0) AS fallback_posts"),
        F.expr("max(if(post_id IS NULL, 0, fallback)) AS largest_post_fallback"),
    )


def compare_rule_packs(comments_df: DataFrame, rules: Rules) -> DataFrame:
    """Cross-tabulate the labels from the substring rules against those from the pattern rules."""
    keyword_labels_df = with_keyword_labels(comments_df, rules).withColumnsRenamed(
        {
            "primary_disruption_category": "keyword_category",
            "occupation_bucket": "keyword_occupation",
        }
    )
    label_pairs_df = with_weak_labels(keyword_labels_df, rules).selectExpr(
        """stack(2, 'category', keyword_category, primary_disruption_category,
                    'occupation', keyword_occupation, occupation_bucket) AS (dimension, keyword_label, weak_label)"""
    )
    counts_df = label_pairs_df.groupBy("dimension", "keyword_label", "weak_label").agg(
        F.count("*").alias("comments")
    )
    keyword_label_total = F.sum("comments").over(
        Window.partitionBy("dimension", "keyword_label")
    )
    return counts_df.withColumn(
        "share_of_keyword_label", F.col("comments") / keyword_label_total
    )


def compute_theme_cooccurrence(labelled_df: DataFrame) -> DataFrame:
    """Compute the individual comment counts, co-occurrence count and lift for each pair of themes."""
    pairs_sql = ", ".join(
        f"""struct('{a}' AS theme_a, '{b}' AS theme_b,
                   coalesce(sum(n * comment_{a}_flag), 0) AS comments_a,
                   coalesce(sum(n * comment_{b}_flag), 0) AS comments_b,
                   coalesce(sum(n * comment_{a}_flag * comment_{b}_flag), 0) AS comments_both)"""
        for a, b in combinations(sorted(THEMES), 2)
    )
    flag_counts_df = labelled_df.groupBy(
        *[f"comment_{theme}_flag" for theme in THEMES]
    ).agg(F.count("*").alias("n"))
    return (
        flag_counts_df.selectExpr(
            "double(sum(n)) AS total", f"array({pairs_sql}) AS pairs"
        )
        .selectExpr("total", "inline_outer(pairs)")
        .withColumn(
            "lift",
            F.expr(
                "try_divide(comments_both * total, double(comments_a) * comments_b)"
            ),
        )
        .drop("total")
    )


def summarise_sentiment_by_severity(labelled_df: DataFrame) -> DataFrame:
    """Aggregate comment counts, mean sentiment and high-engagement rate by severity and sentiment label."""
    return labelled_df.groupBy("impact_severity", "sentiment_label").agg(
        F.count("*").alias("comments"),
        F.expr(
            "count(*) / sum(count(*)) OVER (PARTITION BY impact_severity) AS share_of_severity"
        ),
        F.avg("sentiment_compound").alias("avg_sentiment"),
        F.avg("high_engagement").alias("high_engagement_rate"),
    )
