"""Labelling jobs for sentiment, themes, occupations and severity, plus audits of the labelling rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import row_digest
from threadmill.operators import label_reports, taxonomy
from threadmill.operators.combining import COMMENT_KEY
from threadmill.operators.labelling import (
    LABEL_RESULT_COLUMNS,
    WEAK_LABEL_COLUMNS,
    with_keyword_labels,
    with_weak_labels,
)
from threadmill.operators.refetching import landed_copies
from threadmill.operators.rules import Rules, compute_rule_coverage
from threadmill.operators.sentiment import SENTIMENT_COLUMNS, with_sentiment
from threadmill.operators.summaries import CATEGORY, OCCUPATION
from threadmill.plans.cleaning import with_position_and_target, write_clean
from threadmill.plans.combining import (
    current_comments,
    latest_combined,
    update_current_comments,
)
from threadmill.plans.workspace import CLEAN, LABELS, SENTIMENT, Workspace
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.scratch import materialize, scratch_cleanup
from threadmill.sources.store import TableStore

STORED_LABEL_COLUMNS = (*COMMENT_KEY, "text_digest", *WEAK_LABEL_COLUMNS)


def write_sentiment(
    clean: DataFrame, lexicon: DataFrame, store: TableStore
) -> DataFrame:
    """Write the ``sentiment`` table and report its label distribution."""
    scored_df = store.write(SENTIMENT, with_sentiment(clean, lexicon))
    store.report(
        SENTIMENT, **label_reports.collect_label_counts(scored_df, ["sentiment_label"])
    )
    return scored_df


def write_labels(comments: DataFrame, rules: Rules, store: TableStore) -> DataFrame:
    """Write the ``labels`` table and report its category, occupation and severity distributions."""
    labelled_df = store.write(
        LABELS, with_weak_labels(comments, rules, titles=comments)
    )
    store.report(
        LABELS,
        **label_reports.collect_label_counts(
            labelled_df, [CATEGORY, OCCUPATION, "impact_severity"]
        ),
    )
    return labelled_df


def renew_labels(labels: KeyedTable, comments: DataFrame, rules: Rules) -> None:
    """Upsert labels for ``comments`` that are new or were labelled with different text or rules.

    Each label row stores a digest of its text and rule version, so no changes are missed if the job
    is interrupted between updating comments and updating labels.
    """
    digest = row_digest("comment_body", "post_title", F.lit(rules.patterns.version))
    pending_df = comments.withColumn("text_digest", digest)
    if labels.exists():
        pending_df = pending_df.join(
            labels.read(), [*COMMENT_KEY, "text_digest"], "left_anti"
        )
    labels.upsert(with_weak_labels(pending_df, rules).selectExpr(*STORED_LABEL_COLUMNS))


@scratch_cleanup()
def score_comment_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``sentiment``: the clean comments with lexicon scores and a polarity label."""
    work = Workspace(spark, data_dir, output_dir)
    return write_sentiment(
        _load_or_build_clean_table(work), work.lexicon, work.store
    ).select("comment_id", *SENTIMENT_COLUMNS)


@scratch_cleanup()
def keyword_label_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``keyword_labels``: the clean comments with sentiment and the legacy substring-match labels."""
    work = Workspace(spark, data_dir, output_dir)
    scored_df = work.stored(SENTIMENT) or with_sentiment(
        _load_or_build_clean_table(work), work.lexicon
    )
    labelled_df = work.store.write(
        "keyword_labels", with_keyword_labels(scored_df, work.rules)
    )
    label_columns = [OCCUPATION, CATEGORY, "sentiment_label"]
    work.store.report(
        "keyword_labels",
        **label_reports.collect_label_counts(labelled_df, label_columns, top=10),
    )
    return labelled_df.select(
        "comment_id", *taxonomy.MENTION_FLAGS, *label_columns, "high_engagement"
    )


def weak_label_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``labels``: themes with title fallback, category, occupation and severity for every clean comment.

    Reads the ``sentiment`` table in ``output_dir``, falling back to ``clean``, and fails if neither exists.
    Without ``output_dir``, the landed rows are cleaned first.
    """
    work = Workspace(spark, data_dir, output_dir)
    if not output_dir:
        write_clean(work.readable(), work.store)
    labelled_df = write_labels(
        work.require(SENTIMENT, CLEAN, needs=["comment_body"]), work.rules, work.store
    )
    flags = [*taxonomy.FINAL_FLAGS, *taxonomy.SUMMARY_FLAGS]
    return labelled_df.selectExpr(
        "comment_id", *flags, *LABEL_RESULT_COLUMNS, "high_engagement"
    )


def theme_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return theme flags for each comment's body and post title, plus the final flags after title fallback."""
    flags = [
        *taxonomy.COMMENT_FLAGS,
        *taxonomy.TITLE_FLAGS,
        *taxonomy.FINAL_FLAGS,
        "comment_has_workforce_signal",
    ]
    return (
        Workspace(spark, data_dir, output_dir)
        .labelled()
        .selectExpr("comment_id", *flags, "label_source")
    )


def occupation_buckets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each comment the first occupation whose rules match its body, falling back to the post title."""
    labelled_df = Workspace(spark, data_dir, output_dir).labelled()
    return labelled_df.select("comment_id", OCCUPATION, "occupation_bucket_source")


def impact_severity_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each comment's impact severity on a scale of 1 to 5."""
    return (
        Workspace(spark, data_dir, output_dir)
        .labelled()
        .select("comment_id", "label_source", "impact_severity")
    )


def label_distributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the distribution of comments by category, occupation, severity and sentiment label."""
    work = Workspace(spark, data_dir, output_dir)
    labelled_df = work.labelled()
    if "sentiment_label" not in labelled_df.columns:
        labelled_df = with_sentiment(labelled_df, work.lexicon)
    return label_reports.compute_distributions(
        labelled_df, [CATEGORY, OCCUPATION, "impact_severity", "sentiment_label"]
    )


def title_fallback_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the share of each category labelled from the post title rather than the comment body."""
    return label_reports.audit_title_fallback(
        Workspace(spark, data_dir, output_dir).labelled()
    )


def rule_pack_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare labels from the substring rules with those from the regex rules that replaced them."""
    work = Workspace(spark, data_dir, output_dir)
    return label_reports.compare_rule_packs(work.clean(), work.rules)


def rule_hit_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count matching comments per rule, to find unused, redundant and overly broad rules."""
    work = Workspace(spark, data_dir, output_dir)
    return compute_rule_coverage(work.clean(), work.inputs.read("label_rules"))


def theme_cooccurrence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute theme co-occurrence, which the single primary category does not capture."""
    return label_reports.compute_theme_cooccurrence(
        Workspace(spark, data_dir, output_dir).labelled()
    )


def sentiment_by_severity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate sentiment and severity, to show where polarity fails to reflect severe impact."""
    columns = [
        "impact_severity",
        "sentiment_label",
        "sentiment_compound",
        "high_engagement",
    ]
    return label_reports.summarise_sentiment_by_severity(
        Workspace(spark, data_dir, output_dir).comments(columns)
    )


def relabel_changed_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally relabel new and edited comments in ``current_labels`` after a re-fetch and return the changes.

    Changes are computed against the originally landed records, so a rerun returns the same rows.
    """
    work = Workspace(spark, data_dir, output_dir)
    join_keys = list(COMMENT_KEY)
    labels = KeyedTable(work.store, "current_labels", join_keys)
    landed_df = materialize(landed_copies(latest_combined(work)), "landed-copies")
    is_first_run = not (labels.exists() or current_comments(work).exists())
    if not labels.exists():
        renew_labels(labels, landed_df.dropna(subset=join_keys), work.rules)
    merged_df = update_current_comments(work, landed_df)
    changed_df = merged_df.filter(
        "action = 'inserted' OR body_changed OR title_changed"
    )
    # On the first run, unchanged comments were just labelled above. Later runs check every comment
    # because the rules or landed rows may also have changed.
    renew_labels(labels, changed_df if is_first_run else merged_df, work.rules)

    changed_keys_df = materialize(
        changed_df.select(*join_keys, "action"), "changed-comments"
    )
    old_labels_df, new_labels_df = (
        df.selectExpr(
            *join_keys,
            f"{CATEGORY} AS {prefix}_category",
            f"impact_severity AS {prefix}_severity",
        )
        for prefix, df in {
            "old": with_weak_labels(
                landed_df.join(changed_keys_df, join_keys, "left_semi"), work.rules
            ),
            "new": labels.read(),
        }.items()
    )
    comparison_df = changed_keys_df.join(new_labels_df, join_keys).join(
        old_labels_df, join_keys, "left"
    )
    return comparison_df.select(
        *join_keys,
        "action",
        "old_category",
        "new_category",
        "old_severity",
        "new_severity",
    )


def _load_or_build_clean_table(work: Workspace) -> DataFrame:
    return work.stored(CLEAN) or with_position_and_target(work.clean())
