"""Resolve a job's input tables and upstream stage tables.

A job reuses the stage tables in its output directory. Missing tables are derived from the input
tables, running only the transformations needed for the requested columns.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import cleaning, dashboard
from threadmill.operators.combining import (
    COMMENT_KEY,
    LANDING_ORDER,
    deduplicate_comments,
)
from threadmill.operators.embeddings import is_topic_candidate, filter_valid_embeddings
from threadmill.operators.encoding import SentenceModel
from threadmill.operators.labelling import WEAK_LABEL_COLUMNS, with_weak_labels
from threadmill.operators.rules import Rule, Rules, load_rules
from threadmill.operators.sentiment import SENTIMENT_COLUMNS, with_sentiment
from threadmill.operators.standing_topics import (
    TOPIC_LABEL_COLUMNS,
    Centroids,
    assign_topics,
    load_anchors,
    with_topic_labels,
)
from threadmill.sources import files
from threadmill.sources.inputs import InputTables
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.scratch import materialize
from threadmill.sources.store import TableStore, require_columns

# Stage tables, in dependency order.
LANDED = "landed"
COMBINED = "combined"
MASTER = "master"
CLEAN = "clean"
SENTIMENT = "sentiment"
LABELS = "labels"
TOPICS = "topics"
DASHBOARD = "dashboard"
STAGES = (LANDED, COMBINED, MASTER, CLEAN, SENTIMENT, LABELS, TOPICS, DASHBOARD)
# Feature table for the engagement models, persisted only by jobs that publish it.
FEATURES = "engagement_features"

# Maps each column computed over all clean comments to its source columns.
GLOBAL_COLUMN_DEPENDENCIES = {
    "comment_order_within_post": ("post_id", "created_utc", *LANDING_ORDER),
    "high_engagement": ("score",),
}


class Workspace:
    """Access to the inputs in ``data_dir`` and the outputs in ``output_dir`` (default: a new scratch directory)."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.inputs = InputTables(spark, data_dir)
        self.store = TableStore(spark, output_dir)
        self.encoded_vectors = KeyedTable(self.store, "encoded_vectors", ["comment_id"])

    @cached_property
    def rules(self) -> Rules:
        return load_rules(self.inputs.read("label_rules", needs=Rule._fields))

    @cached_property
    def anchors(self) -> Centroids:
        return load_anchors(
            self.inputs.read("topic_anchors", needs=["topic_id", "anchor"])
        )

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.inputs.read("sentiment_lexicon", needs=["word", "kind", "weight"])

    @cached_property
    def stop_words(self) -> DataFrame:
        return self.inputs.read("stop_words", needs=["word"])

    @cached_property
    def topic_labels(self) -> DataFrame:
        return self.inputs.read(
            "topic_labels", needs=["topic_id", *TOPIC_LABEL_COLUMNS]
        )

    @cached_property
    def vectors(self) -> DataFrame:
        """Valid embeddings from ``vector_cache``, for jobs that require embeddings."""
        if self.encoded_vectors.exists():
            return filter_valid_embeddings(self.vector_cache())
        return filter_valid_embeddings(
            self.inputs.read("comment_vectors", needs=["comment_id", "embedding"])
        )

    @cached_property
    def cached_vectors(self) -> DataFrame:
        """Valid embeddings from the input table, or an empty DataFrame if it is missing."""
        return filter_valid_embeddings(self.inputs.read_or_empty("comment_vectors"))

    def sentence_model(self, model_dir: str | None = None) -> SentenceModel:
        """Load the model from ``model_dir`` if given, otherwise from the ``sentence_model`` input table."""
        if model_dir:
            return SentenceModel.from_folder(self.spark, model_dir)
        return SentenceModel.from_table(
            self.inputs.read(
                "sentence_model", needs=["model_id", "tokenizer", "network"]
            )
        )

    def vector_cache(self) -> DataFrame:
        """Merge any input embeddings with those encoded by the sentence model, which take precedence."""
        input_vectors = self.inputs.read_or_empty("comment_vectors").select(
            "comment_id", "embedding"
        )
        return self.encoded_vectors.laid_over(input_vectors)

    def stored(self, *stages: str) -> DataFrame | None:
        """Return the first committed, up-to-date table among ``stages``, or None.

        A table is stale if an upstream stage was written after it.
        """
        existing_names = files.list_child_names(self.spark, self.store.root)
        fresh_stages, latest_commit = set(), 0
        for stage in (*STAGES, FEATURES):
            if (
                stage in existing_names
                and self.store.has(stage)
                and (committed_at := self.store.finished_at(stage)) >= latest_commit
            ):
                fresh_stages.add(stage)
                latest_commit = committed_at
        return next(
            (self.store.read(stage) for stage in stages if stage in fresh_stages), None
        )

    def require(self, *stages: str, needs: Iterable[str] = ()) -> DataFrame:
        """Like ``stored``, but raise if no up-to-date table exists or it lacks a column in ``needs``."""
        paths = " or ".join(map(self.store.path, stages))
        if not (df := self.stored(*stages)):
            raise FileNotFoundError(f"No finished, up-to-date table at {paths}")
        return require_columns(df, needs, paths)

    def landed(self) -> DataFrame:
        """Return the raw comments as ingested, including duplicates."""
        return self.inputs.read("raw_comments", needs=[*COMMENT_KEY, *LANDING_ORDER])

    def combined(self) -> DataFrame:
        """Return the raw comments deduplicated within each post."""
        return self.stored(COMBINED) or deduplicate_comments(self.landed())

    def readable(self) -> DataFrame:
        """Return the deduplicated comments that still have text, with typed columns."""
        return self.stored(MASTER) or cleaning.prepare_comments_with_text(
            self.combined()
        )

    def clean(self, text: bool = True) -> DataFrame:
        """Return the clean comments, intended for a single scan.

        The columns keyed in ``GLOBAL_COLUMN_DEPENDENCIES`` may be missing, as may the body if ``text`` is False.
        """
        if not text:
            return self.stored(CLEAN) or cleaning.clean_comments_without_text(
                self.stored(COMBINED) or self.landed()
            )
        if self.stored(CLEAN, MASTER, COMBINED):
            return self.stored(CLEAN) or cleaning.clean_comments(self.readable())
        deduplicated_df = deduplicate_comments(
            cleaning.repartition_by_comment_id(self.landed())
        )
        return cleaning.clean_comments(
            cleaning.prepare_comments_with_text(deduplicated_df)
        )

    def labelled(self) -> DataFrame:
        """Return the clean comments with weak labels."""
        return self.stored(LABELS) or self.with_labels(self.clean())

    def with_labels(self, comments: DataFrame) -> DataFrame:
        """Add weak labels to any subset of the clean comments."""
        titles = self.stored(SENTIMENT, CLEAN, MASTER, COMBINED) or self.landed()
        return with_weak_labels(comments, self.rules, titles)

    def topic_candidates(self, text: bool = True) -> DataFrame:
        """Return the clean comments that are long enough for topic assignment."""
        return self.clean(text).filter(is_topic_candidate())

    def comments(self, columns: Collection[str] | None = None) -> DataFrame:
        """Return materialized comments with the requested clean, sentiment and label columns (default: all)."""
        stored_df = self.stored(LABELS, SENTIMENT, CLEAN)
        return (
            stored_df
            if _has_columns(stored_df, columns)
            else self._completed(
                stored_df or self.clean(_requires_text(columns)), columns
            )
        )

    def topic_members(self, columns: Collection[str]) -> DataFrame:
        """Return the comments assigned to a standing topic, with ``topic_id`` and the requested columns."""
        stored_df = self.stored(TOPICS)
        return (
            stored_df
            if _has_columns(stored_df, columns)
            else self.assign_members(columns)
        )

    def assign_members(self, columns: Collection[str] | None = None) -> DataFrame:
        """Recompute ``topic_members``. By default, include all columns except the embedding."""
        passthrough_columns = (
            ["comment_id", "embedding"]
            if "embedding" in (columns or ())
            else ["comment_id"]
        )
        assignments = assign_topics(self.vectors, self.anchors, passthrough_columns)
        comments = self.stored(LABELS, SENTIMENT) or self.clean(_requires_text(columns))
        if not _get_missing_columns(comments, GLOBAL_COLUMN_DEPENDENCIES, columns):
            return self._completed(
                comments.filter(is_topic_candidate()).join(assignments, "comment_id"),
                columns,
            )
        # Comments without a topic still count towards thread positions and the engagement cutoff.
        all_comments = comments.join(assignments, "comment_id", "left")
        all_comments = all_comments.withColumn(
            "topic_id", F.when(is_topic_candidate(), F.col("topic_id"))
        )
        return self._completed(all_comments, columns).filter("topic_id IS NOT NULL")

    def dashboard(self, columns: Collection[str]) -> DataFrame:
        """Return the requested columns of the dashboard dataset. The result is cheap to rescan."""
        dashboard_df = self.stored(DASHBOARD)
        if not dashboard_df:
            members = self.topic_members(
                {*columns, "score", "use_in_dashboard"} - {"high_engagement"}
            )
            cutoff = (
                cleaning.compute_engagement_cutoff(members)
                if "high_engagement" in columns
                else None
            )
            dashboard_df = dashboard.filter_visible_topics(
                dashboard.select_dashboard_columns(members, cutoff)
            )
        return dashboard_df.selectExpr(
            *[name for name in dashboard_df.columns if name in columns]
        )

    def _completed(self, df: DataFrame, columns: Collection[str] | None) -> DataFrame:
        """Add the requested columns missing from ``df``, pruning unused columns before materializing."""
        if "topic_id" in df.columns and _get_missing_columns(
            df, TOPIC_LABEL_COLUMNS, columns
        ):
            df = with_topic_labels(df, self.topic_labels)
        if _get_missing_columns(df, SENTIMENT_COLUMNS, columns):
            df = with_sentiment(df, self.lexicon)
        if _get_missing_columns(df, WEAK_LABEL_COLUMNS, columns):
            df = self.with_labels(df)
        global_columns = _get_missing_columns(df, GLOBAL_COLUMN_DEPENDENCIES, columns)
        if columns is not None:
            required_columns = {
                "topic_id",
                *columns,
                *(
                    source
                    for name in global_columns
                    for source in GLOBAL_COLUMN_DEPENDENCIES[name]
                ),
            }
            df = df.selectExpr(
                *[name for name in df.columns if name in required_columns]
            )
        df = materialize(df, "comments")
        if "high_engagement" in global_columns:
            df = cleaning.with_engagement_target(
                df, cleaning.compute_engagement_cutoff(df)
            )
        return (
            cleaning.with_thread_position(df)
            if "comment_order_within_post" in global_columns
            else df
        )


def _has_columns(df: DataFrame | None, columns: Iterable[str] | None) -> bool:
    return df is not None and columns is not None and set(columns) <= set(df.columns)


def _requires_text(columns: Collection[str] | None) -> bool:
    return columns is None or any(
        name in columns
        for name in ("comment_body", *SENTIMENT_COLUMNS, *WEAK_LABEL_COLUMNS)
    )


def _get_missing_columns(
    df: DataFrame, candidates: Iterable[str], requested: Collection[str] | None
) -> list[str]:
    """Return the requested ``candidates`` missing from ``df``. Passing None requests all of them."""
    return [
        name
        for name in candidates
        if name not in df.columns and (requested is None or name in requested)
    ]
