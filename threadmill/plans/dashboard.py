"""Dashboard jobs: build the private dataset and its summaries, write the public exports, and load data for display."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import cleaning, dashboard, summaries
from threadmill.operators.dashboard import (
    DASHBOARD_COLUMNS,
    EXCERPT_LENGTH,
    PRIVATE_COLUMNS,
)
from threadmill.operators.sampling import deterministic_sample
from threadmill.operators.summaries import (
    CATEGORY,
    FACETS,
    METRIC_INPUT_COLUMNS,
    OCCUPATION,
    TOPIC_KEYS,
)
from threadmill.plans.workspace import DASHBOARD, Workspace
from threadmill.session import run_concurrently
from threadmill.sources import files
from threadmill.sources.csv_tables import read_csv
from threadmill.sources.scratch import materialize, scratch_cleanup
from threadmill.sources.store import TableStore

WITH_HIDDEN_TOPICS = "dashboard_with_hidden_topics"
PUBLIC_FEATURES = "public/dashboard_features.csv"
PUBLIC_SAMPLE = "public/dashboard_sample.csv"
# Data mode display label -> dataset location, in order of preference.
DATA_MODES = {
    "Full local dataset": DASHBOARD,
    "Public feature-only dataset": PUBLIC_FEATURES,
    "Public sample dataset": PUBLIC_SAMPLE,
}

# Summary name -> (aggregation function, columns required in addition to METRIC_INPUT_COLUMNS).
SUMMARIES = {
    "topic": (summaries.summarise_by_topic, (*TOPIC_KEYS, "sentiment_compound")),
    "category": (partial(summaries.summarise_by_label, label=CATEGORY), (CATEGORY,)),
    "occupation": (
        partial(summaries.summarise_by_label, label=OCCUPATION),
        (OCCUPATION,),
    ),
    "subreddit": (summaries.summarise_by_community, ("subreddit", "post_id")),
}

SAMPLE_SIZE = 1000
SAMPLE_COLUMNS = (
    "comment_id",
    "post_id",
    "subreddit",
    "score",
    "high_engagement",
    "topic_label",
    "topic_group",
    CATEGORY,
    OCCUPATION,
    "impact_severity",
)
# Extra columns exported so that every dashboard page works with the sample.
SAMPLE_EXTRAS = ("topic_id", "comment_length_words", "comment_hours_after_post")


def write_dashboard(topic_labelled: DataFrame, store: TableStore) -> DataFrame:
    """Write ``dashboard`` and ``dashboard_with_hidden_topics``, then each summary whose required columns exist."""
    threshold = cleaning.compute_engagement_cutoff(topic_labelled)
    full_df = store.write(
        WITH_HIDDEN_TOPICS,
        dashboard.select_dashboard_columns(topic_labelled, threshold),
    )
    visible_df = store.write(DASHBOARD, dashboard.filter_visible_topics(full_df))
    summary_names = [
        name
        for name, (_, columns) in SUMMARIES.items()
        if {*columns, *METRIC_INPUT_COLUMNS} <= set(visible_df.columns)
    ]
    write_tasks = [
        partial(write_summary, visible_df, name, store) for name in summary_names
    ]
    is_visible = (
        dashboard.is_topic_visible()
        if "use_in_dashboard" in full_df.columns
        else F.lit(True)
    )
    row_counts = full_df.agg(F.count_if(is_visible), F.count("*"))
    (visible_count, total_count), *_ = run_concurrently(
        store.spark, [row_counts.first, *write_tasks]
    )
    store.report(
        DASHBOARD,
        rows=visible_count,
        rows_with_hidden_topics=total_count,
        threshold=threshold,
    )
    return visible_df


def write_summary(dataset: DataFrame, name: str, store: TableStore) -> DataFrame:
    """Write one of the ``SUMMARIES`` to ``summaries/<name>``, ordered by ``volume_rank``."""
    summarise, _ = SUMMARIES[name]
    return store.write(f"summaries/{name}", summarise(dataset).orderBy("volume_rank"))


def resolve_data_mode(store: TableStore, modes: Mapping[str, str] = DATA_MODES) -> str:
    """Return the first mode in ``modes`` whose dataset exists in ``store``."""
    for mode, name in modes.items():
        if store.has(name) or files.is_file(store.spark, store.path(name)):
            return mode
    raise FileNotFoundError(
        f"No dashboard dataset at any of: {', '.join(map(store.path, modes.values()))}"
    )


def load_dashboard(
    store: TableStore, modes: Mapping[str, str] = DATA_MODES
) -> DataFrame:
    """Load the dataset selected by ``resolve_data_mode``, prepare it for display and add a ``data_mode`` column.

    Names ending in ``.csv`` are read as a CSV file or directory; all others are read as Parquet tables.
    """
    name = modes[mode := resolve_data_mode(store, modes)]
    dataset = (
        read_csv(store.spark, store.path(name))
        if name.endswith(".csv")
        else store.read(name)
    )
    return dashboard.prepare_for_display(dataset).withColumn("data_mode", F.lit(mode))


@scratch_cleanup()
def build_dashboard_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard dataset with and without hidden topics, and its four summaries."""
    workspace = Workspace(spark, data_dir, output_dir)
    return write_dashboard(
        workspace.topic_members(DASHBOARD_COLUMNS.keys() - {"high_engagement"}),
        workspace.store,
    )


@scratch_cleanup()
def export_public_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the dashboard data as CSV without text, titles or usernames, then read it back and return it."""
    workspace = Workspace(spark, data_dir, output_dir)
    dataset = workspace.dashboard(DASHBOARD_COLUMNS.keys() - set(PRIVATE_COLUMNS))
    return workspace.store.export_csv(
        PUBLIC_FEATURES, dashboard.validate_no_private_columns(dataset)
    )


def export_public_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = SAMPLE_SIZE,
    excerpt_length: int = EXCERPT_LENGTH,
) -> DataFrame:
    """Export a small deterministic sample of the dashboard data as CSV, with excerpts in place of full text."""
    workspace = Workspace(spark, data_dir, output_dir)
    dataset = workspace.dashboard([*SAMPLE_COLUMNS, *SAMPLE_EXTRAS, "comment_body"])
    public_df = dataset.select(
        *SAMPLE_COLUMNS, *SAMPLE_EXTRAS, dashboard.comment_excerpt(excerpt_length)
    )
    sample = materialize(deterministic_sample(public_df, size), "public-sample")
    workspace.store.write_csv(
        PUBLIC_SAMPLE, dashboard.validate_no_private_columns(sample)
    )
    return sample.drop(*SAMPLE_EXTRAS)


def dashboard_topic_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise volume, scores, engagement, severity and sentiment for each visible topic."""
    return _build_summary(spark, data_dir, output_dir, "topic")


def dashboard_category_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise volume, severity and engagement by disruption category."""
    return _build_summary(spark, data_dir, output_dir, "category")


def dashboard_occupation_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise volume, scores, engagement and severity by occupation."""
    return _build_summary(spark, data_dir, output_dir, "occupation")


def dashboard_subreddit_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise volume, distinct posts, scores, engagement and severity by community."""
    return _build_summary(spark, data_dir, output_dir, "subreddit")


def dashboard_facet_options(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the options for the dashboard's four filters, with display names and the severity range."""
    return summaries.get_facet_options(
        Workspace(spark, data_dir, output_dir).dashboard([*FACETS, "impact_severity"])
    )


def monthly_category_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute month-over-month comment trends for each disruption category."""
    columns = ["comment_month", CATEGORY, *METRIC_INPUT_COLUMNS]
    return summaries.compute_monthly_trends(
        Workspace(spark, data_dir, output_dir).dashboard(columns)
    )


def occupation_category_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise comments by occupation and disruption category, including share and lift."""
    columns = [OCCUPATION, CATEGORY, *METRIC_INPUT_COLUMNS]
    return summaries.summarise_occupation_by_category(
        Workspace(spark, data_dir, output_dir).dashboard(columns)
    )


@scratch_cleanup()
def _build_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    _, columns = SUMMARIES[name]
    workspace = Workspace(spark, data_dir, output_dir)
    return write_summary(
        workspace.dashboard([*columns, *METRIC_INPUT_COLUMNS]), name, workspace.store
    )
