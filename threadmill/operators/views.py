"""Dashboard views (filter, search and sort settings) and the queries behind each page.

Views are stored as rows and joined to the dataset, so the query plan is the same for any number of views.
Aggregate-only pages join a frequency table of the dataset instead of individual comments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.functions.literals import look_up
from threadmill.functions.patterns import matches_row_pattern
from threadmill.functions.text import display_name
from threadmill.operators import summaries
from threadmill.operators.joins import join_group_values
from threadmill.operators.quantiles import row_weight
from threadmill.operators.ranking import (
    first_row_per_group,
    asc_nulls_last_keys,
    top_n_per_group,
    with_position,
    with_summary_rank,
)
from threadmill.operators.summaries import CATEGORY, FACETS, OCCUPATION
from threadmill.sources.inputs import create_local_dataframe
from threadmill.sources.scratch import materialize

VIEW_SCHEMA = """
    view_id bigint, subreddits array<string>, topic_groups array<string>, categories array<string>,
    occupations array<string>, severity_min int, severity_max int, high_engagement_only boolean,
    topic_label string, search_term string, sort_by string, sort_ascending boolean
"""
# Facet -> the view field that lists its selected values.
FACET_FILTER_FIELDS = dict(
    zip(FACETS, ("subreddits", "topic_groups", "categories", "occupations"))
)
SORT_COLUMNS = (
    "score",
    "impact_severity",
    "comment_length_words",
    "comment_hours_after_post",
)
FILTER_COLUMNS = (*FACETS, "impact_severity", "high_engagement")
# Grouping column of an overview chart -> maximum number of bars; None means no limit.
CHART_BAR_LIMITS = {"subreddit": None, CATEGORY: 12, "topic_group": 15}
TOPIC_COMMENT_LIMIT = 20
SEARCH_RESULT_LIMIT = 200

# The columns shown for each comment on the topic page and in the comment explorer.
TOPIC_LIST_COLUMNS = (
    "topic_label",
    "subreddit",
    "post_title",
    "score",
    "impact_severity",
    CATEGORY,
    "comment_body",
)
EXPLORER_COLUMNS = (
    "subreddit",
    "post_title",
    "score",
    "high_engagement",
    "topic_label",
    "topic_group",
    CATEGORY,
    OCCUPATION,
    "impact_severity",
    "comment_body",
)


@dataclass(frozen=True)
class View:
    """One state of the dashboard controls. None uses a control's default; an empty list selects nothing."""

    view_id: int
    subreddits: Sequence[str | None] | None = None
    topic_groups: Sequence[str | None] | None = None
    categories: Sequence[str | None] | None = None
    occupations: Sequence[str | None] | None = None
    severity_min: int | None = None
    severity_max: int | None = None
    high_engagement_only: bool | None = None
    topic_label: str | None = None
    search_term: str | None = None
    sort_by: str | None = None
    sort_ascending: bool | None = None


def create_view_table(
    spark: SparkSession, views: DataFrame | Sequence[View]
) -> DataFrame:
    """Return the views as a DataFrame with ``VIEW_SCHEMA``. Missing columns are set to null, meaning the default."""
    if not isinstance(views, DataFrame):
        return create_local_dataframe(spark, map(astuple, views), VIEW_SCHEMA)
    schema = StructType.fromDDL(VIEW_SCHEMA)
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in views.columns
    }
    return views.withColumns(missing_cols).select(*schema.names)


def view_literal(view: View) -> Column:
    """Return a view as a struct literal, so ``matches_view_filters`` simplifies to predicates Spark can push down."""
    settings = zip(astuple(view), StructType.fromDDL(VIEW_SCHEMA))
    normalised = (
        (list(value) if isinstance(value, tuple) else value, field)
        for value, field in settings
    )
    return F.struct(
        *[
            F.lit(value).cast(field.dataType).alias(field.name)
            for value, field in normalised
        ]
    )


def matches_view_filters(view: Column) -> Column:
    """Return whether a dashboard row matches a view's filters. Rows with a null facet never match."""
    severity = F.col("impact_severity")
    condition = view["severity_min"].isNull() | (severity >= view["severity_min"])
    condition &= view["severity_max"].isNull() | (severity <= view["severity_max"])
    condition &= ~view["high_engagement_only"].eqNullSafe(True) | (
        F.col("high_engagement") == 1
    )
    for facet, field in FACET_FILTER_FIELDS.items():
        condition &= F.col(facet).isNotNull() & (
            view[field].isNull() | F.array_contains(view[field], F.col(facet))
        )
    return condition


def join_matching_views(
    rows: DataFrame, views: DataFrame, search: bool = False
) -> DataFrame:
    """Return each row once per matching view, with that ``view`` and its ``view_id``.

    Views are indexed by the selected values of the first facet they filter on, so a row joins only to views
    indexed by its own values or with no facet filter. With ``search``, the row must also match the view's search
    term. Views with the same join key and term share one evaluation, and an invalid term matches nothing.
    """
    facet_key_exprs = [
        f"transform(array_distinct(array_compact({field})), value -> concat('{facet}=', value))"
        for facet, field in FACET_FILTER_FIELDS.items()
    ]
    term_expr = "nullif(search_term, '')" if search else "string(NULL)"
    key_expr = f"explode(coalesce({', '.join(facet_key_exprs)}, array(''))) AS _key"
    view_index = views.selectExpr(
        key_expr, f"{term_expr} AS _term", "struct(*) AS view"
    )
    view_index = view_index.groupBy("_key", "_term").agg(
        F.collect_list("view").alias("_views")
    )

    join_keys = F.array(
        F.lit(""), *[F.concat(F.lit(f"{facet}="), facet) for facet in FACETS]
    )
    joined = join_group_values(
        rows.dropna(subset=list(FACETS)).withColumn("_key", F.explode(join_keys)),
        view_index,
        ["_key"],
    )
    joined = joined.withColumn("_views", F.filter("_views", matches_view_filters))
    if search:
        text = F.when(
            F.col("_term").isNotNull() & (F.size("_views") > 0), F.col("comment_body")
        )
        joined = joined.filter(
            F.col("_term").isNull() | matches_row_pattern(text, F.col("_term"))
        )
    return joined.select(*rows.columns, F.explode("_views").alias("view")).withColumn(
        "view_id", F.col("view.view_id")
    )


def headline_figures(rows: DataFrame, all_views: DataFrame) -> DataFrame:
    """Compute comment, post and community counts, engagement rate and mean severity per view; 0 for empty views."""
    weight = row_weight(rows)
    post_totals = rows.groupBy("view_id", "post_id", "subreddit").agg(
        F.sum(weight).alias("n"),
        F.sum(F.col("high_engagement") * weight).alias("high"),
        F.sum(F.col("impact_severity") * weight).alias("severity"),
    )
    metrics = post_totals.groupBy("view_id").agg(
        F.expr("sum(n) AS comments"),
        F.expr("count(DISTINCT post_id) AS posts"),
        F.expr("count(DISTINCT subreddit) AS subreddits"),
        F.expr("sum(high) / sum(n) AS high_engagement_rate"),
        F.expr("sum(severity) / sum(n) AS avg_severity"),
    )
    return all_views.select("view_id").join(metrics, "view_id", "left").fillna(0)


def overview_charts(rows: DataFrame) -> DataFrame:
    """Compute each view's bar chart data for communities, categories and topic groups."""
    bars = _summarise_by_dimensions(rows, list(CHART_BAR_LIMITS), "chart").drop(
        "avg_score"
    )
    ranked = with_summary_rank(
        bars, ["view_id", "chart"], [-F.col("comments"), "label"], "volume_rank"
    )
    bar_limit = look_up(CHART_BAR_LIMITS, "int", F.col("chart"))
    return ranked.filter(bar_limit.isNull() | (F.col("volume_rank") <= bar_limit))


def impact_rankings(rows: DataFrame) -> DataFrame:
    """Rank each view's categories and occupations by volume and by engagement rate."""
    summary = _summarise_by_dimensions(rows, [CATEGORY, OCCUPATION], "dimension")
    partition_keys = ["view_id", "dimension"]
    return summary.select(
        *partition_keys,
        "label",
        display_name(F.col("label")).alias("display_name"),
        *summary.drop(*partition_keys, "label").columns,
        summaries.label_rank("comments", "label", partition_keys).alias("volume_rank"),
        summaries.label_rank("high_engagement_rate", "label", partition_keys).alias(
            "rate_rank"
        ),
    )


def opened_topic(rows: DataFrame) -> DataFrame:
    """Filter each view's rows to its requested topic label, falling back to the label of its largest topic."""
    is_requested = (
        F.col("topic_label").eqNullSafe(F.col("view.topic_label")).alias("asked_for")
    )
    topics = rows.dropna(subset="topic_label").groupBy(
        "view_id", "topic_id", "topic_label", is_requested
    )
    topic_counts = topics.agg(F.sum(row_weight(rows)).alias("comments"))
    selected = first_row_per_group(
        topic_counts, ["view_id"], [F.desc("asked_for"), F.desc("comments"), "topic_id"]
    )
    return join_group_values(
        rows, selected.select("view_id", "topic_label"), ["view_id", "topic_label"]
    )


def topic_figures(topic_rows: DataFrame) -> DataFrame:
    """Compute headline metrics for each view's ``opened_topic``, combining topics that share its label."""
    summary = summaries.summarise(
        topic_rows,
        ["view_id", "topic_label"],
        F.count_distinct("topic_id").alias("topics"),
    )
    return summary.select(*summary.columns[:2], "topics", *summary.columns[2:-1])


def sort_key() -> Column:
    """Return an ascending numeric key that puts ``join_matching_views`` rows in their view's sort order."""
    cases = " ".join(
        f"WHEN '{column}' THEN double({column})" for column in SORT_COLUMNS
    )
    return F.expr(
        f"if(view.sort_ascending, 1, -1) * CASE view.sort_by {cases} ELSE double({SORT_COLUMNS[0]}) END"
    )


def top_comments_per_view(
    dataset: DataFrame, rows: DataFrame, key: Column, count: int, columns: Sequence[str]
) -> DataFrame:
    """Return each view's first ``count`` rows by ascending ``key``, nulls last, with ``list_position``.

    Only ids are ranked. The top ids, at most ``count`` per view, are joined back to ``dataset`` for ``columns``.
    """
    ids = rows.select("view_id", "comment_id", key.alias("key"))
    top_ids = top_n_per_group(
        ids,
        ["view_id"],
        [F.asc_nulls_last("key"), "comment_id"],
        count,
        "list_position",
    )
    # Materialize first so that Spark knows this side is small and avoids shuffling the comment text.
    top_comments = dataset.join(materialize(top_ids, "listed-comments"), "comment_id")
    return top_comments.select("view_id", "list_position", "comment_id", *columns)


def all_comments(rows: DataFrame, key: Column, columns: Sequence[str]) -> DataFrame:
    """Rank each view's comments like ``top_comments_per_view``, but without a limit."""
    ranked = with_position(
        rows, ["view_id"], [*asc_nulls_last_keys(key), "comment_id"], "list_position"
    )
    return ranked.select("view_id", "list_position", "comment_id", *columns)


def _summarise_by_dimensions(
    rows: DataFrame, columns: Sequence[str], dimension_col: str
) -> DataFrame:
    """Unpivot ``columns`` and summarise per view and value. ``dimension_col`` holds the source of each ``label``."""
    unpivoted = rows.unpivot(
        rows.drop(*columns).columns, list(columns), dimension_col, "label"
    )
    return summaries.summarise(unpivoted, ["view_id", dimension_col, "label"])
