"""Jobs that compute the dashboard page tables for multiple views at once."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import summaries, views
from threadmill.operators.quantiles import build_frequency_table
from threadmill.operators.summaries import TOPIC_KEYS
from threadmill.operators.views import (
    EXPLORER_COLUMNS,
    FILTER_COLUMNS,
    SORT_COLUMNS,
    TOPIC_LIST_COLUMNS,
    View,
)
from threadmill.plans import dashboard
from threadmill.plans.dashboard import (
    DATA_MODES,
    PUBLIC_FEATURES,
    resolve_data_mode,
    load_dashboard,
)
from threadmill.plans.workspace import STAGES, Workspace
from threadmill.session import run_concurrently
from threadmill.sources.scratch import materialize, scratch_cleanup
from threadmill.sources.store import TableStore

PAGES_FOLDER = "pages"
# Dataset columns read by the pages.
PAGE_COLUMNS = frozenset(
    [
        "comment_id",
        "post_id",
        "display_text",
        *FILTER_COLUMNS,
        *TOPIC_KEYS,
        *EXPLORER_COLUMNS,
        *SORT_COLUMNS,
    ]
)

_METRIC_COLUMNS = ("comments", "high_engagement_rate", "avg_severity")
_METRIC_EXPRS = (*_METRIC_COLUMNS, "string(NULL)")
_TEXT_EXPRS = ("NULL", "NULL", "NULL", "display_text")
_PAGE_SUMMARY_COLUMNS = (
    "panel",
    "list_position",
    "label",
    *_METRIC_COLUMNS,
    "display_text",
)
# Page table -> SQL expressions for _PAGE_SUMMARY_COLUMNS. Omits the category chart, which duplicates the ranking.
_PAGE_SUMMARY_EXPRS = {
    "overview": ("'overview'", "1L", "string(NULL)", *_METRIC_EXPRS),
    "charts": (
        f"nullif(chart, '{summaries.CATEGORY}')",
        "volume_rank",
        "label",
        *_METRIC_EXPRS,
    ),
    "rankings": ("dimension", "volume_rank", "label", *_METRIC_EXPRS),
    "topics": ("'topic'", "volume_rank", "topic_label", *_METRIC_EXPRS),
    "opened_topic": ("'opened_topic'", "1", "topic_label", *_METRIC_EXPRS),
    "top_comments": ("'top_comments'", "list_position", "comment_id", *_TEXT_EXPRS),
    "explorer": ("'explorer'", "list_position", "comment_id", *_TEXT_EXPRS),
}


class Pages:
    """Build dashboard page tables from a private or public ``dataset`` for a DataFrame or list of views."""

    def __init__(self, dataset: DataFrame, view_configs: DataFrame | Sequence[View]):
        self.dataset = dataset
        self.views = views.create_view_table(dataset.sparkSession, view_configs)
        if not isinstance(view_configs, DataFrame) and len(view_configs) == 1:
            # For a single view, also apply its filters directly to enable predicate pushdown.
            self.dataset = dataset.filter(
                views.matches_view_filters(views.view_literal(view_configs[0]))
            )

    def headline_figures(self) -> DataFrame:
        """Return comment, post and subreddit counts, engagement rate and mean severity per view."""
        return views.headline_figures(self._tallies("post_id"), self.views)

    def overview_charts(self) -> DataFrame:
        """Return bar chart data for subreddits, categories and topic groups."""
        return views.overview_charts(self._tallies("score"))

    def topic_table(self) -> DataFrame:
        """Return the labelled topics ranked by volume."""
        return summaries.summarise_by_topic(
            self._tallies("score", *TOPIC_KEYS), within=["view_id"]
        )

    def topic_figures(self) -> DataFrame:
        """Return the KPIs for the drill-down topic."""
        return views.topic_figures(
            views.opened_topic(self._tallies("score", *TOPIC_KEYS))
        )

    def topic_comments(self, count: int = views.TOPIC_COMMENT_LIMIT) -> DataFrame:
        """Return the highest-scoring comments in the drill-down topic."""
        drilldown_rows = views.opened_topic(
            self._rows(["comment_id", "score", *TOPIC_KEYS])
        )
        return views.top_comments_per_view(
            self.dataset,
            drilldown_rows,
            -F.col("score"),
            count,
            self._listed(TOPIC_LIST_COLUMNS),
        )

    def impact_rankings(self) -> DataFrame:
        """Rank categories and occupations by volume and by engagement rate."""
        return views.impact_rankings(self._tallies("score"))

    def search(self, count: int = views.SEARCH_RESULT_LIMIT) -> DataFrame:
        """Return the first ``count`` comments that match the search term, in the view's sort order."""
        matches = self._rows(["comment_id", "comment_body", *SORT_COLUMNS], search=True)
        top_matches = views.top_comments_per_view(
            self.dataset,
            matches,
            views.sort_key(),
            count,
            self._listed(EXPLORER_COLUMNS),
        )
        return top_matches.withColumn(
            "list_position", F.col("list_position").cast("long")
        )

    def export(self, store: TableStore) -> DataFrame:
        """``search`` without a limit, also written as CSV to ``view_exports/view_id=<id>/``, in order by file name."""
        rows = self._write_exports(store)
        columns = self._listed(EXPLORER_COLUMNS)
        if not self.dataset.agg(F.count("*") == F.count_distinct("comment_id")).first()[
            0
        ]:
            return views.all_comments(rows, F.col("key"), columns)
        # When IDs are unique, rank only the IDs to avoid shuffling the text once per view.
        ranked_ids = views.all_comments(rows, F.col("key"), [])
        ranked_comments = self.dataset.select("comment_id", *columns).join(
            ranked_ids, "comment_id"
        )
        return ranked_comments.select(*ranked_ids.columns, *columns)

    def write_all(self, store: TableStore) -> dict[str, DataFrame]:
        """Write the filter options, page tables and exports, and return the stored tables by name."""
        page_builders = {
            "filter_options": lambda: summaries.get_facet_options(self.dataset),
            "overview": self.headline_figures,
            "charts": self.overview_charts,
            "rankings": self.impact_rankings,
            "topics": self.topic_table,
            "opened_topic": self.topic_figures,
            "top_comments": self.topic_comments,
            "explorer": self.search,
        }
        write_tasks = [
            lambda name=name: store.write(name, page_builders[name]())
            for name in page_builders
        ]
        return dict(
            zip(
                page_builders,
                run_concurrently(
                    store.spark, [*write_tasks, partial(self._write_exports, store)]
                ),
            )
        )

    def _write_exports(self, store: TableStore) -> DataFrame:
        """Write each view's CSV export and return the exported rows, unsorted, with their sort ``key``."""
        columns = self._listed(EXPLORER_COLUMNS)
        matches = self._rows(
            ["comment_id", "comment_body", *columns, *SORT_COLUMNS], search=True
        )
        rows = materialize(
            matches.select(
                "view_id", "comment_id", *columns, views.sort_key().alias("key")
            ),
            "matches",
        )
        sorted_rows = rows.orderBy(
            "view_id", F.asc_nulls_last("key"), "comment_id"
        ).select("view_id", *columns)
        store.write_csv("view_exports", sorted_rows, partition_by=["view_id"])
        return rows

    def _listed(self, columns: Sequence[str]) -> list[str]:
        """Replace ``comment_body`` with ``display_text`` (the excerpt, in the public sample) if the dataset has it."""
        text_column = (
            "display_text" if "display_text" in self.dataset.columns else "comment_body"
        )
        return [text_column if name == "comment_body" else name for name in columns]

    def _rows(self, columns: Sequence[str], search: bool = False) -> DataFrame:
        rows = self.dataset.select(*dict.fromkeys([*FILTER_COLUMNS, *columns]))
        return views.join_matching_views(rows, self.views, search)

    def _tallies(self, *columns: str) -> DataFrame:
        return views.join_matching_views(
            build_frequency_table(self.dataset, [*FILTER_COLUMNS, *columns]), self.views
        )


def write_dashboard_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages for each saved view to ``pages/``, from the preferred private or public dataset in ``output_dir``.

    Reads only that dataset and ``saved_views``, and fails if no dataset exists. Without ``output_dir``, the private
    dataset is built first. Returns one row per panel entry.
    """
    work = Workspace(spark, data_dir, output_dir)
    if not output_dir:
        dashboard.build_dashboard_dataset(spark, data_dir, work.store.root)
    return _write_pages(work, DATA_MODES, work.store.folder(PAGES_FOLDER))


def run_public_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feature-only dataset, then write to ``public/pages/`` what a reader of only those files sees."""
    work = Workspace(spark, data_dir, output_dir)
    dashboard.export_public_features(spark, data_dir, work.store.root)
    public_modes = {
        mode: name for mode, name in DATA_MODES.items() if name == PUBLIC_FEATURES
    }
    return _write_pages(work, public_modes, work.store.folder(f"public/{PAGES_FOLDER}"))


def view_overview_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the overview KPIs for each saved view."""
    return _load_saved_view_pages(
        Workspace(spark, data_dir, output_dir), ["post_id"]
    ).headline_figures()


def view_overview_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return chart data for each saved view: all subreddits, the top 12 categories and top 15 topic groups."""
    return _load_saved_view_pages(
        Workspace(spark, data_dir, output_dir), ["score"]
    ).overview_charts()


def view_topic_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the topic summary for each saved view."""
    return _load_saved_view_pages(
        Workspace(spark, data_dir, output_dir), ["score", *TOPIC_KEYS]
    ).topic_table()


def view_topic_drilldown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the KPIs for each saved view's drill-down topic."""
    return _load_saved_view_pages(
        Workspace(spark, data_dir, output_dir), ["score", *TOPIC_KEYS]
    ).topic_figures()


def view_topic_top_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 20 highest-scoring comments in each saved view's drill-down topic."""
    columns = ["comment_id", "topic_id", *TOPIC_LIST_COLUMNS]
    return _load_saved_view_pages(
        Workspace(spark, data_dir, output_dir), columns
    ).topic_comments()


def view_impact_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each saved view's categories and occupations by volume and by engagement rate."""
    return _load_saved_view_pages(
        Workspace(spark, data_dir, output_dir), ["score"]
    ).impact_rankings()


def view_comment_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search and sort the comments in each saved view and return the first 200."""
    return _load_saved_view_pages(
        Workspace(spark, data_dir, output_dir),
        ["comment_id", *EXPLORER_COLUMNS, *SORT_COLUMNS],
    ).search()


def view_filtered_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all comments that match each saved view as CSV under ``view_exports/view_id=<id>/``."""
    work = Workspace(spark, data_dir, output_dir)
    return _load_saved_view_pages(
        work, ["comment_id", *EXPLORER_COLUMNS, *SORT_COLUMNS]
    ).export(work.store)


@scratch_cleanup()
def _write_pages(
    work: Workspace, modes: Mapping[str, str], store: TableStore
) -> DataFrame:
    dataset, mode = load_dashboard(work.store, modes), resolve_data_mode(
        work.store, modes
    )
    if modes[mode].endswith(".csv"):
        # Materialize to avoid reparsing the CSV for every page. Unused columns are pruned and never parsed.
        dataset = materialize(
            dataset.select(*[name for name in dataset.columns if name in PAGE_COLUMNS]),
            "dashboard",
        )
    tables = Pages(
        dataset, work.inputs.read("saved_views", needs=["view_id"])
    ).write_all(store)
    store.report(PAGES_FOLDER, data_mode=mode, comments=dataset.count())
    page_summaries = [
        tables[name].selectExpr("view_id", *exprs)
        for name, exprs in _PAGE_SUMMARY_EXPRS.items()
    ]
    return (
        reduce(DataFrame.union, page_summaries)
        .toDF("view_id", *_PAGE_SUMMARY_COLUMNS)
        .dropna(subset="panel")
    )


def _load_saved_view_pages(work: Workspace, columns: Iterable[str]) -> Pages:
    """Build ``Pages`` for the saved views from private data if available, otherwise from a public export."""
    view_configs = work.inputs.read("saved_views", needs=["view_id"])
    has_private_data = work.inputs.has("raw_comments") or work.stored(*STAGES)
    return Pages(
        (
            work.dashboard({*FILTER_COLUMNS, *columns})
            if has_private_data
            else load_dashboard(work.store)
        ),
        view_configs,
    )
