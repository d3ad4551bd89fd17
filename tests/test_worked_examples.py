"""Tests for dashboard pages and reports on a small synthetic dataset, with hand-computed expected rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from threadmill.operators import label_reports, summaries
from threadmill.operators.summaries import CATEGORY, OCCUPATION
from threadmill.operators.views import View
from threadmill.plans.views import Pages

SCHEMA = f"""comment_id string, post_id string, subreddit string, topic_id bigint, topic_label string,
    {CATEGORY} string, {OCCUPATION} string, impact_severity int, score double, high_engagement int,
    comment_month string, comment_body string"""
ROWS = [
    (
        "a",
        "p",
        "jobs",
        1,
        "Cuts",
        "job_loss",
        "trades",
        5,
        10.0,
        1,
        "2024-01",
        "Lost my JOB",
    ),
    (
        "b",
        "p",
        "jobs",
        1,
        "Cuts",
        "job_loss",
        "trades",
        5,
        10.0,
        1,
        "2024-01",
        "lost\nmy job",
    ),
    ("c", "q", "jobs", 2, "Pay", "hype", "trades", 1, None, 0, "2024-01", "no news"),
    ("d", None, "tech", 2, "Pay", "hype", "legal", 2, 4.0, 0, "2024-02", "a job"),
    ("e", "r", "tech", 3, "Pay", "job_loss", "legal", 2, 1.0, 0, "2024-03", "nothing"),
    ("f", "s", None, 1, "Cuts", "hype", "legal", 3, 7.0, 0, None, "in no view"),
]
VIEWS = [
    View(1),
    View(2, subreddits=[]),
    View(3, subreddits=["tech", None, "tech", "JOBS"], topic_label="Cuts"),
    View(
        4,
        categories=["job_loss"],
        severity_min=2,
        severity_max=5,
        high_engagement_only=True,
    ),
    View(5, severity_max=4, topic_label="Pay"),
]


@pytest.fixture
def dataset(table):
    constants = {
        "topic_group": F.lit("Work"),
        "post_title": F.lit("Title"),
        "comment_hours_after_post": F.lit(1.0),
    }
    return table(SCHEMA, *ROWS).withColumns(
        {**constants, "comment_length_words": F.length("comment_body")}
    )


def collect_rounded_rows(df, *columns):
    rows = df.select(*columns or "*").collect()
    return sorted(
        tuple(round(value, 3) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_comments_by_view(df):
    rows = collect_rounded_rows(df, "view_id", "list_position", "comment_id")
    return {
        view_id: "".join(
            comment_id for row_view_id, _, comment_id in rows if row_view_id == view_id
        )
        for view_id, _, _ in rows
    }


@pytest.mark.parametrize("salted", [False, True])
def test_headline_figures(dataset, request, salted):
    if salted:
        request.getfixturevalue("large_data_paths")
    assert collect_rounded_rows(Pages(dataset, VIEWS).headline_figures()) == [
        (1, 5, 3, 2, 0.4, 3.0),
        (2, 0, 0, 0, 0.0, 0.0),
        (3, 2, 1, 1, 0.0, 2.0),
        (4, 2, 1, 1, 1.0, 5.0),
        (5, 3, 2, 2, 0.0, 1.667),
    ]


def test_charts_and_rankings_break_ties_by_label(dataset):
    pages = Pages(dataset, [VIEWS[2]])
    assert collect_rounded_rows(
        pages.overview_charts(), "chart", "volume_rank", "label", "comments"
    ) == [
        (CATEGORY, 1, "hype", 1),
        (CATEGORY, 2, "job_loss", 1),
        ("subreddit", 1, "tech", 2),
        ("topic_group", 1, "Work", 2),
    ]
    rankings = Pages(dataset, [VIEWS[0]]).impact_rankings()
    assert collect_rounded_rows(
        rankings, "display_name", "comments", "avg_score", "volume_rank", "rate_rank"
    ) == [
        ("Hype", 2, 4.0, 2, 2),
        ("Job Loss", 3, 7.0, 1, 1),
        ("Legal", 2, 2.5, 2, 2),
        ("Trades", 3, 10.0, 1, 1),
    ]


def test_view_selects_requested_label_or_falls_back_to_largest_topic(dataset):
    pages = Pages(dataset, VIEWS)
    first_view = pages.topic_table().filter("view_id = 1")
    assert collect_rounded_rows(
        first_view, "volume_rank", "topic_id", "comments", "median_score"
    ) == [
        (1, 1, 2, 10.0),
        (2, 2, 2, 4.0),
        (3, 3, 1, 1.0),
    ]
    assert collect_rounded_rows(
        pages.topic_figures(),
        "view_id",
        "topic_label",
        "topics",
        "comments",
        "avg_score",
    ) == [
        (1, "Cuts", 1, 2, 10.0),
        (3, "Pay", 2, 2, 2.5),
        (4, "Cuts", 1, 2, 10.0),
        (5, "Pay", 2, 3, 2.5),
    ]
    assert collect_comments_by_view(pages.topic_comments()) == {
        1: "ab",
        3: "de",
        4: "ab",
        5: "dec",
    }


def test_search_terms_and_sort_orders(dataset, store):
    views = [
        View(1, search_term="", sort_by="unknown"),
        View(2, sort_ascending=True),
        View(3, search_term="job$", sort_by="impact_severity", sort_ascending=True),
        View(4, search_term="lost.*job"),
        View(5, search_term="(unclosed"),
        View(6, search_term="job$", occupations=["legal"]),
    ]
    assert collect_comments_by_view(Pages(dataset, views).export(store)) == {
        1: "abdec",
        2: "edabc",
        3: "dab",
        4: "a",
        6: "d",
    }
    assert collect_comments_by_view(Pages(dataset, views).search(count=2)) == {
        1: "ab",
        2: "ed",
        3: "da",
        4: "a",
        6: "d",
    }


def test_search_with_repeated_groups_does_not_overflow_stack_on_long_text(dataset):
    long_text_df = dataset.filter("comment_id = 'a'").withColumn(
        "comment_body", F.lit("lost " + "my\nold " * 15_000 + "job")
    )
    views = [
        View(1, search_term=r"lost(.|\n)*job"),
        View(2, search_term=r"(\w+\s)+job"),
    ]
    assert collect_comments_by_view(Pages(long_text_df, views).search()) == {
        1: "a",
        2: "a",
    }


def test_query_plan_size_does_not_grow_with_view_count(spark, dataset, capsys):
    def build_pages(num_views):
        return Pages(
            dataset,
            spark.range(num_views).selectExpr(
                "id AS view_id", "int(id % 5 + 1) AS severity_min"
            ),
        )

    def get_plan_length(df):
        df.explain("formatted")
        return len(capsys.readouterr().out)

    many_views_df = build_pages(25_000).headline_figures()
    assert get_plan_length(many_views_df) < 1.2 * get_plan_length(
        build_pages(2).headline_figures()
    )
    assert collect_rounded_rows(many_views_df.groupBy("comments").count()) == [
        (2, 15_000),
        (4, 5_000),
        (5, 5_000),
    ]


def test_trends_compare_with_previous_calendar_month(dataset):
    trends = summaries.compute_monthly_trends(dataset)
    assert collect_rounded_rows(
        trends,
        "comment_month",
        CATEGORY,
        "comments",
        "share_of_month",
        "comments_change",
    ) == [
        ("2024-01", "hype", 1, 0.333, None),
        ("2024-01", "job_loss", 2, 0.667, None),
        ("2024-02", "hype", 1, 1.0, 0),
        ("2024-03", "job_loss", 1, 1.0, 1),
    ]


def test_lift_compares_occupation_share_with_overall_share(dataset):
    assert collect_rounded_rows(
        summaries.summarise_occupation_by_category(dataset),
        OCCUPATION,
        CATEGORY,
        "share_of_occupation",
        "lift",
    ) == [
        ("legal", "hype", 0.667, 1.333),
        ("legal", "job_loss", 0.333, 0.667),
        ("trades", "hype", 0.333, 0.667),
        ("trades", "job_loss", 0.667, 1.333),
    ]


def test_fallback_audit_excludes_null_post_ids_from_post_stats(table):
    rows = [("x", "p", "post_title_fallback")] * 2 + [
        ("x", None, "post_title_fallback")
    ] * 3
    rows += [("x", "q", "comment"), ("y", "q", "comment")]
    labelled_df = table(
        f"{CATEGORY} string, post_id string, label_source string", *rows
    )
    assert collect_rounded_rows(label_reports.audit_title_fallback(labelled_df)) == [
        ("x", 6, 1, 5, 0.833, 1, 2),
        ("y", 1, 1, 0, 0.0, 0, 0),
    ]


def test_distributions_sort_severities_by_level_and_other_labels_by_count(dataset):
    result = label_reports.compute_distributions(
        dataset, ["impact_severity", "topic_id"]
    )
    assert collect_rounded_rows(
        result, "dimension", "list_position", "label", "comments"
    ) == [
        *[
            ("impact_severity", position, level, count)
            for position, (level, count) in enumerate(zip("1235", (1, 2, 1, 2)), 1)
        ],
        *[
            ("topic_id", position, str(position), 4 - position)
            for position in (1, 2, 3)
        ],
    ]
