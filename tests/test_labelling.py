"""Tests for comment labelling and sentiment scoring, using synthetic comments, rules and lexicons."""

from __future__ import annotations

import math

import pytest

from threadmill.operators.labelling import with_keyword_labels, with_weak_labels
from threadmill.operators.rules import load_rules
from threadmill.operators.sentiment import SENTIMENT_COLUMNS, with_sentiment
from threadmill.operators.taxonomy import THEMES


@pytest.fixture
def rules(table):
    """Return labelling rules in which each theme matches the first word of its name."""
    rows = [
        *[("theme", theme, 1, rf"\b{theme.split('_')[0]}\b") for theme in THEMES],
        ("occupation", "care", 2, r"\bnurses?\b"),
        ("occupation", "trades", 1, r"\broofers?\b"),
        ("occupation", "broken", 0, "(nurse"),
        ("keyword_theme", "freelance", 1, "gig"),
        ("keyword_theme", "reskilling", 2, "retrain"),
        ("keyword_occupation", "software", 1, "it"),
    ]
    schema = (
        "rule_id bigint, rule_set string, target string, priority int, pattern string"
    )
    return load_rules(
        table(schema, *[(rule_id, *row) for rule_id, row in enumerate(rows)])
    )


def test_category_severity_and_title_fallback(table, rules):
    cases = [
        ("job hiring ai", "", "comment", "direct_displacement", 5),
        ("entry hiring", "", "comment", "hiring_market_disruption", 4),
        ("replacement entry", "", "comment", "entry_level_pressure", 4),
        ("career replacement", "", "comment", "replacement_risk", 4),
        ("replacement", "career", "comment", "replacement_risk", 3),
        ("macro safe", "", "comment", "safe_jobs_discussion", 3),
        ("quality adaptation", "", "comment", "adaptation_reskilling", 2),
        ("productivity AI", "job", "comment", "ai_hype_skepticism", 1),
        ("nothing", "job", "post_title_fallback", "direct_displacement", 3),
        (None, "hiring", "post_title_fallback", "hiring_market_disruption", 2),
        ("jobs", None, "post_title_fallback", "general_discussion", 2),
    ]
    comments_df = table(
        "comment_body string, post_title string", *[case[:2] for case in cases]
    )
    label_columns = ["label_source", "primary_disruption_category", "impact_severity"]
    assert (
        with_weak_labels(comments_df, rules)
        .select(*comments_df.columns, *label_columns)
        .collect()
        == cases
    )


def test_occupation_uses_rule_priority_and_falls_back_to_title(table, rules):
    cases = [
        ("a nurse and a roofer", "", "trades", "comment"),
        ("nurses", "roofers", "care", "comment"),
        ("me too", "roofers", "trades", "post_title"),
        ("me too", None, "unknown", "comment"),
    ]
    comments_df = table(
        "comment_body string, post_title string", *[case[:2] for case in cases]
    )
    label_columns = ["occupation_bucket", "occupation_bucket_source"]
    assert (
        with_weak_labels(comments_df, rules)
        .select(*comments_df.columns, *label_columns)
        .collect()
        == cases
    )


def test_missing_title_column_is_treated_as_empty(table, rules):
    row = with_weak_labels(table("comment_body string", ("nothing",)), rules).first()
    assert (row.primary_disruption_category, row.post_context_safe_jobs_flag) == (
        "general_discussion",
        0,
    )


def test_keywords_match_substrings(table, rules):
    labelled_df = with_keyword_labels(
        table("comment_body string", ("GIGS with Retraining",), ("no",)), rules
    )
    assert labelled_df.select(
        "mentions_freelance", "occupation_bucket", "primary_disruption_category"
    ).collect() == [
        (1, "software", "adaptation_reskilling"),
        (0, "unknown", "general_ai_workforce_discussion"),
    ]


def test_labelling_plan_has_no_shuffle_or_python_udf(spark, small_dir, rules, capsys):
    with_weak_labels(
        spark.read.parquet(str(small_dir / "raw_comments.parquet")), rules
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_sentiment_applies_boosters_and_negation(table):
    lexicon = table(
        "word string, kind string, weight double",
        *[
            ("good", "valence", 2.0),
            ("bad", "valence", -3.0),
            ("very", "booster", 0.5),
            ("isn't", "negator", 0.0),
        ],
    )
    cases = {
        "GOOD, good": [2, 2],
        "very bad": [0, -3.5],
        "very so good": [0, 0, 2],
        "isn't isn't very good": [0, 0, 0, 2.5 * -0.74],
        "isn't a b c good": [0, 0, 0, 0, 2],
        "?!": [],
    }
    scored_rows = (
        with_sentiment(table("comment_body string", *zip(cases)), lexicon)
        .select(*SENTIMENT_COLUMNS)
        .collect()
    )
    for row, valences in zip(scored_rows, cases.values(), strict=True):
        polarity_sums = [
            sum(1 - v for v in valences if v < 0),
            valences.count(0),
            sum(v + 1 for v in valences if v > 0),
        ]
        compound = round(sum(valences) / math.sqrt(sum(valences) ** 2 + 15), 4)
        assert row[:4] == pytest.approx(
            [*(score / (sum(polarity_sums) or 1) for score in polarity_sums), compound]
        )
    assert [row.sentiment_label[:3] for row in scored_rows] == [
        "pos",
        "neg",
        "pos",
        "neg",
        "pos",
        "neu",
    ]
