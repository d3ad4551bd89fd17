"""Tests for URL filtering. All URLs in this file are fake."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import words
from threadmill.llm.url_filter import fit_url_model, classify_urls

PAGES = "page_id bigint, url string"
RULES = "rule string, verdict string"
EXAMPLES = "url string, verdict string"


def labelled(count, seed):
    """Generate (url, verdict) examples. Blocked URLs have "casino" in the host or "pills" in the path."""
    templates = [
        ("https://{}.example/{}", "allow"),
        ("https://www.{}-news.example/articles/{}", "allow"),
        ("https://{}casino.example/{}", "block"),
        ("https://www.{}.example/PILLS/{}", "block"),
    ]
    pairs = zip(words(count, seed), words(count, seed + 1))
    return [
        (templates[n % 4][0].format(*pair), templates[n % 4][1])
        for n, pair in enumerate(pairs)
    ]


def collect_url_verdicts(table, urls, rules, model):
    pages = table(PAGES, *enumerate(urls)).withColumns(
        {name: F.lit(1) for name in ("host", "rule", "rules", "winner")}
    )
    return classify_urls(pages, table(RULES, *rules), model).sort("page_id").collect()


@pytest.mark.parametrize("max_training_rows", [20_000, 150])
def test_model_accuracy_on_held_out_urls(table, max_training_rows):
    model = fit_url_model(
        table(EXAMPLES, *labelled(400, 1), (None, "block"), ("http://x/", None)),
        max_training_rows,
    )
    urls, verdicts = zip(*labelled(200, 7))
    assert (
        sum(
            row.verdict == verdict
            for row, verdict in zip(
                collect_url_verdicts(table, urls, [], model), verdicts
            )
        )
        >= 196
    )
    rows = collect_url_verdicts(
        table,
        [urls[2], f"{urls[0]}/{'pills/' * 50_000}"],
        [(urls[2].split("/")[2], "allow")],
        model,
    )
    assert [(row.verdict, row.block_probability > 0.5) for row in rows] == [
        ("allow", True),
        ("block", True),
    ]


@pytest.mark.parametrize("salted", [False, True])
def test_longest_matching_rule_takes_precedence(table, request, salted):
    if salted:
        request.getfixturevalue("large_data_paths")
    rules = [
        ("test/", "allow"),
        ("shop.test/es/", "block"),
        ("a.shop.test/", "allow"),
        ("b.test/", "allow"),
    ]
    rules += [
        ("test/xy", "block"),
        ("test/xy", "block"),
        (None, "block"),
        ("test/zzzzzz", "maybe"),
    ]
    expected = {
        "HTTP://WWW.Shop.Test/es/1?x=/de/#y": (
            "www.shop.test",
            "/es/1",
            "shop.test/es/",
            "block",
        ),
        "http://a.shop.test/es/": ("a.shop.test", "/es/", "shop.test/es/", "block"),
        "http://shop.test/ES/": ("shop.test", "/ES/", "test/", "allow"),
        "http://myshop.test/es/": ("myshop.test", "/es/", "test/", "allow"),
        "http://b.test/xy": ("b.test", "/xy", "test/xy", "block"),
        "x://É.test/zzzzzz\n://other": (
            "É.test",
            "/zzzzzz\n://other",
            "test/",
            "allow",
        ),
        "http://shop.test?to=/es/": ("shop.test", "", None, "allow"),
        "shop.test/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(
        table, 3 * list(expected), rules, fit_url_model(table(EXAMPLES))
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == 3 * list(
        expected.values()
    )


def test_handles_rules_and_pages_skewed_to_single_host(spark, table):
    ids_df = spark.range(60_000)
    rules = ids_df.filter("id % 2 = 0").selectExpr(
        "concat('tube.test/v/', id) AS rule", "'block' AS verdict"
    )
    pages = ids_df.selectExpr(
        "id AS page_id", "concat('http://www.tube.test/v/', id) AS url"
    )

    def get_expected_rule(page_id):
        even_prefix = str(page_id).rstrip("13579")
        return f"tube.test/v/{even_prefix}" if even_prefix else None

    result = classify_urls(pages, rules, fit_url_model(table(EXAMPLES))).select(
        "page_id", "rule"
    )
    assert dict(result.collect()) == {
        page_id: get_expected_rule(page_id) for page_id in range(60_000)
    }


def test_empty_input_returns_no_rows(table):
    assert (
        collect_url_verdicts(
            table, [], [("test/", "allow")], fit_url_model(table(EXAMPLES))
        )
        == []
    )
