"""Tests that the k-means job's optimized steps match the unoptimized results, using synthetic comments and vectors."""

from __future__ import annotations

import random
import re
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.forum import write_inputs
from threadmill.functions.patterns import match_patterns
from threadmill.functions.vectors import norm
from threadmill.operators import cleaning
from threadmill.plans import topics

EMBEDDINGS_SCHEMA = "comment_id string, embedding array<float>"


def test_patterns_with_unique_prefixes_are_matched_by_scan_alone(table):
    rng = random.Random(3)
    words = ["".join(letters) for letters in product(ascii_lowercase, "aks")] + [
        "a",
        "k",
        "sss",
    ]
    fragments = [
        "s?",
        r"\s+",
        r"[-\s]?",
        ".*",
        r"\b",
        r"\b",
        "(a|ks)",
        "é",
        r"\w+",
        r"\W",
        "$",
    ]
    patterns = [
        rf"\b{word}" + "".join(rng.choices(fragments, k=i % 4))
        for i, word in enumerate(words)
    ]
    patterns += [r"\bzebras?\b", r"\bzebras?\b"]
    separators = [*"    -_1\n~sKé\xa0ſK🙂𐐀́", ""]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(i % 5))
        for i in range(2_000)
    ]
    matches_col = match_patterns(F.col("text"), patterns)

    assert "zebra(?<!" not in str(matches_col)
    for text, actual in (
        table("text string", *zip([*texts, "ZEBRAS!", "zebrass"]))
        .select("text", matches_col)
        .collect()
    ):
        expected = {
            index
            for index, pattern in enumerate(patterns)
            if re.search(pattern, text, re.IGNORECASE)
        }
        assert set(actual) == expected, repr(text)


def test_unused_comments_are_counted_without_rerunning_cleaning(
    spark, table, store, monkeypatch
):
    input_dir = write_inputs(store)
    input_store = store.folder("inputs")
    template_df = input_store.read("raw_comments.parquet").filter("row_id = 0")
    bodies = {
        "short": "only seven words are in this one",
        "bare": "eight words but no vector for this one",
        "out": "no",
    }
    for row_id, (comment_id, body) in enumerate(bodies.items(), 100):
        overrides = {
            "row_id": F.lit(row_id).cast("long"),
            "comment_id": F.lit(comment_id),
            "comment_body": F.lit(body),
        }
        input_store.append("raw_comments.parquet", template_df.withColumns(overrides))
    vectors = [
        (comment_id, [1.0] * 32) for comment_id in ("short", "short", "out", "unknown")
    ]
    input_store.append("comment_vectors.parquet", table(EMBEDDINGS_SCHEMA, *vectors))
    monkeypatch.setattr(
        cleaning,
        "clean_comments_without_text",
        lambda *_: pytest.fail("cleaned a second time"),
    )

    result_df = topics.fit_kmeans_topics(spark, input_dir, store.root)

    assert sorted(row.comment_id for row in result_df.collect()) == sorted(
        f"c{index}" for index in range(12)
    )
    assert store.read_json("kmeans_topics/reports/input") == {
        "rows_available": 14,
        "rows_used": 12,
    }
