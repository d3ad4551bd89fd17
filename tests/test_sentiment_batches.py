"""Tests for sentiment scoring of multiple synthetic texts in a single batch."""

from __future__ import annotations

import math

import pytest

from threadmill.operators import dictionary, sentiment


def test_batched_lexicon_lookup_does_not_leak_context_between_rows(table, monkeypatch):
    entries = [
        ("good", "valence", 2.0),
        ("mäh", "valence", -3.0),
        ("very", "booster", 0.5),
        ("isn't", "negator", 0.0),
    ]
    lexicon = table("word string, kind string, weight double", *entries)
    valence_sums = {
        "good isn't very": 2,
        "Good": 2,
        "": 0,
        None: 0,
        "very—MÄH good_good": 0.5,
        "isn't…good": -1.48,
    }
    comments_df = table(
        "comment_id int, comment_body string", *enumerate(valence_sums)
    ).coalesce(1)
    monkeypatch.delattr(dictionary, "look_up")
    scored_rows = sorted(sentiment.with_sentiment(comments_df, lexicon).collect())
    expected_scores = [
        round(total / math.sqrt(total**2 + 15), 4) for total in valence_sums.values()
    ]
    assert [row.sentiment_compound for row in scored_rows] == pytest.approx(
        expected_scores
    )
    monkeypatch.setattr(dictionary, "MAX_INLINE_WORDS", 1)
    assert (
        sorted(sentiment.with_sentiment(comments_df, lexicon).collect()) == scored_rows
    )
