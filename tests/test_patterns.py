"""Tests that the merged regex matcher agrees with running ``re.search`` on each pattern individually."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from threadmill.functions.patterns import (
    find_invalid_patterns,
    match_patterns,
    match_substrings,
)


@pytest.fixture
def assert_matches_like_python(table):
    def assert_matches(patterns, texts):
        df = table("text string", *zip(texts)).withColumn(
            "hits", match_patterns(F.col("text"), patterns)
        )
        for text, matched_indices in df.collect():
            expected = {
                pattern
                for pattern in patterns
                if re.search(pattern, text or "", re.IGNORECASE)
            }
            assert {patterns[index] for index in matched_indices} == expected, repr(
                text
            )

    return assert_matches


def test_case_folding_word_boundaries_and_whitespace_are_unicode_aware(
    assert_matches_like_python,
):
    patterns = [
        r"\bsacked\b",
        r"\blet\s+go\b",
        r"\blost.*job\b",
        r"\bcole\b",
        r"\brésumé\b",
        r"\bfirst\b",
        r"\bOK\b",
    ]
    texts = [
        *[
            "ſAC\u212aED",
            "ransacked",
            "_sacked",
            "2sacked",
            "sacked²",
            "❤️sacked",
            "𐐀sacked",
            "sacked\u0301",
        ],
        *[
            "let\xa0go",
            "let\u2028 go",
            "lost\rjob",
            "lost\u2028job",
            "lost\njob",
            "lost jobs",
        ],
        *["École", "RÉSUMÉ", "résumés", "FİRST", "fırst", "ok", "", None],
    ]
    assert_matches_like_python(patterns, texts)


def test_unmergeable_patterns(assert_matches_like_python):
    patterns = [
        r"\bab|cd",
        r"\babc?\b",
        r"\b(ab|cd)?e",
        r"\b(ab)\1",
        r"^ab",
        r"\bab[|(]",
        r"\bab(?<!xab)",
        "",
        r"b\B",
    ]
    assert_matches_like_python(
        patterns, ["ab", "xcd", "x ab", "e", "abab", "ab(", "ab|", "", None]
    )


def test_random_patterns_with_shared_prefixes(assert_matches_like_python):
    rng = random.Random(11)
    prefixes = ["a", "ab", "abc", "b", "Ba", "(ab|c)", "(?:b|bc)", "k", "s"]
    fragments = [
        "a",
        "b",
        "s?",
        r"\s+",
        r"[-\s]?",
        ".*",
        ".",
        r"\b",
        "(a|bc)",
        "é",
        r"\w+",
        "[a-c]*",
        r"\W",
        "$",
    ]
    patterns = [
        rf"\b{rng.choice(prefixes)}" + "".join(rng.choices(fragments, k=i % 5))
        for i in range(150)
    ]
    texts = [
        "".join(rng.choices("aabbcsAB  -_1é\n\xa0ſ\u212a🙂", k=i % 14))
        for i in range(600)
    ]
    assert_matches_like_python(patterns, texts)


def test_matches_at_end_of_long_text(assert_matches_like_python):
    assert_matches_like_python(
        [r"\bapplied\s+.*\bno\s+reply\b"],
        ["applied " + "and waited " * 100_000 + "no reply"],
    )


def test_repeated_groups_are_safe_on_long_texts(assert_matches_like_python):
    patterns = [
        r"lost(.|\n)*job",
        r"(\w+\s)+job",
        r"\blost(?:\s\w+){2,}\sjob",
        r"\bjob\b",
    ]
    assert_matches_like_python(
        patterns, ["lost " + "my\nold " * 15_000 + "job", "lost", None]
    )


def test_supports_large_pattern_sets(assert_matches_like_python):
    words = ["".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    patterns = [rf"\b{word}\b" for word in words[:20_001]] + [
        f"{word}$" for word in words[-400:]
    ]
    assert_matches_like_python(patterns, [f"{words[0]} {words[20_000]} x{words[-1]}"])


def test_substrings_are_literal_and_match_inside_words(table):
    matches_col = match_substrings(F.col("text"), ["it", " it ", "a.c", "UP"])
    df = table("text string", ("WITH abc UP",), ("do it a.c",), (None,))
    assert [row[0] for row in df.select(matches_col).collect()] == [[0], [0, 1, 2], []]


def test_find_invalid_patterns(spark):
    assert find_invalid_patterns(spark, ["(open", "[a", "*", r"\bfine\b"]) == {
        "(open",
        "[a",
        "*",
    }
