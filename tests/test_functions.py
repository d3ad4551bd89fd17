from __future__ import annotations

import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadmill.functions import text, times, vectors
from threadmill.functions.literals import look_up
from threadmill.functions.numbers import parse_number


@pytest.fixture
def check(table):
    """Return a helper that asserts a column expression maps each input to its expected value."""

    def assert_expression(expression, cases, data_type="string"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        result_df = table(
            f"given {data_type}", *[(value,) for value, _ in cases]
        ).select(expression(F.col("given")))
        assert result_df.toArrow().column(0).to_pylist() == [
            expected for _, expected in cases
        ]

    return assert_expression


def test_parse_number_accepts_only_finite_decimals(check):
    invalid_inputs = [
        "",
        "NaN",
        "inf",
        "1e400",
        "1.5d",
        "1f",
        "1,204",
        "0x10",
        "\t4",
        "4\n",
        "٣",
        ".",
        None,
    ]
    check(
        parse_number,
        {
            " 12 ": 12.0,
            "1e2": 100.0,
            "-.5": -0.5,
            "+3.": 3.0,
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_text_functions_handle_unicode_whitespace(check):
    check(
        text.word_count,
        {"a\xa0b\u3000c\nd": 4, " \u2028": 0, "a\u200bb": 1, None: None},
    )
    check(
        lambda body: text.has_min_words(body, 3),
        {"a\xa0b c": True, " abc de ": False, "": False},
    )
    check(text.strip_whitespace, {"\u2009 a b\t": "a b", "  ": ""})


def test_slugify(check):
    cases = {
        "See HTTPS://forum.example/x NOW!": "see_now",
        "http alone": "http_alone",
        "Café — crème": "caf_cr_me",
        "a" * 69 + " bc": "a" * 69 + "_",
        "?!": "forum_post",
        None: "forum_post",
    }
    check(text.slugify, cases)


def test_display_name_uses_title_case(check):
    labels = ["ai_hype_skepticism", "AI-generated", "3d_art", "it's_éCOLE", ""]
    check(
        text.display_name,
        {label: label.replace("_", " ").title() for label in labels}
        | {None: "Unknown"},
    )


def test_epoch_conversions_use_utc_and_round_down(check):
    check(times.parse_epoch, {"9e9": 9e9, "1712345678000": None})
    format_cases = {
        1704067199.9: "2023-12-31 23:59:59",
        -0.5: "1969-12-31 23:59:59",
        1e13: None,
        math.nan: None,
    }
    check(times.format_epoch, format_cases, "double")
    check(times.utc_month, {1704067199.9: "2023-12", 1704067200.0: "2024-01"}, "double")
    check(
        times.epoch_to_timestamp,
        {1.25: datetime(1970, 1, 1, 0, 0, 1, 250_000, UTC)},
        "double",
    )


def test_parse_iso_timestamp_defaults_to_utc_without_offset(check):
    noon = datetime(2024, 3, 1, 12, tzinfo=UTC)
    check(
        times.parse_iso_timestamp,
        {"2024-03-01 12:00:00": noon, "2024-03-01T14:00:00+02:00": noon, "soon": None},
    )


def test_vector_validation_and_normalization(check):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    cases = [([0.0, -1e-30], True), *[(vector, False) for vector in invalid_vectors]]
    check(lambda vector: vectors.is_valid_vector(vector, 2), cases, "array<float>")
    check(
        vectors.l2_normalize,
        [([3.0, -4.0], [0.6, -0.8]), ([0.0, 0.0], [0.0, 0.0])],
        "array<float>",
    )


def test_find_nearest_centres_breaks_ties_by_lowest_index_in_every_tile(monkeypatch):
    monkeypatch.setattr(vectors, "TILE_SIZE", 4)
    centres = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 0.0]])
    points = np.array([[0.9, 0.0], [0.5, 0.5], [0.1, 0.8]])
    assert vectors.find_nearest_centres(points, centres).tolist() == [0, 0, 1]


def test_look_up(check):
    mapping = {f"wörd {index}": index for index in range(300)} | {"": -1, "'\\\"": -2}
    check(
        lambda key: look_up(mapping, "int", key), mapping | {"absent": None, None: None}
    )
