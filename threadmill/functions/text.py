"""Text column expressions. Whitespace, letters and digits follow their Unicode definitions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SLUG_LENGTH = 70
EMPTY_SLUG = "forum_post"


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in the text."""
    # Fast path: most texts are ASCII words separated by single spaces, and counting spaces is much cheaper.
    is_single_spaced_ascii = (
        text.rlike(r"\A[!-~][ -~]*+\z") & ~text.contains("  ") & ~text.endswith(" ")
    )
    num_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return F.when(is_single_spaced_ascii, num_spaces + 1).otherwise(
        F.regexp_count(text, F.lit(r"(?U)\S+"))
    )


def has_min_words(text: Column, min_words: int) -> Column:
    """Check whether the text has at least ``min_words`` words, stopping the scan once that many are found."""
    return text.rlike(rf"(?U)\A(?:\s*+\S++){{{max(min_words, 0)}}}+")


def is_one_of(text: Column, values: Iterable[str]) -> Column:
    """Check whether the text equals one of the ASCII ``values``, ignoring case without lowercasing long text."""
    return text.rlike(rf"(?i)\A(?:{'|'.join(map(re.escape, values))})\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def slugify(text: Column) -> Column:
    """Convert the text to a short, filename-safe slug with URLs removed."""
    without_urls = F.regexp_replace(F.lower(text), r"(?U)http\S+", "")
    slug = F.btrim(F.regexp_replace(without_urls, "[^a-z0-9]+", "_"), F.lit("_"))
    return F.coalesce(
        F.nullif(F.left(slug, F.lit(SLUG_LENGTH)), F.lit("")), F.lit(EMPTY_SLUG)
    )


def display_name(label: Column) -> Column:
    """Format a label for display: ``ai_hype-cycle`` becomes ``Ai Hype-Cycle`` and null becomes ``Unknown``."""
    tokens = F.regexp_extract_all(
        F.replace(label, F.lit("_"), F.lit(" ")), F.lit(r"\p{L}+|\P{L}+"), 0
    )
    title_cased = F.transform(
        tokens,
        lambda token: F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        ),
    )
    return F.coalesce(F.array_join(title_cased, ""), F.lit("Unknown"))


def row_digest(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns for change detection. Null and empty values hash differently."""
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), json_options), 256))
