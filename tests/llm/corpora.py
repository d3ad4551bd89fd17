"""Synthetic text generators for tests."""

from __future__ import annotations

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "un",
    "sé",
    "ba",
    "rü",
    "ting",
    "do",
    "ve",
    "ñor",
    "pa",
    "shi",
    "en",
    "gu",
)


def words(count: int, seed: int) -> list[str]:
    """Generate ``count`` nonsense words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(count: int, seed: int) -> str:
    """Format the output of ``words`` as sentences and lines."""
    word_list = words(count, seed)
    sentences = [
        " ".join(word_list[start : start + 11]).capitalize() + "."
        for start in range(0, count, 11)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )
