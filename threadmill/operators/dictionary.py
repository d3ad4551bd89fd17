"""Look up comment tokens in a dictionary table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.literals import look_up
from threadmill.operators.joins import join_group_values

# Dictionaries with up to this many words are inlined in the query plan to avoid shuffling the comments.
MAX_INLINE_WORDS = 20_000


def collect_inline_entries(dictionary: DataFrame) -> dict[str, Any] | None:
    """Collect a ``word`` to ``entry`` mapping, or return None if the dictionary is too large to inline."""
    rows = dictionary.select("word", "entry").limit(MAX_INLINE_WORDS + 1).collect()
    return (
        {row.word: row.asDict(recursive=True)["entry"] for row in rows}
        if len(rows) <= MAX_INLINE_WORDS
        else None
    )


def with_dictionary_entries(
    comments: DataFrame, tokens_col: str, dictionary: DataFrame, output_col: str
) -> DataFrame:
    """Add the array ``output_col`` with the dictionary entry for each token in ``tokens_col``, or null if not found.

    ``dictionary`` has a unique ``word`` and an ``entry`` of any type. If it is too large to inline, it is
    joined instead, which requires ``comment_id`` to be unique.
    """
    if (mapping := collect_inline_entries(dictionary)) is not None:
        entry_type = dictionary.schema["entry"].dataType.simpleString()
        return comments.withColumn(
            output_col,
            F.transform(tokens_col, lambda token: look_up(mapping, entry_type, token)),
        )

    tokens = comments.select(
        "comment_id", F.posexplode(tokens_col).alias("position", "word")
    )
    matches = (
        join_group_values(tokens, dictionary, ["word"])
        .groupBy("comment_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "entry"))).alias(
                "_found"
            )
        )
    )
    entries = F.transform(tokens_col, lambda _, position: F.col("_found")[position])
    return comments.join(matches, "comment_id", "left").select(
        *comments.columns, entries.alias(output_col)
    )
