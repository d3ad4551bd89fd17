"""Lexicon-based sentiment scoring with boosters and negation, following Hutto and Gilbert (2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.tokens import split_tokens, normalize_for_tokenizing
from threadmill.functions.vectors import to_vectors
from threadmill.operators.dictionary import (
    collect_inline_entries,
    with_dictionary_entries,
)

SENTIMENT_COLUMNS = (
    "sentiment_neg",
    "sentiment_neu",
    "sentiment_pos",
    "sentiment_compound",
    "sentiment_label",
)

TOKEN_PUNCTUATION = "'"
TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}{TOKEN_PUNCTUATION}]+"
# VADER constants: the multiplier for a negated valence, the negation lookback in tokens, the
# term that normalises the sum to (-1, 1), and the half-width of the neutral range.
NEGATION_FACTOR = -0.74
NEGATION_WINDOW = 3
NORMALISATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05


def with_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the negative, neutral and positive proportions, the compound score and its label.

    ``lexicon`` maps each ``word`` to a ``kind`` (valence, booster or negator) and a ``weight``.
    """
    dictionary = lexicon.selectExpr(
        "word",
        """struct(if(kind = 'valence', double(weight), 0) AS valence,
                  if(kind = 'booster', double(weight), 0) AS boost,
                  kind = 'negator' AS negates) AS entry""",
    )
    sums = {
        name: F.col("_sums")[index]
        for index, name in enumerate(("_sum", "_neg", "_neu", "_pos"))
    }
    scores = {
        "sentiment_neg": "coalesce(try_divide(_neg, _neg + _neu + _pos), 0)",
        "sentiment_neu": "coalesce(try_divide(_neu, _neg + _neu + _pos), 0)",
        "sentiment_pos": "coalesce(try_divide(_pos, _neg + _neu + _pos), 0)",
        "sentiment_compound": f"round(_sum / sqrt(_sum * _sum + {NORMALISATION_ALPHA}), 4)",
    }
    label = f"""
        CASE WHEN sentiment_compound >= {NEUTRAL_THRESHOLD}D THEN 'positive'
             WHEN sentiment_compound <= -{NEUTRAL_THRESHOLD}D THEN 'negative'
             ELSE 'neutral' END"""
    return (
        _with_sentiment_sums(comments, dictionary)
        .withColumns(sums)
        .withColumns({name: F.expr(sql) for name, sql in scores.items()})
        .withColumn("sentiment_label", F.expr(label))
        .drop("_sums", *sums)
    )


def _with_sentiment_sums(comments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``_sums`` array. Words are looked up in the UDF, or by a join if the dictionary cannot be inlined."""
    if (inline_entries := collect_inline_entries(dictionary)) is None:

        @F.arrow_udf("array<double>")
        def sum_entry_sentiment(entry_lists: pa.Array) -> pa.Array:
            return _sums(
                entry_lists.flatten(),
                entry_lists.value_parent_indices().to_numpy(),
                len(entry_lists),
            )

        tokens = F.regexp_extract_all(
            F.lower(F.coalesce("comment_body", F.lit(""))), F.lit(TOKEN_PATTERN), 0
        )
        joined = with_dictionary_entries(
            comments.withColumn("_tokens", tokens), "_tokens", dictionary, "_words"
        )
        return joined.withColumn("_sums", sum_entry_sentiment("_words")).drop(
            "_tokens", "_words"
        )

    entry_type = pa.struct(
        {"valence": pa.float64(), "boost": pa.float64(), "negates": pa.bool_()}
    )
    words = pa.array(list(inline_entries), pa.string())
    entries = pa.array(list(inline_entries.values()), entry_type)

    @F.arrow_udf("array<double>")
    def sum_text_sentiment(texts: pa.Array) -> pa.Array:
        batch_tokens, row_ids = split_tokens(texts, TOKEN_PUNCTUATION)
        return _sums(
            entries.take(pc.index_in(batch_tokens, words)), row_ids, len(texts)
        )

    return comments.withColumn(
        "_sums",
        sum_text_sentiment(
            normalize_for_tokenizing(F.col("comment_body"), TOKEN_PATTERN)
        ),
    )


def _sums(entries: pa.StructArray, row_ids: np.ndarray, num_rows: int) -> pa.Array:
    """Compute each text's total valence and negative, neutral and positive sums from per-token entries and row ids."""
    valence, boost, negates = (
        field.cast(pa.float64()).fill_null(0).to_numpy() for field in entries.flatten()
    )
    scored_idx = np.flatnonzero(valence)

    def lag(field: np.ndarray, offset: int) -> np.ndarray:
        lagged_idx = np.maximum(scored_idx - offset, 0)
        return np.where(
            (scored_idx >= offset) & (row_ids[lagged_idx] == row_ids[scored_idx]),
            field[lagged_idx],
            0,
        )

    negated = sum(lag(negates, offset) for offset in range(1, NEGATION_WINDOW + 1)) > 0
    scores = (
        valence[scored_idx] + lag(boost, 1) * np.sign(valence[scored_idx])
    ) * np.where(negated, NEGATION_FACTOR, 1)
    weights = (
        scores,
        np.where(scores < 0, 1 - scores, 0),
        scores != 0,
        np.where(scores <= 0, 0, scores + 1),
    )
    total, negative, non_neutral, positive = (
        np.bincount(row_ids[scored_idx], weight, num_rows).astype(float)
        for weight in weights
    )
    return to_vectors(
        np.column_stack(
            [
                total,
                negative,
                np.bincount(row_ids, minlength=num_rows) - non_neutral,
                positive,
            ]
        )
    )
