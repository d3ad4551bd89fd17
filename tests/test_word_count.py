from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from threadmill.functions.text import word_count


def test_word_count_handles_mixed_whitespace(table):
    # Synthetic data: every short combination of letters and whitespace.
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé \n\xa0", repeat=length)
    ]
    counts_df = table("text string", *zip(texts)).select(
        "text", word_count(F.col("text"))
    )
    assert dict(counts_df.collect()) == {text: len(text.split()) for text in texts}


def test_word_count_uses_fast_path_for_plain_ascii(table, monkeypatch):
    monkeypatch.setattr(F, "regexp_count", lambda *_: F.lit(-1))
    assert (
        table("text string", ("it's plain text.",))
        .select(word_count(F.col("text")))
        .first()[0]
        == 3
    )
