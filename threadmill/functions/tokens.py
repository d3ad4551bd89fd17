"""Vectorized tokenization of Arrow batches, for steps that do not need a Spark row or array element per token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_for_tokenizing(text: Column, token_pattern: str) -> Column:
    """Lowercase the text for ``split_tokens``, treating null as empty.

    Non-ASCII text is reduced to its ``token_pattern`` matches, so only Spark classifies non-ASCII characters.
    """
    text = F.coalesce(text, F.lit(""))
    matches = F.array_join(
        F.regexp_extract_all(F.lower(text), F.lit(token_pattern), 0), " "
    )
    return F.when(text.rlike(r"\A\p{ASCII}*+\z"), F.lower(text)).otherwise(matches)


def split_tokens(
    texts: pa.Array, extra_chars: str, min_bytes: int = 1
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the output of ``normalize_for_tokenizing`` and return the tokens, in order, with their row indices.

    A token is a run of letters, digits and ASCII ``extra_chars`` that is at least ``min_bytes`` long.
    """
    translation_table = bytes(
        (
            byte
            if byte > 127 or chr(byte).isalnum() or chr(byte) in extra_chars
            else ord(" ")
        )
        for byte in range(256)
    )
    *metadata_buffers, data_buffer = texts.buffers()
    translated_buffers = [
        *metadata_buffers,
        pa.py_buffer(bytes(data_buffer or b"").translate(translation_table)),
    ]
    token_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            texts.type, len(texts), translated_buffers, offset=texts.offset
        )
    )
    is_token = pc.greater_equal(pc.binary_length(token_lists.flatten()), min_bytes)
    return (
        token_lists.flatten().filter(is_token),
        token_lists.value_parent_indices().filter(is_token).to_numpy(),
    )
