"""Language-agnostic, document-level features for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.llm import arrays

# Bytes not listed here default to the "symbol" class.
BYTE_CLASSES = {
    "symbol": b"",
    "letter": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": b".,;:?'\"()-",
    "exclamation": b"!",
    "space": b" \t",
    "line_break": b"\n\r",
}
FEATURES = (
    *(f"{name}_bytes" for name in BYTE_CLASSES),
    "words_opening_with_symbol",
    "words_closing_with_symbol",
    "short_words",
    "very_long_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
    "log_words",
)

# Pseudocounts added to each ratio's denominator to avoid extreme values for very short texts.
_PSEUDO_BYTES, _PSEUDO_WORDS = 40, 8


def text_features(text: Column | str) -> Column:
    """Return the text's ``FEATURES`` as an array. All values are 0 for null or empty text."""

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                _compute_features(texts[row_slice])
                for row_slice in arrays.slices_by_size(texts)
            ]
        )
        return arrays.to_list_array(
            values.astype(np.float32).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
        )

    return features(text)


def _compute_features(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.texts_to_bytes(texts)
    num_rows = len(texts)
    num_classes = len(BYTE_CLASSES)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    class_ids = byte_to_class[data]
    text_lengths = np.diff(offsets)
    byte_counts = np.bincount(
        np.repeat(np.arange(num_rows) * num_classes, text_lengths) + class_ids,
        minlength=num_rows * num_classes,
    )

    words = arrays.find_true_runs(~arrays.is_space(data), offsets)
    hashes = arrays.hash_words(data, words).values
    word_lengths = words.ends - words.starts
    word_counts = np.diff(words.offsets)
    row_indices = np.repeat(np.arange(num_rows), word_counts)
    trigrams = arrays.mix64(arrays.mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    is_same_row = row_indices[:-2] == row_indices[2:]
    matched_rows_by_feature = [
        row_indices[class_ids[words.starts] == 0],
        row_indices[class_ids[words.ends - 1] == 0],
        row_indices[word_lengths <= 3],
        row_indices[word_lengths > 25],
        row_indices[~arrays.changes(hashes) & ~arrays.changes(row_indices)],
        _find_duplicate_hash_rows(hashes, row_indices),
        _find_duplicate_hash_rows(trigrams[is_same_row], row_indices[2:][is_same_row]),
    ]
    return np.column_stack(
        [
            byte_counts.reshape(num_rows, num_classes)
            / (text_lengths[:, None] + _PSEUDO_BYTES),
            *(
                np.bincount(rows, minlength=num_rows) / (word_counts + _PSEUDO_WORDS)
                for rows in matched_rows_by_feature
            ),
            np.log1p(word_counts),
        ]
    )


def _find_duplicate_hash_rows(
    hashes: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return the row index of every hash that duplicates an earlier hash in the same row."""
    keys = np.sort(row_indices << 40 | (hashes >> 24).view(np.int64))
    return keys[~arrays.changes(keys)] >> 40
