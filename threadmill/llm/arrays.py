"""NumPy views of Arrow string arrays, and vectorized range operations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the input, so tasks process text in slices of about this size.
SLICE_BYTES = 1 << 20
SPANS = "array<struct<start: bigint, end: bigint>>"

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Sequences(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence that contains each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


class Runs(NamedTuple):
    """Ranges within ``Sequences``. The ranges of sequence ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def slices_by_size(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices with at most ``max_bytes`` of text, excluding each slice's last row."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_starts = np.flatnonzero(changes((np.cumsum(lengths) - lengths) // max_bytes))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def texts_to_bytes(texts: pa.Array) -> Sequences:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Sequences(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def to_binary_array(texts: Sequences) -> pa.Array:
    """Convert byte sequences to an Arrow binary array. This is the inverse of ``texts_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(texts.offsets.astype(np.int32)),
        pa.py_buffer(texts.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_span_array(spans: Runs) -> pa.Array:
    """Convert ranges to an Arrow array of type ``SPANS``."""
    return to_list_array(
        pa.StructArray.from_arrays([spans.starts, spans.ends], ["start", "end"]),
        spans.offsets,
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its positions and concatenate the results."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray, offsets: np.ndarray) -> Runs:
    """Find the maximal runs of true values, split at sequence boundaries."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_start[boundaries], is_end[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return Runs(starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets))


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges. Ranges may overlap."""
    order = np.argsort(starts)
    bounds = np.maximum.accumulate(
        np.column_stack([starts[order], ends[order]]).ravel()
    )
    lengths = np.diff(bounds, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> 29
    return mixed


def hash_words(data: np.ndarray, words: Runs) -> Sequences:
    """Compute a 64-bit hash over all the bytes of each word."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (uint64_windows[starts] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * GOLDEN_RATIO_64
        )

    lengths = words.ends - words.starts
    hashes = hash_chunks(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    offsets = 8 * expand_ranges(np.ones_like(long_words), extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(words.starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return Sequences(hashes, words.offsets)
