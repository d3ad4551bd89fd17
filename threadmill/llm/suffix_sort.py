"""Byte-level substring deduplication using suffix arrays sorted by hash comparisons.

Suffixes are ordered by merge sort. Each comparison finds the longest common extension by binary search over
polynomial prefix hashes, which takes a logarithmic number of probes. The result is then verified against the raw
bytes; on a hash collision, the sort is retried with another base.

The anchored suffixes from ``repeats`` are sorted twice: forwards and backwards from the anchor. Two windows are
equal if their suffixes share a sufficiently long common prefix in both arrays.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from threadmill.llm import arrays, repeats

WINDOW_BYTES = 100
# Odd bases for the polynomial hashes modulo 2^64, in retry order.
BASES = tuple((arrays.mix64(np.arange(1, 17, dtype=np.uint64)) | 1).tolist())


def remove_repeated_bytes(
    docs_df: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = repeats.BLOCK_BYTES,
    group_suffixes: int = repeats.GROUP_SUFFIXES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also starts earlier in the corpus.

    Reads ``doc_id`` and ``text`` (as UTF-8). Occurrences are ordered by ``doc_id``, then by offset. Substrings may
    overlap, never span documents and are always matched against the original input. Returns one row per input row:
    ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes, which may contain partial characters.

    Null text is treated as empty, and a null ``doc_id`` sorts last. Duplicate rows tie in the ordering, so they do
    not affect each other's result. Empty input returns no rows. A task holds about ``block_bytes`` of documents,
    one larger document or ``group_suffixes`` suffixes at a time; neither setting affects the result.
    """
    result_df = repeats.remove_repeats(
        docs_df, _SortSearch(window), block_bytes, group_suffixes
    )
    return result_df.withColumnRenamed("length", "n_bytes")


class SuffixArray(NamedTuple):
    """A suffix array (``order``) and its per-bucket longest common prefix (LCP) array (``common``)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per suffix, grouping by bucket and the first ``length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    bases: Iterable[int] = BASES,
) -> SuffixArray:
    """Sort the suffixes ``text[start:start + length]`` within each bucket."""
    bucket_order = np.argsort(buckets, kind="stable")
    is_bucket_start = arrays.changes(buckets[bucket_order])
    positions = np.arange(len(starts))
    index_in_bucket = positions - np.maximum.accumulate(
        np.where(is_bucket_start, positions, 0)
    )
    non_first = positions[~is_bucket_start]
    for base in bases:
        suffixes = _HashedSuffixes(text, starts, lengths, base)
        order = _merge_sort(bucket_order, index_in_bucket, suffixes)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.verify(order[non_first - 1], order[non_first], lcp[non_first]):
            return SuffixArray(order, lcp)
    raise ArithmeticError("The suffixes' hashes collided under every base")


class _HashedSuffixes:
    """Vectorised, hash-based comparisons of suffix pairs ``a``, ``b``."""

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self.text = np.concatenate([text, np.zeros(lengths.max() + 1, np.uint8)])
        self.starts, self.lengths = starts, lengths
        terms = np.cumprod(np.full(len(text) + 1, base, np.uint64))
        # Descending powers normalise each prefix polynomial to the same degree regardless of its start offset.
        self.level = terms[len(text) - starts]
        terms[1:] *= text
        self.sums = np.cumsum(terms, out=terms)
        self.origin = self.sums[starts]

    def prefix_hash(self, suffix: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (
            self.sums[self.starts[suffix] + length] - self.origin[suffix]
        ) * self.level[suffix]

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length by hash comparison. Duplicates are common, so the full length is tried first."""
        lcp = np.minimum(self.lengths[a], self.lengths[b])
        mismatches = np.flatnonzero(
            self.prefix_hash(a, lcp) != self.prefix_hash(b, lcp)
        )
        a = a[mismatches]
        b = b[mismatches]
        low = np.zeros_like(mismatches)
        high = lcp[mismatches]
        while (high - low > 1).any():
            mid = (low + high) >> 1
            is_match = self.prefix_hash(a, mid) == self.prefix_hash(b, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid)
        lcp[mismatches] = low
        return lcp

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(a, b)
        return self._byte_at(a, lcp) < self._byte_at(b, lcp)

    def verify(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that ``lcp`` is exact for every pair and that no ``a`` sorts after its ``b``."""
        windows = sliding_window_view(self.text, self.lengths.max() + 1)
        is_past_end = (
            np.arange(windows.shape[1])
            >= np.minimum(self.lengths[a], self.lengths[b])[:, None]
        )
        actual_lcp = (
            (windows[self.starts[a]] != windows[self.starts[b]]) | is_past_end
        ).argmax(axis=1)
        return bool(
            np.all(
                (actual_lcp == lcp) & (self._byte_at(a, lcp) <= self._byte_at(b, lcp))
            )
        )

    def _byte_at(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return np.where(
            offset < self.lengths[suffix],
            self.text[self.starts[suffix] + offset],
            np.int16(-1),
        )


def _merge_sort(
    order: np.ndarray, index_in_bucket: np.ndarray, suffixes: _HashedSuffixes
) -> np.ndarray:
    """Run a bottom-up merge sort on all buckets at once, binary searching the left run for each right-run suffix."""
    width = 1
    while len(right := np.flatnonzero(index_in_bucket & width)):
        index_in_run = index_in_bucket[right] & (width - 1)
        high = right - index_in_run
        low = high - width
        # Probe the end of the left run first to short-circuit runs that are already in order.
        pending, probe = np.arange(len(right)), high - 1
        while len(pending):
            is_before = suffixes.precedes(order[right[pending]], order[probe])
            high[pending[is_before]], low[pending[~is_before]] = (
                probe[is_before],
                probe[~is_before] + 1,
            )
            pending = pending[low[pending] < high[pending]]
            probe = (low[pending] + high[pending]) >> 1
        merged = np.full(len(order), -1)
        # Insertion points are monotonic unless hashes collide; the cumulative maximum ensures no suffix is lost.
        merged[np.maximum.accumulate(low) + index_in_run] = order[right]
        merged[merged < 0] = np.delete(order, right)
        order, width = merged, 2 * width
    return order


@dataclass(frozen=True)
class _SortSearch:
    window: int
    on_words: ClassVar[bool] = False
    within_documents: ClassVar[bool] = True

    @property
    def prefix_lengths(self) -> list[int]:
        return [max(1, self.window // 3)]

    def repeated_windows(
        self,
        texts: pa.Array,
        anchor_offsets: np.ndarray,
        prefix: np.ndarray,
        rank: np.ndarray,
    ) -> np.ndarray:
        text, offsets = arrays.texts_to_bytes(texts)
        anchors = offsets[:-1] + anchor_offsets
        suffix_lengths = offsets[1:] - anchors
        forward_array = sort_suffixes(text, anchors, suffix_lengths, prefix)
        backward_array = sort_suffixes(
            text[::-1], len(text) - anchors, anchor_offsets, prefix
        )
        is_duplicate = np.zeros((len(anchor_offsets), anchor_offsets.max() + 1), bool)
        for lookback in range(is_duplicate.shape[1]):
            candidates = np.flatnonzero(
                (anchor_offsets >= lookback)
                & (suffix_lengths >= self.window - lookback)
            )
            window_keys = (
                forward_array.classes(self.window - lookback)[candidates] << 32
                | backward_array.classes(lookback)[candidates]
            )
            _, first_indices, group_ids = np.unique(
                window_keys, return_index=True, return_inverse=True
            )
            is_duplicate[candidates, lookback] = (
                rank[candidates] > rank[candidates[first_indices]][group_ids]
            )
        return is_duplicate
