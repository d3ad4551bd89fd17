"""Cross-document passage deduplication using prefix-partitioned, word-level suffix trees.

As in ERa (Mansour et al. 2011), prefixes are extended until each partition's suffixes fit in memory, and each
subtree is built independently. The tree is sparse: it contains only the anchored suffixes from ``repeats``.
A sufficiently deep internal node represents a right-maximal repeat; extending it to the left while its leaves
still match yields the maximal repeats.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadmill.llm import arrays, repeats

WINDOW_WORDS = 50


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = repeats.BLOCK_BYTES,
    group_suffixes: int = repeats.GROUP_SUFFIXES,
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Reads ``doc_id`` and ``text``. Words are split on ASCII whitespace and matched exactly, always against the
    original input. Returns one row per input row: ``doc_id``, ``n_words``, the ``removed`` spans as word offsets,
    and the remaining ``text``. Whitespace around a removed passage is preserved.

    Null text is treated as empty, and a null ``doc_id`` sorts last. Rows with the same id, including duplicate rows,
    are not deduplicated against each other. Empty input returns no rows. A task holds about ``block_bytes`` of
    documents, one larger document or ``group_suffixes`` suffixes at a time; neither setting affects the result.
    """
    result_df = repeats.remove_repeats(
        docs_df, _TreeSearch(window), block_bytes, group_suffixes
    )
    return result_df.selectExpr(
        "doc_id", "length AS n_words", "removed", "CAST(kept AS string) AS text"
    )


class SuffixTree(NamedTuple):
    """Internal node ``i`` has string depth ``depth[i]``; its subtree contains ``leaves[first[i]:first[i] + size[i]]``."""

    leaves: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    size: np.ndarray


def build_tree(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> SuffixTree:
    """Build the suffix tree of one or more suffixes ``symbols[start:end]`` top-down, extending all edges at once."""
    leaves = np.arange(len(starts))
    # Positions in ``leaves`` of the suffixes that still share an edge, and the id of that edge.
    active_positions = np.arange(len(starts))
    edge_ids = np.zeros(len(starts), np.int64)
    nodes, depth = [], 0
    while len(active_positions):
        suffix_ids = leaves[active_positions]
        offsets = starts[suffix_ids] + depth
        # Terminate each suffix with a unique sentinel so that it gets its own leaf.
        next_symbols = np.where(
            offsets < ends[suffix_ids],
            symbols.take(offsets, mode="clip"),
            -1 - suffix_ids,
        )
        order, child_ids = _split_groups_by_symbol(edge_ids, next_symbols)
        leaves[active_positions] = suffix_ids[order]
        group_starts = np.flatnonzero(arrays.changes(edge_ids))
        group_sizes = np.diff(group_starts, append=len(active_positions))
        is_branching = (
            child_ids[group_starts] != child_ids[group_starts + group_sizes - 1]
        )
        nodes.append(
            (
                np.full(is_branching.sum(), depth),
                active_positions[group_starts[is_branching]],
                group_sizes[is_branching],
            )
        )
        is_shared = np.bincount(child_ids)[child_ids] > 1
        active_positions = active_positions[is_shared]
        edge_ids = child_ids[is_shared]
        depth = depth + 1
    return SuffixTree(leaves, *map(np.concatenate, zip(*nodes)))


@dataclass(frozen=True)
class _TreeSearch:
    window: int
    on_words: ClassVar[bool] = True
    within_documents: ClassVar[bool] = False

    @property
    def prefix_lengths(self) -> list[int]:
        anchor_length = max(1, self.window // 3)
        return [length for length in (1, 2, 4) if length < anchor_length] + [
            anchor_length
        ]

    def repeated_windows(
        self,
        texts: pa.Array,
        anchor_offsets: np.ndarray,
        prefix: np.ndarray,
        rank: np.ndarray,
    ) -> np.ndarray:
        words = pc.split_pattern(texts, " ")
        symbols = words.flatten().dictionary_encode().indices.to_numpy()
        offsets = words.offsets.to_numpy()
        anchors = offsets[:-1] + anchor_offsets
        tree = build_tree(symbols, anchors, offsets[1:])

        # One entry per (deep node, leaf) pair; entries with the same repeat id share the same word sequence.
        deep_nodes = np.flatnonzero(tree.depth >= self.prefix_lengths[-1])
        repeat_ids = np.repeat(deep_nodes, tree.size[deep_nodes])
        leaves = tree.leaves[
            arrays.expand_ranges(tree.first[deep_nodes], tree.size[deep_nodes])
        ]
        depths = tree.depth[repeat_ids]
        is_duplicate = np.zeros((len(anchor_offsets), anchor_offsets.max() + 1), bool)
        lookback = 0
        while len(leaves):
            group_starts = np.flatnonzero(arrays.changes(repeat_ids))
            group_sizes = np.diff(group_starts, append=len(leaves))
            is_later = rank[leaves] > np.repeat(
                np.minimum.reduceat(rank[leaves], group_starts), group_sizes
            )
            is_duplicate[
                leaves[is_later & (lookback + depths >= self.window)], lookback
            ] = True
            spans_documents = np.repeat(
                np.logical_or.reduceat(is_later, group_starts), group_sizes
            )
            extendable = np.flatnonzero(
                spans_documents
                & (anchor_offsets[leaves] > lookback)
                & (anchor_offsets[leaves] + depths >= self.window)
            )
            lookback += 1
            order, repeat_ids = _split_groups_by_symbol(
                repeat_ids[extendable], symbols[anchors[leaves[extendable]] - lookback]
            )
            leaves = leaves[extendable[order]]
            depths = depths[extendable[order]]
        return is_duplicate


def _split_groups_by_symbol(
    group_ids: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by symbol within ascending ``group_ids``. Return the sort order and the subgroup ids in that order."""
    sort_keys = (group_ids << 32) + symbols
    order = np.argsort(sort_keys, kind="stable")
    return order, np.cumsum(arrays.changes(sort_keys[order]))
