"""Bin packing of token pieces into training sequences, using best-fit decreasing and swap-based local search.

Pieces are hash-partitioned into shards, so each shard has the same length distribution as the corpus and packs
about as well as the whole corpus would. Within a shard, best-fit decreasing produces an initial packing. Local
search then moves pieces between underfull sequences, or swaps up to two pieces from each side. This increases the
sum of squared bin loads, which consolidates free space until some sequences are empty and can be dropped.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm import arrays
from threadmill.sources.scratch import materialize

SHARD_PIECES = 40_000


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, so that pieces are contiguous from offset 0.

    Reads ``length``, overwrites the two output columns and passes all others through. Duplicate rows are packed
    individually. Rows whose length is null, negative or above ``capacity`` cannot be packed and get nulls. Empty
    input returns no rows. Each task packs about ``shard_pieces`` pieces; full-length pieces skip the shuffle.
    """
    row = F.struct(
        *[pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns]
    )
    indexed_df = pieces.select(
        row.alias("row"), "length", F.monotonically_increasing_id().alias("number")
    )
    indexed_df = materialize(indexed_df, "pieces")
    is_short = F.coalesce(F.col("length").between(0, capacity - 1), F.lit(False))
    short_df = indexed_df.filter(is_short)

    shard_key = F.pmod(F.xxhash64("number"), short_df.count() // shard_pieces + 1)
    assignments_df = short_df.select("number", "length").groupBy(shard_key)
    assignments_df = assignments_df.applyInArrow(
        lambda shard: _pack_shard(shard, capacity),
        "number long, sequence_id long, offset long",
    )
    is_full = F.col("length") == capacity
    passthrough_df = indexed_df.filter(~is_short).select(
        "row.*", F.when(is_full, F.col("number")), F.when(is_full, 0)
    )
    return (
        short_df.join(assignments_df, "number")
        .select("row.*", "sequence_id", "offset")
        .union(passthrough_df)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_df.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    ).select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack lengths in descending order, placing each in the fullest bin that still has space for it."""
    bins: list[list[int]] = []
    bins_by_free_space = _BinsBySize()
    for length in sorted(lengths, reverse=True):
        if (free_space := bins_by_free_space.smallest_from(length)) is None:
            bin_idx, free_space = len(bins), capacity
            bins.append([])
        else:
            bin_idx = bins_by_free_space.pop_last(free_space)
        bins[bin_idx].append(length)
        bins_by_free_space.add(free_space - length, bin_idx)
    return bins


def improve_by_swaps(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Run local search until no underfull bin can be filled further from a bin with an equal or lower load."""
    full_bins: list[list[int]] = []
    underfull_bins, improved = [list(contents) for contents in bins], True
    while improved:
        full_bins += [
            contents for contents in underfull_bins if sum(contents) == capacity
        ]
        underfull_bins = [
            contents
            for contents in underfull_bins
            if contents and sum(contents) < capacity
        ]
        underfull_bins.sort(key=sum, reverse=True)
        improved = _sweep(underfull_bins, capacity) or _swap_for_shorter(
            underfull_bins, full_bins
        )
    return full_bins + underfull_bins


def _swap_for_shorter(
    underfull_bins: list[list[int]], full_bins: list[list[int]]
) -> bool:
    """Try to escape a local optimum by swapping single lengths for pairs with the same sum from full bins."""
    donors_by_pair_sum = defaultdict(list)
    for contents in full_bins:
        for total, candidate in _list_swap_candidates(contents).items():
            if len(candidate) == 2 and min(candidate) > 0:
                donors_by_pair_sum[total].append(contents)
    swapped = False
    for contents in underfull_bins:
        for length in list(contents):
            if (
                donors_by_pair_sum[length]
                and len(
                    pair := _list_swap_candidates(
                        donor := donors_by_pair_sum[length].pop()
                    ).get(length, ())
                )
                == 2
            ):
                _move(pair, donor, contents)
                _move([length], contents, donor)
                swapped = True
    return swapped


def _sweep(bins: list[list[int]], capacity: int) -> bool:
    """Fill each bin, fullest first, from later bins. Moving load to a fuller bin raises the sum of squared loads."""
    donors = _BinsBySize()
    for bin_idx, contents in enumerate(bins):
        for total in _list_swap_candidates(contents):
            donors.add(total, bin_idx)
    improved = False
    for bin_idx, contents in enumerate(bins):
        while swap := _find_best_swap(contents, capacity - sum(contents), donors):
            outgoing, total = swap
            donor_idx = donors.pop_last(total)
            if donor_idx <= bin_idx:
                donors.forget(total)
            # The index entry may be stale: an earlier swap may have removed these pieces from the donor.
            elif incoming := (candidates := _list_swap_candidates(bins[donor_idx])).get(
                total
            ):
                _move(incoming, bins[donor_idx], contents)
                _move(outgoing, contents, bins[donor_idx])
                for new_total in _list_swap_candidates(bins[donor_idx]).keys() - (
                    candidates.keys() - {total}
                ):
                    donors.add(new_total, donor_idx)
                improved = True
    return improved


def _find_best_swap(
    contents: list[int], free_space: int, donors: _BinsBySize
) -> tuple[tuple[int, ...], int] | None:
    """Return the outgoing lengths and incoming total that best fill ``free_space``, or None if no swap helps."""
    best_swap, best_gain = None, 0
    for outgoing_total, outgoing in _list_swap_candidates(contents).items():
        incoming_total = donors.largest_up_to(outgoing_total + free_space)
        if incoming_total - outgoing_total > best_gain:
            best_swap = (outgoing, incoming_total)
            best_gain = incoming_total - outgoing_total
    return best_swap


def _list_swap_candidates(contents: list[int]) -> dict[int, tuple[int, ...]]:
    """Return combinations of zero, one or two lengths from a bin, keyed by their sum."""
    sorted_lengths = sorted(contents)
    candidate_lengths = [
        length
        for i, length in enumerate(sorted_lengths)
        if i < 2 or sorted_lengths[i - 2] != length
    ]
    return {
        sum(candidate): candidate
        for count in (2, 1, 0)
        for candidate in combinations(candidate_lengths, count)
    }


def _move(lengths: Sequence[int], source: list[int], target: list[int]) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)


class _BinsBySize:
    """Bin indices keyed by size. A bitset of the sizes in use supports nearest-size lookups."""

    def __init__(self):
        self.heaps: dict[int, list[int]] = defaultdict(list)
        self.in_use = 0

    def add(self, size: int, bin_idx: int) -> None:
        heapq.heappush(self.heaps[size], -bin_idx)
        self.in_use |= 1 << size

    def pop_last(self, size: int) -> int:
        bin_idx = -heapq.heappop(self.heaps[size])
        if not self.heaps[size]:
            self.forget(size)
        return bin_idx

    def forget(self, size: int) -> None:
        self.heaps[size].clear()
        self.in_use &= ~(1 << size)

    def smallest_from(self, size: int) -> int | None:
        upper_bits = self.in_use >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def largest_up_to(self, size: int) -> int:
        """Return the largest size in use that is at most ``size``, or -1 if there is none."""
        return (self.in_use & ((2 << size) - 1)).bit_length() - 1


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard. Each sequence uses the globally unique ``number`` of its first piece as its id."""
    shard = shard.sort_by([("length", "ascending"), ("number", "ascending")])
    bins = improve_by_swaps(
        best_fit_decreasing(shard["length"].to_numpy().tolist(), capacity), capacity
    )
    lengths = np.concatenate(bins)
    counts = np.array([len(contents) for contents in bins])
    piece_ids = np.empty(len(lengths), np.int64)
    piece_ids[np.argsort(lengths, kind="stable")] = shard["number"].to_numpy()
    first_piece_idx = np.repeat(arrays.lengths_to_offsets(counts)[:-1], counts)
    offsets = arrays.lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "number": piece_ids,
            "sequence_id": piece_ids[first_piece_idx],
            "offset": offsets - offsets[first_piece_idx],
        }
    )
