"""Spark pipeline for exact substring deduplication; ``suffix_trees`` and ``suffix_sort`` implement the search.

Shuffling one suffix per position would move many times the corpus size. Instead, each window is keyed by its
*anchor* (minimizer): its fixed-length substring with the lowest hash. Identical windows have the same anchor at
the same offset, and adjacent windows usually share an anchor, so only suffixes that start at an anchor need to be
indexed. Consecutive windows that share an anchor form a *segment*.

1. Pack documents into compressed blocks, the only form in which later steps shuffle the full corpus.
2. Count the prefix hashes of the anchored suffixes, first per block and then across the corpus.
3. Skip segments with a unique anchor, as they cannot contain duplicates. Extract the rest, deduplicate them within
   each block, and partition them into groups by their shortest sufficiently rare prefix. If even the full anchor
   is too frequent for one group, partition its windows individually to avoid skew from hot passages.
4. Search each group for duplicate windows by comparing the actual text.
5. Cogroup the matches with their blocks and remove the symbols they cover.

A hot prefix or window is reduced to one row per block. If the block count exceeds the group size, that is still too
many rows, so counts are summed with a Spark aggregation and duplicate windows are salted across groups.

Hashes are only used for partitioning. A collision adds work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm import arrays
from threadmill.llm.arrays import Runs, Sequences
from threadmill.operators.joins import join_group_values
from threadmill.session import compute_group_count
from threadmill.sources.scratch import materialize, shuffle_cleanup

BLOCK_BYTES = 4 << 20
GROUP_SUFFIXES = 20_000

# Hash windows in slices that fit in the CPU cache; a position within a slice fits in 16 bits.
_SLICE_WINDOWS = 1 << 15
_POSITION_BITS = np.uint64(0xFFFF)
# Many keys per group keep groups balanced, so a prefix is extended until this many of its size would fit in a group.
_PARTITION_KEYS_PER_GROUP = 64
_TASK_BYTES = 40 << 20
_SEGMENTS_PER_BATCH = 200_000
_HOT_SEGMENTS_PER_BATCH = 2_000

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, offsets array<bigint>, size bigint, payload binary"
)
_COUNTS_SCHEMA = "shard int, block bigint, prefixes array<bigint>, counts array<bigint>"
_MATCH_SCHEMA = "block bigint, first int, windows int, twin int"
_SEGMENT_SCHEMA = (
    f"{_MATCH_SCHEMA}, doc_id bigint, place int, lead int, prefix bigint, text binary"
)
_RESULT_SCHEMA = f"doc_id bigint, length bigint, removed {arrays.SPANS}, kept binary"


class RepeatSearch(Protocol):
    """Strategy that defines what counts as a duplicate and finds duplicates within one group of segments."""

    window: int
    #: In ascending order; the last value is the anchor length.
    prefix_lengths: Sequence[int]
    #: Whether symbols are words rather than bytes.
    on_words: bool
    #: Whether a match that starts earlier in the same document counts as an earlier occurrence.
    within_documents: bool

    def repeated_windows(
        self,
        texts: pa.Array,
        anchor_offsets: np.ndarray,
        prefixes: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        """Return a ``[segment, k]`` mask, true if the window ``k`` symbols before the anchor occurs at a lower rank.

        Segments are sorted by ascending rank; ``anchor_offsets`` holds the number of symbols before each anchor.
        """


def remove_repeats(
    docs: DataFrame, search: RepeatSearch, block_bytes: int, group_suffixes: int
) -> DataFrame:
    """Remove duplicate windows from ``docs``.

    Returns one row per input row: ``doc_id``, its ``length`` and ``removed`` spans in symbols, and the ``kept`` bytes.
    """
    if not 0 < search.prefix_lengths[-1] <= search.window <= _SLICE_WINDOWS:
        raise ValueError(
            f"The window must have between 1 and {_SLICE_WINDOWS:,} symbols"
        )
    spark = docs.sparkSession
    tasks = _DedupTasks(search, block_bytes, group_suffixes)
    packed_df = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tasks.pack, _BLOCK_SCHEMA
    )
    blocks_df = materialize(
        packed_df.withColumn("block", F.monotonically_increasing_id()),
        "blocks",
        maxRecordsPerFile=16,
    )
    num_blocks, text_bytes = blocks_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    needs_skew_handling = num_blocks > group_suffixes
    # Tasks process groups sequentially, so larger tasks need no extra memory and avoid writing many small files.
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, text_bytes // _TASK_BYTES
    )

    def cogroup_with_blocks(
        df: DataFrame, func: Callable[[_Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = blocks_df.groupBy("block").cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, rows: func(_Block(block, search.on_words), rows), schema
        ).coalesce(num_partitions)

    with shuffle_cleanup(spark):
        num_shards = (
            1
            if needs_skew_handling
            else compute_group_count(spark, text_bytes, 4 * block_bytes)
        )
        counts_df = blocks_df.mapInArrow(
            lambda batches: tasks.count_in_blocks(batches, num_shards), _COUNTS_SCHEMA
        )
        totals_df = (
            _count_prefixes_by_join(counts_df)
            if needs_skew_handling
            else counts_df.groupBy("shard").applyInArrow(
                _count_prefixes_in_shard, _COUNTS_SCHEMA
            )
        )
        segments_df = materialize(
            cogroup_with_blocks(totals_df, tasks.cut, _SEGMENT_SCHEMA),
            "stretches",
            compression="zstd",
        )

        candidates_df = segments_df.filter("lead IS NOT NULL").drop("windows", "twin")
        group_key = F.pmod(
            "prefix", compute_group_count(spark, candidates_df.count(), group_suffixes)
        )
        if needs_skew_handling:
            salted_df = _salt_duplicate_windows(
                candidates_df.filter("prefix IS NULL"),
                max(1, group_suffixes // _PARTITION_KEYS_PER_GROUP),
            )
            candidates_df = candidates_df.filter("prefix IS NOT NULL").unionByName(
                salted_df
            )
        candidates_df = candidates_df.withColumn(
            "prefix", F.coalesce("prefix", F.xxhash64("text"))
        )
        matches_df = candidates_df.groupBy(group_key).applyInArrow(
            lambda group: tasks.find(group), _MATCH_SCHEMA
        )
        matches_df = materialize(matches_df.hint("rebalance", "block"), "repeats")
    local_duplicates_df = segments_df.filter("lead IS NULL").select(*matches_df.columns)
    return cogroup_with_blocks(
        matches_df.union(local_duplicates_df), tasks.remove, _RESULT_SCHEMA
    )


def _count_prefixes_by_join(counts_df: DataFrame) -> DataFrame:
    """Skew-safe version of ``_count_prefixes_in_shard`` that returns one prefix per row.

    Avoids collecting all the blocks of a prefix in a single task.
    """
    exploded_df = counts_df.selectExpr(
        "block", "inline(arrays_zip(prefixes, counts)) AS (prefix, occurrences)"
    )
    exploded_df = materialize(exploded_df, "prefix-counts")
    totals_df = (
        exploded_df.groupBy("prefix")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    joined_df = join_group_values(exploded_df, totals_df, ["prefix"])
    return joined_df.selectExpr(
        "block", "array(prefix) AS prefixes", "array(total) AS counts"
    )


def _salt_duplicate_windows(windows_df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Spread identical windows across salted ``prefix`` keys of about ``rows_per_salt`` rows each.

    The earliest occurrence is replicated to every salt so that the other rows can be compared against it.
    """
    earliest = F.min(F.struct("doc_id", "place", "block", "first", "lead")).alias(
        "earliest"
    )
    hot_windows_df = windows_df.groupBy("text").agg(
        earliest, F.ceil(F.count("*") / rows_per_salt).alias("parts")
    )
    hot_windows_df = materialize(hot_windows_df.filter("parts > 1"), "frequent-windows")
    replicated_df = hot_windows_df.selectExpr(
        "text", "earliest.*", "explode(sequence(0, parts - 1)) AS part"
    )
    salted_df = join_group_values(
        windows_df, hot_windows_df.drop("earliest"), ["text"], "left"
    )
    salted_df = salted_df.withColumn(
        "part", F.pmod(F.xxhash64("block", "first"), "parts")
    ).select(*replicated_df.columns)
    return (
        salted_df.union(replicated_df)
        .withColumn("prefix", F.xxhash64("text", "part"))
        .drop("part")
    )


class _Segments(NamedTuple):
    """Columnar batch of segments, each a run of ``windows`` windows starting at block position ``first``.

    ``lead`` is the anchor's offset within the segment, and ``prefixes`` holds hashes by ``[segment, prefix length]``.
    """

    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    prefixes: np.ndarray

    def take(self, selection: np.ndarray | slice) -> _Segments:
        return _Segments(*(column[selection] for column in self))


class _Block:
    """A decompressed block. Positions are symbol offsets from the start of the block, across all its documents."""

    def __init__(self, row: pa.Table | pa.RecordBatch, on_words: bool):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.raw = pa.decompress(
            row["payload"][0].as_buffer(), row["size"][0].as_py(), "zstd", asbytes=True
        )
        self.texts = self.symbols = Sequences(
            np.frombuffer(self.raw, np.uint8), row["offsets"][0].values.to_numpy()
        )
        self.words = None
        if on_words:
            self.words = arrays.find_true_runs(
                ~arrays.is_space(self.texts.values), self.texts.offsets
            )
            self.symbols = arrays.hash_words(self.texts.values, self.words)

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            (self.words.starts[starts], self.words.ends[ends - 1])
            if self.words
            else (starts, ends)
        )

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each symbol range. In word mode, words are joined by a single space."""
        starts, ends = self.byte_ranges(starts, ends)
        substrings = [
            self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.array(
            (
                [b" ".join(substring.split()) for substring in substrings]
                if self.words
                else substrings
            ),
            pa.binary(),
        )


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side functions for each step of the deduplication pipeline."""

    search: RepeatSearch
    block_bytes: int
    group_suffixes: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slices_by_size(batch["text"], self.block_bytes):
                data, offsets = arrays.texts_to_bytes(batch["text"][row_slice])
                doc_ids = arrays.to_list_array(
                    batch["doc_id"][row_slice], np.array([0, len(offsets) - 1])
                )
                payload = pa.Codec("zstd", 3).compress(data, asbytes=True)
                yield pa.record_batch(
                    {
                        "doc_ids": doc_ids,
                        "offsets": [offsets],
                        "size": [len(data)],
                        "payload": [payload],
                    }
                )

    def count_in_blocks(
        self, batches: Iterator[pa.RecordBatch], num_shards: int
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block = _Block(row, self.search.on_words)
            for segments in _find_segments(block.symbols, self.search):
                prefixes, counts = np.unique(segments.prefixes, return_counts=True)
                order = np.argsort(prefixes % num_shards)
                shard_ids, shard_sizes = np.unique(
                    prefixes % num_shards, return_counts=True
                )
                offsets = arrays.lengths_to_offsets(shard_sizes)
                yield pa.record_batch(
                    {
                        "shard": shard_ids.astype(np.int32),
                        "block": np.full(len(shard_ids), block.number),
                        "prefixes": arrays.to_list_array(prefixes[order], offsets),
                        "counts": arrays.to_list_array(counts[order], offsets),
                    }
                )

    def cut(self, block: _Block, totals: pa.Table) -> pa.Table:
        repeated_prefixes = _flatten_lists(totals["prefixes"]).values
        counts = _flatten_lists(totals["counts"]).values
        order = np.argsort(repeated_prefixes)
        repeated_prefixes = np.append(repeated_prefixes[order], np.iinfo(np.int64).max)
        counts = np.append(counts[order], 1)
        tables = []
        for segments in _find_segments(block.symbols, self.search):
            prefix_idx = np.searchsorted(repeated_prefixes, segments.prefixes)
            occurrences = np.where(
                repeated_prefixes[prefix_idx] == segments.prefixes,
                counts[prefix_idx],
                1,
            )
            is_hot = occurrences[:, -1] > self.group_suffixes
            non_hot_idx = np.flatnonzero(~is_hot & (occurrences[:, -1] > 1))
            is_eligible_key = (
                occurrences[non_hot_idx]
                <= self.group_suffixes // _PARTITION_KEYS_PER_GROUP
            )
            is_eligible_key[:, -1] = True
            partition_keys = segments.prefixes[
                non_hot_idx, is_eligible_key.argmax(axis=1)
            ]
            tables.append(
                self._without_copies(
                    block, segments.take(non_hot_idx), pa.array(partition_keys)
                )
            )
            for windows in _explode_segments(segments.take(is_hot)):
                tables.append(
                    self._without_copies(
                        block, windows, pa.nulls(len(windows.first), pa.int64())
                    )
                )
        return pa.concat_tables(tables) if tables else pa.table({})

    def _without_copies(
        self, block: _Block, segments: _Segments, prefixes: pa.Array
    ) -> pa.Table:
        """Build ``_SEGMENT_SCHEMA`` rows, keeping the text only for the first occurrence of identical segments.

        A duplicate with a higher rank is repeated in full. A duplicate with the same rank inherits the result of
        the first occurrence, whose position is stored in ``twin``.
        """
        starts = segments.first
        texts = block.passages(
            starts, starts + segments.windows + self.search.window - 1
        )
        doc_idx = block.symbols.owner(starts)
        doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[doc_idx]
        positions = (
            starts - block.symbols.offsets[doc_idx]
        ) * self.search.within_documents
        order, ranks = _rank_by_position(doc_ids, positions)
        text_codes = texts.dictionary_encode().indices.to_numpy()
        earliest_idx = order[np.unique(text_codes[order], return_index=True)[1]][
            text_codes
        ]
        is_duplicate = earliest_idx != np.arange(len(starts))
        masked_idx = pa.array(np.arange(len(starts)), mask=is_duplicate)
        return pa.table(
            {
                "block": np.full(len(starts), block.number),
                "first": starts.astype(np.int32),
                "windows": segments.windows.astype(np.int32),
                "twin": pa.array(
                    starts[earliest_idx],
                    pa.int32(),
                    mask=~is_duplicate | (ranks > ranks[earliest_idx]),
                ),
                "doc_id": pa.array(doc_ids, mask=is_duplicate),
                "place": pa.array(positions, pa.int32(), mask=is_duplicate),
                "lead": pa.array(segments.lead, pa.int32(), mask=is_duplicate),
                "prefix": prefixes.take(masked_idx),
                "text": texts.take(masked_idx),
            }
        )

    def find(self, group: pa.Table) -> pa.Table:
        order, ranks = _rank_by_position(
            group["doc_id"].to_numpy(), group["place"].to_numpy()
        )
        group = group.take(order)
        anchor_offsets = group["lead"].to_numpy().astype(np.int64)
        prefixes = group["prefix"].to_numpy()
        is_repeated = self.search.repeated_windows(
            group["text"].combine_chunks(), anchor_offsets, prefixes, ranks[order]
        )
        width = is_repeated.shape[1]
        runs = arrays.find_true_runs(
            is_repeated.ravel(), np.arange(len(group) + 1) * width
        )
        segment_idx, anchor_distances = np.divmod(runs.ends - 1, width)
        return pa.table(
            {
                "block": group["block"].take(segment_idx),
                "first": (
                    group["first"].to_numpy()[segment_idx]
                    + anchor_offsets[segment_idx]
                    - anchor_distances
                ).astype(np.int32),
                "windows": (runs.ends - runs.starts).astype(np.int32),
                "twin": pa.nulls(len(segment_idx), pa.int32()),
            }
        )

    def remove(self, block: _Block, matches: pa.Table) -> pa.Table:
        num_symbols = len(block.symbols.values)
        offsets = block.symbols.offsets
        match_starts, window_counts, source_starts = (
            matches[name].fill_null(-1).to_numpy()
            for name in ("first", "windows", "twin")
        )
        is_direct = source_starts < 0
        is_repeated = arrays.ranges_to_mask(
            num_symbols,
            match_starts[is_direct],
            (match_starts + window_counts)[is_direct],
        )
        target_idx, source_idx = (
            arrays.expand_ranges(starts[~is_direct], window_counts[~is_direct])
            for starts in (match_starts, source_starts)
        )
        # Propagate twice, because the windows of a hot source segment can themselves be duplicates.
        for _ in range(2):
            is_repeated[target_idx] = is_repeated[source_idx]
        runs = arrays.find_true_runs(is_repeated, offsets)
        spans = arrays.find_true_runs(
            arrays.ranges_to_mask(
                num_symbols, runs.starts, runs.ends + self.search.window - 1
            ),
            offsets,
        )
        starts, ends = block.byte_ranges(spans.starts, spans.ends)
        retained_bytes = block.texts.values[
            ~arrays.ranges_to_mask(len(block.raw), starts, ends)
        ]
        retained_offsets = (
            block.texts.offsets
            - arrays.lengths_to_offsets(ends - starts)[spans.offsets]
        )
        doc_starts = np.repeat(offsets[:-1], np.diff(spans.offsets))
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "length": np.diff(offsets),
                "removed": arrays.to_span_array(
                    Runs(
                        spans.starts - doc_starts,
                        spans.ends - doc_starts,
                        spans.offsets,
                    )
                ),
                "kept": arrays.to_binary_array(
                    Sequences(retained_bytes, retained_offsets)
                ),
            }
        )


def _count_prefixes_in_shard(shard: pa.Table) -> pa.Table:
    """For each block, return the prefixes that occur more than once in the corpus and their total counts."""
    prefixes, offsets = _flatten_lists(shard["prefixes"])
    prefix_codes = pa.array(prefixes).dictionary_encode().indices.to_numpy()
    totals = np.bincount(prefix_codes, _flatten_lists(shard["counts"]).values).astype(
        np.int64
    )[prefix_codes]
    is_repeated = totals > 1
    offsets = arrays.lengths_to_offsets(is_repeated)[offsets]
    list_columns = [
        arrays.to_list_array(values[is_repeated], offsets)
        for values in (prefixes, totals)
    ]
    return pa.table(
        [shard["shard"], shard["block"], *list_columns], shard.column_names
    ).filter(np.diff(offsets) > 0)


def _find_segments(symbols: Sequences, search: RepeatSearch) -> Iterator[_Segments]:
    """Yield the segments covering all windows of a block, in batches of bounded size."""
    doc_starts = symbols.offsets[:-1]
    is_window_start = arrays.ranges_to_mask(
        len(symbols.values),
        doc_starts,
        np.maximum(doc_starts, symbols.offsets[1:] - search.window + 1),
    )
    powers = np.cumprod(np.full(_SLICE_WINDOWS + search.window, arrays.GOLDEN_RATIO_64))
    buffer, num_buffered = [], 0
    for start in range(0, len(is_window_start), _SLICE_WINDOWS):
        end = start + _SLICE_WINDOWS
        if len(window_starts := np.flatnonzero(is_window_start[start:end])):
            segments = _find_segments_in_slice(
                symbols.values[start : end + search.window - 1],
                window_starts,
                powers,
                search,
            )
            buffer.append(segments._replace(first=segments.first + start))
            num_buffered += len(segments.first)
        if buffer and (
            num_buffered >= _SEGMENTS_PER_BATCH or end >= len(is_window_start)
        ):
            yield _Segments(*map(np.concatenate, zip(*buffer)))
            buffer, num_buffered = [], 0


def _find_segments_in_slice(
    values: np.ndarray,
    window_starts: np.ndarray,
    powers: np.ndarray,
    search: RepeatSearch,
) -> _Segments:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    # Scale by descending powers so that a substring's polynomial hash does not depend on its start position.
    reversed_powers = powers[::-1]
    anchor_length = search.prefix_lengths[-1]
    minimizers = arrays.mix64(
        (sums[anchor_length:] - sums[:-anchor_length])
        * reversed_powers[: len(sums) - anchor_length]
    )
    minimizers = (minimizers & ~_POSITION_BITS) | np.arange(
        len(minimizers), dtype=np.uint64
    )
    num_covered = 1
    num_candidates = search.window - anchor_length + 1
    while (step := min(num_covered, num_candidates - num_covered)) > 0:
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered = num_covered + step
    minimizers = minimizers[window_starts]
    boundaries = np.flatnonzero(arrays.changes(minimizers))
    segment_starts = window_starts[boundaries]
    anchor_starts = (minimizers[boundaries] & _POSITION_BITS).astype(np.int64)
    prefix_lengths = np.array(search.prefix_lengths)
    anchor_idx = anchor_starts[:, None]
    prefixes = arrays.mix64(
        (sums[anchor_idx + prefix_lengths] - sums[anchor_idx])
        * reversed_powers[anchor_idx]
        + prefix_lengths.astype(np.uint64)
    )
    return _Segments(
        segment_starts,
        np.diff(boundaries, append=len(window_starts)),
        anchor_starts - segment_starts,
        prefixes.view(np.int64),
    )


def _explode_segments(segments: _Segments) -> Iterator[_Segments]:
    """Split segments into single-window segments, each anchored at its start."""
    for start in range(0, len(segments.first), _HOT_SEGMENTS_PER_BATCH):
        batch = segments.take(slice(start, start + _HOT_SEGMENTS_PER_BATCH))
        window_starts = arrays.expand_ranges(batch.first, batch.windows)
        yield _Segments(
            window_starts,
            np.ones_like(window_starts),
            np.zeros_like(window_starts),
            np.empty((len(window_starts), 0)),
        )


def _rank_by_position(
    doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows by document id and position, and the dense rank of each row."""
    order = np.lexsort((positions, doc_ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(
        arrays.changes(doc_ids[order]) | arrays.changes(positions[order])
    )
    return order, ranks


def _flatten_lists(list_column: pa.ChunkedArray) -> Sequences:
    combined = list_column.combine_chunks()
    return Sequences(
        combined.flatten().to_numpy(),
        arrays.lengths_to_offsets(combined.value_lengths().to_numpy()),
    )
