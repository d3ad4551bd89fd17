"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words selected by a mask that skips some positions (Ma, Tromp and Li 2002). Benchmark
seeds are joined with each document's seeds, and each hit is verified by comparing the surrounding words.

The join runs map-side against a broadcast index, so the corpus is never shuffled. A benchmark too large for one
index is sharded by measured size. Each additional shard needs another pass that materializes only its matches,
which are joined back to the documents at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm import arrays
from threadmill.llm.arrays import Runs, Sequences
from threadmill.operators.joins import join_group_values
from threadmill.sources.scratch import materialize

SHARD_BYTES = 8 << 20

_OVERLAPS_TYPE = (
    "array<struct<start: bigint, end: bigint, words: bigint, item_id: bigint>>"
)
_HITS_PER_BATCH = 50_000
_WORD_BYTES = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    The ``masks`` must be lossless: for any placement of the substitutions, some mask must fit in the window with
    none of its 1s on a substitution. This is validated on construction, which guarantees that no overlap is missed.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if any(len(mask) > self.window for mask in self.masks):
            raise ValueError("A mask is longer than the window")
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {substituted}"
                )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SeedConfig = SeedConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``overlaps`` with ``benchmark`` for each row of ``docs``.

    Reads ``doc_id`` and ``text`` from the documents, and ``item_id`` and ``text`` from the benchmark. Words are
    lowercased runs of letters and digits. Each overlap has ``start`` and ``end`` offsets in code points, a length
    in ``words`` and an ``item_id``. Items shorter than the window must match exactly and in full. Items shorter
    than every mask are ignored, as they are too short to indicate contamination.

    Null and empty texts have no overlaps, and null ids are preserved. Duplicate documents are each reported, while
    benchmark items are deduplicated. If the benchmark is empty, no document is flagged.
    """
    annotated = _with_overlaps(
        docs.select("doc_id", "text"), "text", benchmark, config, shard_bytes
    )
    return annotated.selectExpr(
        "doc_id",
        "size(overlaps) > 0 AS contaminated",
        "sort_array(overlaps) AS overlaps",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SeedConfig = SeedConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, preserving all columns."""
    annotated = _with_overlaps(
        docs.select(F.struct("*").alias("row")),
        "row.text",
        benchmark,
        config,
        shard_bytes,
    )
    return annotated.filter("size(overlaps) = 0").select("row.*")


def _with_overlaps(
    df: DataFrame,
    text_col: str,
    benchmark: DataFrame,
    config: SeedConfig,
    shard_bytes: int,
) -> DataFrame:
    shard_exprs = (
        _find_overlaps(_SeedIndex(items, config), text_col)
        for items in _shard_benchmark(benchmark, shard_bytes)
    )
    overlaps = next(shard_exprs)
    # Overlaps depend only on the text, so its digest is a safe join key even with null or duplicate ids.
    keyed = df.withColumn("digest", F.unhex(F.sha2(text_col, 256)))
    if shard_results := [_materialize_overlaps(keyed, expr) for expr in shard_exprs]:
        extra_overlaps = reduce(DataFrame.union, shard_results).groupBy("digest")
        extra_overlaps = extra_overlaps.agg(
            F.flatten(F.collect_list("found")).alias("further")
        )
        df = join_group_values(keyed, extra_overlaps, ["digest"], "left")
        overlaps = F.concat(overlaps, F.coalesce("further", F.array()))
    return df.withColumn("overlaps", overlaps)


def _materialize_overlaps(keyed: DataFrame, overlaps: Column) -> DataFrame:
    """Materialize one row of ``digest`` and ``found`` for each distinct text that has overlaps."""
    # Use explode instead of a row filter, or Spark would run the UDF twice: for the filter and for the projection.
    matches = F.explode(
        F.filter(F.array(overlaps), lambda spans: F.size(spans) > 0)
    ).alias("found")
    return materialize(
        keyed.select("digest", matches).dropDuplicates(["digest"]), "overlaps"
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Split the benchmark into shards with at most ``shard_bytes`` of text, excluding each shard's longest item."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter("text <> ''")
        .distinct()
    )
    item_bytes, num_shards = F.octet_length("text"), 1
    while True:
        shard = F.pmod(F.xxhash64("item_id", "text"), num_shards)
        shard_sizes = items.groupBy(shard).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        if (max_size := shard_sizes.agg(F.max("size")).first()[0] or 0) <= shard_bytes:
            return (
                items.filter(shard == shard_id).toArrow()
                for shard_id in range(num_shards)
            )
        num_shards = math.ceil(num_shards * max_size / shard_bytes)


def _find_overlaps(index: _SeedIndex, text_col: str) -> Column:
    @F.arrow_udf(_OVERLAPS_TYPE)
    def benchmark_overlaps(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.overlaps(texts[batch]) for batch in arrays.slices_by_size(texts)]
        )

    return benchmark_overlaps(text_col)


class _SeedIndex:
    """An index of one benchmark shard, holding its word hashes and a seed lookup table for each mask."""

    def __init__(self, items: pa.Table, config: SeedConfig):
        self.seeding = config
        self.item_ids = items["item_id"].combine_chunks()
        text, word_spans = _split_words(items["text"].combine_chunks())
        self.words = arrays.hash_words(text.values, word_spans)
        self.windows = np.minimum(np.diff(self.words.offsets), config.window)
        self.tables = [_SeedTable(self.words, mask) for mask in config.masks]

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Return the verified windows, merged per text and item, as an array of type ``_OVERLAPS_TYPE``."""
        text, word_spans = _split_words(texts)
        words = arrays.hash_words(text.values, word_spans)
        verified = np.empty(0, np.int64)
        for table in self.tables:
            for doc_pos, item_pos in table.hits(words):
                verified = np.union1d(
                    verified, self._verify(words, doc_pos, item_pos, len(table.mask))
                )
        item, start = np.divmod(verified, 1 << 32)
        end = start + self.windows[item]
        doc = words.owner(start)
        is_start = (
            arrays.changes(item) | arrays.changes(doc) | (start > np.roll(end, 1))
        )
        order = np.argsort(start[is_start], kind="stable")
        item = item[is_start][order]
        start = start[is_start][order]
        end = end[np.roll(is_start, -1)][order]

        positions = np.stack(
            [
                text.offsets[words.owner(start)],
                word_spans.starts[start],
                word_spans.ends[end - 1],
            ]
        )
        doc_start, char_start, char_end = positions - np.searchsorted(
            np.flatnonzero(text.values & 0xC0 == 0x80), positions
        )
        fields = [
            char_start - doc_start,
            char_end - doc_start,
            end - start,
            self.item_ids.take(item),
        ]
        overlaps = pa.StructArray.from_arrays(
            fields, ["start", "end", "words", "item_id"]
        )
        return arrays.to_list_array(overlaps, np.searchsorted(start, words.offsets))

    def _verify(
        self,
        words: Sequences,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        seed_span: int,
    ) -> np.ndarray:
        """Return the windows around each hit that meet the substitution limit, as ``item << 32 | start in words``."""
        window = self.seeding.window
        slack = self.seeding.window - seed_span
        item = self.words.owner(item_pos)
        doc = words.owner(doc_pos)
        context_offsets = np.arange(-slack - 1, window)
        item_words = self.words.values.take(
            item_pos[:, None] + context_offsets, mode="clip"
        )
        mismatches = np.cumsum(
            item_words
            != words.values.take(doc_pos[:, None] + context_offsets, mode="clip"),
            axis=1,
        )

        shift = np.arange(-slack, 1)
        length = self.windows[item, None]
        substitutions = (
            np.take_along_axis(mismatches, shift + slack + length, axis=1)
            - mismatches[:, : slack + 1]
        )
        words_before = np.minimum(
            item_pos - self.words.offsets[item], doc_pos - words.offsets[doc]
        )
        words_after = np.minimum(
            self.words.offsets[item + 1] - item_pos, words.offsets[doc + 1] - doc_pos
        )
        in_bounds = (-shift <= words_before[:, None]) & (
            shift + length <= words_after[:, None]
        )
        hit, shift_idx = np.nonzero(
            in_bounds
            & (
                substitutions
                <= np.where(length == window, self.seeding.substitutions, 0)
            )
        )
        return item[hit] << 32 | (doc_pos[hit] + shift[shift_idx])


class _SeedTable:
    """Sorted seeds for one mask, with a bitmap prefilter that rejects most misses before the binary search."""

    def __init__(self, words: Sequences, mask: str):
        self.mask = mask
        positions = arrays.expand_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - len(mask) + 1, 0)
        )
        seeds = _hash_seeds(words.values, mask)[positions]
        order = np.argsort(seeds)
        self.seeds = seeds[order]
        self.positions = positions[order]
        self.filter_shift = 64 - min(24, len(seeds).bit_length() + 5)
        self.filter = np.zeros(1 << 64 - self.filter_shift, bool)
        self.filter[seeds >> self.filter_shift] = True

    def hits(self, words: Sequences) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of all matching seeds, in ``words`` and in the items, in batches of bounded size."""
        seeds = _hash_seeds(words.values, self.mask)
        candidates = np.flatnonzero(self.filter[seeds >> self.filter_shift])
        starts = np.searchsorted(self.seeds, seeds[candidates])
        counts = np.searchsorted(self.seeds, seeds[candidates], side="right") - starts
        batch_starts = np.flatnonzero(
            arrays.changes(np.cumsum(counts) // _HITS_PER_BATCH)
        )
        for batch in np.split(np.arange(len(candidates)), batch_starts[1:]):
            yield np.repeat(candidates[batch], counts[batch]), self.positions[
                arrays.expand_ranges(starts[batch], counts[batch])
            ]


def _hash_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    seeds = np.zeros(max(0, len(hashes) - len(mask) + 1), np.uint64)
    for position in _mask_positions(mask):
        seeds += hashes[position : position + len(seeds)]
        seeds *= arrays.GOLDEN_RATIO_64
    return seeds


def _split_words(texts: pa.Array) -> tuple[Sequences, Runs]:
    """Tokenize texts, returning their lowercased bytes and word spans."""
    text = arrays.texts_to_bytes(pc.utf8_lower(texts))
    in_word = _WORD_BYTES[text.values]
    lead_positions = np.flatnonzero(text.values[:-1] >= 0xC2)
    lead = text.values[lead_positions]
    second = text.values[lead_positions + 1]
    # UTF-8 separators: Latin-1 symbols U+0080-00BF, general punctuation U+2000-207F and CJK punctuation U+3000-303F.
    lengths = np.select(
        [
            lead == 0xC2,
            (lead == 0xE2) & (second <= 0x81),
            (lead == 0xE3) & (second == 0x80),
        ],
        [2, 3, 3],
    )
    in_word[arrays.expand_ranges(lead_positions, lengths)] = False
    return text, arrays.find_true_runs(in_word, text.offsets)
