"""Document fingerprinting with one-permutation MinHash, implemented as column expressions.

Each shingle is hashed once. The high bits select a bin, and each bin keeps its minimum hash (Li, Owen and Zhang
2012). Empty bins are filled by optimal densification, where each follows its own probe sequence to a non-empty bin
(Shrivastava 2017). Only a few low-order bits are stored per bin, and similarity estimates correct for the
resulting random collisions (Li and König 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.literals import evaluate_once

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme with ``bins`` values of ``bits`` bits each, over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bins < 64
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "Bins must be a power of two from 64 upwards, and bits one up to 16"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, packed into an array of 64-bit integers.

        Words are split on ASCII whitespace. A text shorter than a shingle counts as one shingle, so null, empty and
        blank texts share a fingerprint that is dissimilar to all others.
        """
        words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)
        hashes = evaluate_once(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingle_hashes
        )
        minima = evaluate_once(F.sort_array(hashes), self._first_of_each_bin)
        return evaluate_once(evaluate_once(minima, self._densified), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted_diffs = [
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted_diffs).bitwiseAND(
                    low_bit_mask
                )
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        collision_prob = 2.0**-self.bits
        estimate = 1 - mismatches / (self.bins * (1 - collision_prob))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, self.shingle_words))
        )

    def _bin(self, hashed: Column) -> Column:
        """Return the bin index. It is monotonic in the signed hash, so sorting hashes groups them by bin."""
        return (
            F.shiftright(hashed, 65 - self.bins.bit_length()).cast("int")
            + self.bins // 2
        )

    def _bins_skipped(
        self, sorted_hashes: Column, hashed: Column, index: Column
    ) -> Column:
        return (
            self._bin(hashed)
            - F.coalesce(self._bin(F.get(sorted_hashes, index - 1)), F.lit(-1))
            - 1
        )

    def _first_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda hashed, index: self._bins_skipped(sorted_hashes, hashed, index) >= 0,
        )

    def _densified(self, minima: Column) -> Column:
        def prepend_empty_bins(hashed: Column, index: Column) -> Column:
            empty_bins = F.array_repeat(
                F.lit(None).cast("long"), self._bins_skipped(minima, hashed, index)
            )
            return F.concat(empty_bins, F.array(hashed))

        def resolve_bin(bins: Column, bin_idx: Column) -> Column:
            probes = [
                F.get(bins, self._bin(F.xxhash64(bin_idx, F.lit(attempt))))
                for attempt in range(_DIRECT_PROBES)
            ]
            # The probe sequence continues through all bins in an order specific to this bin. This fallback is only
            # reached when few bins are filled, so it is faster to rank the filled bins and take the first.
            probe_ranks = F.transform(
                minima, lambda hashed: F.xxhash64(bin_idx, -1 - self._bin(hashed))
            )
            fallback_pos = evaluate_once(
                probe_ranks,
                lambda ranks: F.array_position(ranks, F.array_min(ranks)).cast("int"),
            )
            return F.coalesce(
                F.get(bins, bin_idx), *probes, F.element_at(minima, fallback_pos)
            )

        bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))
        sparse_bins = F.flatten(F.transform(minima, prepend_empty_bins))
        # Rehash with the bin index to keep the low bits independent when several bins share one value.
        return evaluate_once(
            sparse_bins,
            lambda bins: F.transform(
                bin_indices, lambda i: F.xxhash64(resolve_bin(bins, i), i)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(packed: Column, value: Column) -> Column:
            return F.shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long))
        zero = F.lit(0).cast("long")
        return F.transform(
            starts,
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_long), zero, append_bits
            ),
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a packed fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing column of that name.

    Rows are processed independently, so null ids, duplicate rows and empty tables pass through unchanged.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint("text"))
