"""Secret detection and redaction using column expressions.

Regular expressions detect credential assignments, cloud access keys and long hexadecimal strings. Other long
tokens are scored by two character-level Markov models, trained on random strings and on ordinary identifiers. A
token is classified as a secret if it is much more likely under the random-string model.
"""

from __future__ import annotations

import codecs
import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.literals import nested_literal, evaluate_once

# Finding kind -> (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
REDACTION_MARK = "[SECRET]"

# Lookup tables are indexed by character code; this range covers every valid token character.
_CODES = range(ord("+"), ord("z") + 1)


@dataclass(frozen=True)
class SecretModel:
    """Transition log-likelihood ratios (random string vs. identifier) for each pair of ``_CODES``.

    A token is a secret if its ratios sum to at least ``min_log_ratio``; the default requires odds of about 20,000:1.
    """

    log_ratios: tuple[tuple[float, ...], ...]
    min_log_ratio: float = 10.0

    def log_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio. Characters outside the model alphabet contribute zero."""
        ratio_table = nested_literal(self.log_ratios, "array<array<double>>")

        def score_bigram(prev_char: Column, next_char: Column) -> Column:
            return F.get(
                F.get(ratio_table, F.ascii(prev_char) - _CODES.start),
                F.ascii(next_char) - _CODES.start,
            )

        return F.aggregate(
            _map_bigrams(token, score_bigram),
            F.lit(0.0),
            lambda acc, ratio: acc + F.coalesce(ratio, F.lit(0.0)),
        )


def fit_secret_model(samples_df: DataFrame) -> SecretModel:
    """Fit both Markov models on all ``sample`` and ``is_secret`` rows, collecting only transition counts.

    Rows with nulls are ignored. A class with no samples gets a uniform model, so a model fitted on empty input
    flags nothing.
    """
    alphabet = list("".join(CHARACTER_CLASSES))
    bigrams = _map_bigrams(
        F.col("sample"),
        lambda prev_char, next_char: F.struct(
            prev_char.alias("before"), next_char.alias("after")
        ),
    )
    bigrams = samples_df.select(
        F.col("is_secret").cast("boolean"), F.inline(bigrams)
    ).dropna()
    bigrams = bigrams.filter(
        F.col("before").isin(alphabet) & F.col("after").isin(alphabet)
    )
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for is_secret, prev_char, next_char, count in (
        bigrams.groupBy(*bigrams.columns).count().collect()
    ):
        counts[is_secret][prev_char, next_char] = count
    secret_probs = _transition_probabilities(counts[True])
    identifier_probs = _transition_probabilities(counts[False])
    log_ratios = {
        bigram: round(math.log(secret_probs[bigram] / identifier_probs[bigram]), 3)
        for bigram in secret_probs
    }
    return SecretModel(
        tuple(
            tuple(log_ratios.get((chr(a), chr(b)), 0.0) for b in _CODES) for a in _CODES
        )
    )


def find_secrets(text: Column | str, model: SecretModel) -> Column:
    """Return all findings in ``text``, sorted by ``start`` and then ``KINDS`` order. Null text has no findings.

    Each finding contains its ``kind``, the match's ``start`` and exclusive ``end`` in code points, and
    ``value_start``, the offset of the secret value. Findings of different kinds may overlap.
    """
    text = F.coalesce(text, F.lit(""))
    pattern_findings = [
        _find_pattern_matches(
            text,
            kind,
            pattern,
            group,
            lambda value, min_length=min_length: F.length(value) >= min_length,
        )
        for kind, (pattern, group, min_length) in PATTERNS.items()
    ]
    model_findings = _find_pattern_matches(
        text,
        RANDOM_KIND,
        TOKEN_PATTERN,
        0,
        lambda token: model.log_ratio(token) >= model.min_log_ratio,
    )
    return F.transform(
        F.sort_array(F.concat(*pattern_findings, model_findings)),
        lambda finding: finding.dropFields("rank"),
    )


def scan_secrets(docs_df: DataFrame, model: SecretModel) -> DataFrame:
    """Apply ``find_secrets`` to each row's ``text`` and return ``doc_id`` and ``findings``.

    Rows are scanned independently, so null ids and duplicate rows are preserved, and empty input returns no rows.
    """
    return docs_df.select("doc_id", find_secrets("text", model).alias("findings"))


def redact_secrets(
    docs_df: DataFrame, model: SecretModel, replacement: str = REDACTION_MARK
) -> DataFrame:
    """Replace each secret in ``text``, or each run of overlapping secrets, with ``replacement``.

    Assignments keep their key name. Null texts, texts without findings and all other columns are unchanged.
    """
    text = F.col("text")
    secret_spans = F.transform(
        find_secrets(text, model),
        lambda finding: F.struct(finding["value_start"], finding["end"]),
    )
    secret_spans = F.sort_array(
        secret_spans.cast("array<struct<start: int, end: int>>")
    )
    return docs_df.withColumn(
        "text",
        evaluate_once(
            secret_spans,
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans(text, spans, replacement)
            ).otherwise(text),
        ),
    )


def _transition_probabilities(
    counts: Mapping[tuple[str, str], int],
) -> dict[tuple[str, str], float]:
    """Estimate P(next_char | prev_char) as the mean of a bigram estimate and a character-class estimate.

    The class estimate prevents words from other languages, whose bigrams are unseen, from being flagged as secrets.
    """
    char_to_class = {
        char: char_class for char_class in CHARACTER_CLASSES for char in char_class
    }
    source_counts = Counter()
    target_counts = Counter()
    class_pair_counts = Counter()
    for (prev_char, next_char), count in counts.items():
        source_counts.update({prev_char: count, char_to_class[prev_char]: count})
        target_counts.update({next_char: count, char_to_class[next_char]: count})
        class_pair_counts[char_to_class[prev_char], char_to_class[next_char]] += count

    def estimate_probability(prev_char: str, next_char: str) -> float:
        source = char_to_class[prev_char]
        target = char_to_class[next_char]
        class_transition_prob = (class_pair_counts[source, target] + len(target)) / (
            source_counts[source] + len(char_to_class)
        )
        class_estimate = (
            class_transition_prob
            * (target_counts[next_char] + 1)
            / (target_counts[target] + len(target))
        )
        return (
            class_estimate
            + (counts[prev_char, next_char] + class_estimate)
            / (source_counts[prev_char] + 1)
        ) / 2

    return {
        (prev_char, next_char): estimate_probability(prev_char, next_char)
        for prev_char in char_to_class
        for next_char in char_to_class
    }


def _map_bigrams(token: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to each pair of adjacent characters. The last character is paired with null."""
    return evaluate_once(
        F.split(token, ""),
        lambda chars: F.transform(
            chars, lambda char, i: func(char, F.get(chars, i + 1))
        ),
    )


def _find_pattern_matches(
    text: Column,
    kind: str,
    pattern: str,
    group: int,
    is_secret: Callable[[Column], Column],
) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` whose capture ``group`` satisfies ``is_secret``."""

    def locate_matches(values: Column, secret_indices: Column) -> Column:
        def build_finding(lengths: Column, ends: Column, i: Column) -> Column:
            return F.struct(
                (ends[i] - lengths[i]).alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                ends[i].alias("end"),
                F.lit(kind).alias("kind"),
                (ends[i] - F.length(values[i])).alias("value_start"),
            )

        def build_findings_from_lengths(lengths: Column) -> Column:
            # Spark does not expose match offsets, so derive them from a cumulative sum of gap and match lengths.
            strides = F.zip_with(
                F.split(text, pattern),
                lengths,
                lambda gap, length: F.length(gap) + length,
            )
            ends = _running(strides, lambda current, previous: current + previous)
            return evaluate_once(
                ends,
                lambda end_offsets: F.transform(
                    secret_indices, lambda i: build_finding(lengths, end_offsets, i)
                ),
            )

        matches = F.regexp_extract_all(text, F.lit(pattern), 0) if group else values
        lengths = F.transform(matches, lambda match: F.length(match))
        return F.when(
            F.size(secret_indices) > 0,
            evaluate_once(lengths, build_findings_from_lengths),
        ).otherwise(F.array())

    def filter_and_locate(values: Column) -> Column:
        secret_indices = F.array_compact(
            F.transform(values, lambda value, i: F.when(is_secret(value), i))
        )
        return evaluate_once(
            secret_indices, lambda indices: locate_matches(values, indices)
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), group), filter_and_locate
    )


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan (cumulative sum or maximum) of a non-empty array of counts in O(log n) passes."""

    def apply_scan_pass(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return evaluate_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr)))), arr, apply_scan_pass
        ),
    )


def _replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace the sorted ``spans`` in ``text``. Slices are taken in UTF-32, where offset lookup is constant time."""
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)

    def rebuild_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    byte_order_mark,
                    F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), F.lit(replacement)),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    max_ends = _running(
        spans["end"], lambda current, previous: F.greatest(current, previous)
    )
    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: evaluate_once(
            max_ends, lambda ends: rebuild_text(utf32_bytes, ends)
        ),
    )
