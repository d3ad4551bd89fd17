"""Classify URLs as allowed or blocked using only DataFrame operations.

Curated rules take precedence. URLs that match no rule are scored by a logistic regression on the hashed
character n-grams of their host and path.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.literals import nested_literal, evaluate_once
from threadmill.llm.fitting import bounded_sample, minimise_with_adam, sigmoid
from threadmill.operators.joins import join_group_values
from threadmill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
HASH_BUCKETS = 1 << 16
MAX_TRAINING_ROWS = 20_000
# Above 0.5 because training uses balanced class weights, as if blocked URLs were as common as allowed ones.
BLOCK_THRESHOLD = 0.65

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight for each of the ``HASH_BUCKETS`` n-gram buckets."""

    weights: tuple[float, ...]
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""
        weights = nested_literal(self.weights, "array<double>")

        def compute_logit(buckets: Column) -> Column:
            total = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return self.bias + total / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))

        return 0.5 + 0.5 * F.tanh(
            0.5 * evaluate_once(_hash_ngrams(host, path), compute_logit)
        )


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path (without query or fragment) after the first ``://``.

    Both are empty strings if the URL is null or has no ``://``.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def fit_url_model(
    examples: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> UrlModel:
    """Fit a class-balanced model on up to ``max_training_rows`` rows of a small table of ``url`` and ``verdict``.

    Rows are deduplicated, and those with a null or an unknown verdict are ignored. If either class has no examples,
    the model predicts 0.5 for every URL.
    """
    labelled = (
        examples.select("url", "verdict")
        .dropna()
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    sample = bounded_sample(labelled, max_training_rows)
    rows = sample.select(
        F.col("verdict") == BLOCK, _hash_ngrams(*extract_host_and_path("url"))
    ).collect()
    labels = np.array([is_blocked for is_blocked, _ in rows], bool)
    if labels.all() or not labels.any():
        return UrlModel((0.0,) * HASH_BUCKETS, 0.0)
    sizes = np.array([len(hashes) for _, hashes in rows])
    row_ids = np.repeat(np.arange(len(rows)), sizes)
    buckets = np.array([h for _, hashes in rows for h in hashes], np.int64)
    scale = np.maximum(sizes, 1) ** -0.5
    sample_weights = 0.5 / np.where(labels, labels.sum(), (~labels).sum())

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logits = weights[-1] + scale * np.bincount(row_ids, weights[buckets], len(rows))
        errors = sample_weights * (sigmoid(logits) - labels)
        bucket_gradients = np.bincount(buckets, (scale * errors)[row_ids], HASH_BUCKETS)
        return np.append(bucket_gradients + _WEIGHT_DECAY * weights[:-1], errors.sum())

    *weights, bias = (
        minimise_with_adam(
            compute_gradient, np.zeros(HASH_BUCKETS + 1), steps=200, rate=0.2
        )
        .round(4)
        .tolist()
    )
    return UrlModel(tuple(weights), bias)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel,
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each page row.

    ``pages`` must have ``page_id`` and ``url``. ``rules`` can be any size and has ``rule`` (e.g. ``example.org/news/``)
    and ``verdict``. A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest
    rule takes precedence; ties prefer block rules, then code-point order. Unmatched URLs fall back to the model.
    Rules are joined on domain and path prefix, so both rules and pages can be heavily skewed towards one host.

    Null or malformed URLs get an empty host and path and fall back to the model. Rules with a null or an unknown
    verdict are ignored. Null ids and duplicate rows are preserved, and an empty input returns no rows.
    """
    host, path = extract_host_and_path("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    probability = model.block_probability(F.col("host"), F.col("path"))
    scored = _with_best_matching_rule(urls, _build_rule_index(rules)).withColumn(
        "block_probability", probability
    )
    verdict = F.coalesce(
        "winner.verdict",
        F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW),
    )
    return scored.select(
        *urls.columns, "winner.rule", verdict.alias("verdict"), "block_probability"
    )


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` per ``domain`` and path ``prefix``, as a struct that sorts best first."""
    rules = (
        rules.select("rule", "verdict")
        .dropna()
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    domain = F.substring_index("rule", "/", 1)
    keys = [
        _ascii_lower(domain).alias("domain"),
        F.substr("rule", F.length(domain) + 1).alias("prefix"),
    ]
    precedence = [
        (-F.length("rule")).alias("brevity"),
        (F.col("verdict") == ALLOW).alias("allows"),
    ]
    best_rule = F.min(F.struct(*precedence, "rule", "verdict"))
    return materialize(
        rules.filter(domain != "").groupBy(*keys).agg(best_rule.alias("rule")),
        "url-rules",
    )


def _with_best_matching_rule(urls: DataFrame, index: DataFrame) -> DataFrame:
    """Add the highest-precedence matching rule as ``winner``, or null if no rule matches.

    Matching runs once per host and ``stem``, the path truncated to the length of the longest rule prefix. Each stem
    is looked up under every parent domain, using only the prefix lengths found in that domain's rules.
    """
    max_labels, max_prefix_len = index.agg(
        F.max(F.size(F.split("domain", r"\."))), F.max(F.length("prefix"))
    ).first()
    urls = urls.withColumn("stem", F.substring("path", 1, max_prefix_len or 0))
    parents = f"array_distinct(transform(sequence(1, {max_labels or 1}), n -> substring_index(host, '.', -n)))"
    stems = (
        urls.select("host", "stem")
        .distinct()
        .selectExpr("*", f"explode({parents}) AS domain")
    )
    lengths = index.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = "transform(filter(lengths, n -> n <= length(stem)), n -> left(stem, n))"
    candidates = join_group_values(stems, lengths, ["domain"]).selectExpr(
        *stems.columns, f"explode({prefixes}) AS prefix"
    )
    matches = join_group_values(candidates, index, ["domain", "prefix"])
    best_matches = matches.groupBy("host", "stem").agg(F.min("rule").alias("winner"))
    return join_group_values(urls, best_matches, ["host", "stem"], "left")


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Return the hash bucket of every character n-gram in the full host and path."""

    def hash_component(part: str, chars: Column) -> Column:
        def hash_ngrams_of_length(length: int) -> Column:
            starts = F.sequence(F.lit(1), F.size(chars) - length + 1)
            hashes = F.transform(
                starts,
                lambda start: F.pmod(
                    F.hash(F.lit(part), F.slice(chars, start, length)), HASH_BUCKETS
                ),
            )
            return F.when(F.size(chars) >= length, hashes).otherwise(F.array())

        return F.concat(*map(hash_ngrams_of_length, GRAM_LENGTHS))

    # Pad the host with dots so that the first and last labels are delimited like the middle ones.
    host_hashes = evaluate_once(
        F.split(F.concat(F.lit("."), host, F.lit(".")), ""),
        lambda chars: hash_component("host", chars),
    )
    return F.concat(
        host_hashes,
        evaluate_once(
            F.split(_ascii_lower(path), ""), lambda chars: hash_component("path", chars)
        ),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
