"""Rule packs: match rules against text, derive labels from the matches, and measure rule coverage."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.literals import nested_literal
from threadmill.functions.patterns import (
    find_invalid_patterns,
    match_patterns,
    match_substrings,
)

log = logging.getLogger("threadmill")


class Rule(NamedTuple):
    """A row of the rule table. Rules sort by precedence."""

    priority: int
    rule_id: int
    rule_set: str
    target: str
    pattern: str


@dataclass(frozen=True)
class RulePack:
    """Occupation and theme rules, each sorted by precedence, and the function that matches their patterns."""

    occupations: Sequence[Rule]
    themes: Sequence[Rule]
    match: Callable[[Column, Sequence[str]], Column]

    @property
    def rules(self) -> list[Rule]:
        return [*self.occupations, *self.themes]

    @property
    def version(self) -> str:
        """A content hash that changes whenever a rule changes."""
        return hashlib.sha256(repr(self.rules).encode()).hexdigest()

    def hits(self, text: Column) -> Column:
        """Return the indices of the ``rules`` that match the text, unordered and possibly with duplicates."""
        return self.match(text, [rule.pattern for rule in self.rules])

    def occupation(self, hits_col: str) -> Column:
        """Return the target of the highest-precedence occupation rule in ``hits_col``, or null."""
        return F.get(
            nested_literal([rule.target for rule in self.occupations], "array<string>"),
            F.array_min(hits_col),
        )

    def theme_bits(self, hits_col: str, themes: Sequence[str]) -> Column:
        """Return a bitmask with bit ``i`` set if ``hits_col`` contains a rule for ``themes[i]``."""
        bit_by_theme = {theme: 1 << index for index, theme in enumerate(themes)}
        rule_bits = [0] * len(self.occupations) + [
            bit_by_theme.get(rule.target, 0) for rule in self.themes
        ]
        lookup = nested_literal(rule_bits, "array<int>")
        return F.aggregate(
            hits_col, F.lit(0), lambda mask, index: mask.bitwiseOR(lookup[index])
        )


class Rules(NamedTuple):
    """The current regex rule pack and the first-generation substring rule pack."""

    patterns: RulePack
    keywords: RulePack


def load_rules(rule_table: DataFrame) -> Rules:
    """Load both packs from the rule table, skipping rules with an invalid regex."""
    rules = sorted(Rule(*row) for row in rule_table.select(*Rule._fields).collect())

    def get_rule_set(name: str) -> list[Rule]:
        return [rule for rule in rules if rule.rule_set == name]

    regex_sets = [get_rule_set("occupation"), get_rule_set("theme")]
    invalid = find_invalid_patterns(
        rule_table.sparkSession,
        (rule.pattern for rule_set in regex_sets for rule in rule_set),
    )
    if invalid:
        log.warning("These patterns are invalid and match nothing: %s", sorted(invalid))
    occupations, themes = (
        [rule for rule in rule_set if rule.pattern not in invalid]
        for rule_set in regex_sets
    )
    return Rules(
        patterns=RulePack(occupations, themes, match_patterns),
        keywords=RulePack(
            get_rule_set("keyword_occupation"),
            get_rule_set("keyword_theme"),
            match_substrings,
        ),
    )


def compute_rule_coverage(comments: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Count the comments each rule matches, and those matched by no other rule with the same set and target."""
    hits = F.concat(
        *[
            _matching_rules(pack, F.col("comment_body"))
            for pack in load_rules(rule_table)
        ]
    )
    counts = (
        comments.select(hits.alias("hits"))
        .select("hits", F.explode_outer("hits").alias("hit"))
        .selectExpr(
            "hit.rule_id AS hit_id",
            "size(filter(hits, other -> other.rule_set = hit.rule_set AND other.target = hit.target)) = 1 AS alone",
        )
        .groupBy("hit_id")
        .agg(F.count("*").alias("comments_hit"), F.count_if("alone").alias("sole_hits"))
    )
    # The outer explode and null-safe join stop Spark from inferring a filter that would re-run the pattern matching.
    return (
        rule_table.join(counts, F.col("rule_id").eqNullSafe(F.col("hit_id")), "left")
        .select("rule_id", "rule_set", "target", "comments_hit", "sole_hits")
        .fillna(0, ["comments_hit", "sole_hits"])
    )


def _matching_rules(pack: RulePack, text: Column) -> Column:
    rule_metadata = [
        {"rule_id": rule.rule_id, "rule_set": rule.rule_set, "target": rule.target}
        for rule in pack.rules
    ]
    lookup = nested_literal(
        rule_metadata,
        "array<struct<rule_id: bigint, rule_set: string, target: string>>",
    )
    return F.transform(F.array_distinct(pack.hits(text)), lambda index: lookup[index])
