"""Rule-based labelling. Rows are labelled independently, so these transforms need no shuffle and support streaming."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators import joins, taxonomy
from threadmill.operators.rules import RulePack, Rules
from threadmill.sources.scratch import materialize_with_size

LABEL_RESULT_COLUMNS = (
    "label_source",
    "primary_disruption_category",
    "comment_primary_disruption_category",
    "occupation_bucket",
    "occupation_bucket_source",
    "impact_severity",
)
WEAK_LABEL_COLUMNS = (
    *taxonomy.COMMENT_FLAGS,
    *taxonomy.TITLE_FLAGS,
    *taxonomy.FINAL_FLAGS,
    *taxonomy.SUMMARY_FLAGS,
    "comment_has_workforce_signal",
    *LABEL_RESULT_COLUMNS,
)


class _ThemeBitmask(NamedTuple):
    """SQL expression builder for a bitmask column with one bit per theme."""

    column: str
    themes: Sequence[str] = taxonomy.THEMES

    def any_of(self, themes: Iterable[str]) -> str:
        return f"({self.column} & {self._bits(themes)}) != 0"

    def all_of(self, themes: Sequence[str]) -> str:
        return f"({self.column} & {self._bits(themes)}) = {self._bits(themes)}"

    def flags(self, flag_cols: Sequence[str]) -> dict[str, str]:
        return {
            name: f"int({self.any_of([theme])})"
            for name, theme in zip(flag_cols, self.themes, strict=True)
        }

    def category(self, categories: Mapping[str, str], default: str) -> str:
        cases = " ".join(
            f"WHEN {self.any_of([theme])} THEN '{name}'"
            for theme, name in categories.items()
        )
        return f"CASE {cases} ELSE '{default}' END"

    def severity(self, levels: Mapping[tuple[str, ...], int]) -> str:
        return f"greatest({', '.join(f'if({self.all_of(themes)}, {level}, 0)' for themes, level in levels.items())})"

    def _bits(self, themes: Iterable[str]) -> int:
        return sum(1 << self.themes.index(theme) for theme in themes)


def with_weak_labels(
    comments_df: DataFrame, rules: Rules, titles: DataFrame | None = None
) -> DataFrame:
    """Add themes, primary category, occupation, severity and summary flags.

    The post title is only a fallback for comments with no match of their own; otherwise one dramatic title
    would label its whole thread. Batch jobs pass ``titles``, a cheap-to-scan table containing every
    ``post_title`` in the comments, so that each distinct title is matched only once.
    """
    comment_mask = _ThemeBitmask("_own")
    title_mask = _ThemeBitmask("_context")
    final_mask = _ThemeBitmask("_final")
    comment_severity = comment_mask.severity(taxonomy.COMMENT_SEVERITY)
    title_severity = final_mask.severity(taxonomy.TITLE_SEVERITY)
    label_exprs = {
        **comment_mask.flags(taxonomy.COMMENT_FLAGS),
        **title_mask.flags(taxonomy.TITLE_FLAGS),
        **final_mask.flags(taxonomy.FINAL_FLAGS),
        **{
            flag: f"int({final_mask.any_of(themes)})"
            for flag, themes in taxonomy.SUMMARY_FLAGS.items()
        },
        "comment_has_workforce_signal": "int(_own != 0)",
        "label_source": "if(_own != 0, 'comment', 'post_title_fallback')",
        "primary_disruption_category": final_mask.category(
            taxonomy.CATEGORIES, taxonomy.GENERAL_CATEGORY
        ),
        "comment_primary_disruption_category": comment_mask.category(
            taxonomy.CATEGORIES, taxonomy.GENERAL_CATEGORY
        ),
        "occupation_bucket": f"coalesce(_own_job, _context_job, '{taxonomy.UNKNOWN_OCCUPATION}')",
        "occupation_bucket_source": "if(_own_job IS NULL AND _context_job IS NOT NULL, 'post_title', 'comment')",
        "impact_severity": f"if(_own != 0, {comment_severity}, {title_severity})",
    }
    matches_df = _with_title_rule_matches(comments_df, rules.patterns, titles)
    matches_df = _with_rule_matches(
        matches_df, rules.patterns, F.col("comment_body"), "_own"
    )
    matches_df = matches_df.selectExpr("*", "if(_own != 0, _own, _context) AS _final")
    labelled_df = matches_df.withColumns(
        {name: F.expr(sql) for name, sql in label_exprs.items()}
    )
    return labelled_df.drop("_own", "_own_job", "_context", "_context_job", "_final")


def _with_rule_matches(
    df: DataFrame, rule_pack: RulePack, text: Column, output_col: str
) -> DataFrame:
    """Add the text's theme bitmask as ``output_col`` and its occupation as ``<output_col>_job``."""
    match_cols = {
        output_col: rule_pack.theme_bits("_hits", taxonomy.THEMES),
        f"{output_col}_job": rule_pack.occupation("_hits"),
    }
    return (
        df.withColumn("_hits", rule_pack.hits(text))
        .withColumns(match_cols)
        .drop("_hits")
    )


def _with_title_rule_matches(
    comments_df: DataFrame, rule_pack: RulePack, titles: DataFrame | None
) -> DataFrame:
    """Add rule matches for the post title, using a broadcast lookup of distinct titles when possible.

    If the lookup is too large to broadcast, match row by row, which is cheaper than shuffling the comment bodies.
    """
    if "post_title" not in comments_df.columns:
        return _with_rule_matches(comments_df, rule_pack, F.lit(""), "_context")
    title = F.coalesce("post_title", F.lit(""))
    if titles:
        distinct_titles_df, size_bytes = materialize_with_size(
            titles.select(title.alias("_title")).distinct(), "titles"
        )
        if size_bytes <= joins.MAX_BROADCAST_BYTES:
            title_matches_df = F.broadcast(
                _with_rule_matches(
                    distinct_titles_df, rule_pack, F.col("_title"), "_context"
                )
            )
            return comments_df.join(
                title_matches_df, title == F.col("_title"), "left"
            ).drop("_title")
    return _with_rule_matches(comments_df, rule_pack, title, "_context")


def with_keyword_labels(comments_df: DataFrame, rules: Rules) -> DataFrame:
    """Add the first-generation, substring-based labels: mention flags, occupation and primary category."""
    rule_pack = rules.keywords
    subject_mask = _ThemeBitmask("_subjects", taxonomy.KEYWORD_SUBJECTS)
    category_sql = subject_mask.category(
        taxonomy.KEYWORD_CATEGORIES, taxonomy.GENERAL_KEYWORD_CATEGORY
    )
    label_exprs = {
        **subject_mask.flags(taxonomy.MENTION_FLAGS),
        "occupation_bucket": f"coalesce(_job, '{taxonomy.UNKNOWN_OCCUPATION}')",
        "primary_disruption_category": category_sql,
    }
    return (
        comments_df.withColumn("_hits", rule_pack.hits(F.col("comment_body")))
        .withColumns(
            {
                "_subjects": rule_pack.theme_bits("_hits", subject_mask.themes),
                "_job": rule_pack.occupation("_hits"),
            }
        )
        .withColumns({name: F.expr(sql) for name, sql in label_exprs.items()})
        .drop("_hits", "_subjects", "_job")
    )
