"""Helpers for building modified copies of the input tables. All edge-case values below are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DATA_TABLES = (
    "raw_comments",
    "comment_files",
    "tracker_rows",
    "fetched_posts",
    "fetched_comments",
    "comment_vectors",
)
CONFIG_TABLES = (
    "label_rules",
    "sentiment_lexicon",
    "stop_words",
    "topic_anchors",
    "topic_labels",
    "saved_views",
)

_EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "null",
    'a "b", c\r\nd\\',
    "\ufeffx y z",
    '""',
    "É\xa0ſacked\u2028🙂 let\u3000go",
    "a\rb c",
]
_EDGE_CASE_NUMBERS = [
    "",
    " 7 ",
    "-0",
    "+.5e1",
    "3.",
    "1e400",
    "NaN",
    "-inf",
    "1.5d",
    "0x10",
    "1,204",
    "\t4",
    "-8000000000.25",
]
# Table -> column -> values randomly injected into that column, in addition to null.
_EDGE_CASE_VALUES = {
    "raw_comments": {
        **dict.fromkeys(
            [
                "post_title",
                "subreddit",
                "comment_body",
                "author",
                "parent_id",
                "edited",
            ],
            _EDGE_CASE_TEXTS,
        ),
        **dict.fromkeys(
            ["score", "created_utc", "post_created_utc"], _EDGE_CASE_NUMBERS
        ),
        "post_id": ["", "crowded", "crowded", "crowded"],
        "comment_id": ["", "twin"],
        "is_submitter": ["1", "true", "True "],
        "depth": [-1, 10**6],
        "post_upvote_ratio": [math.nan, math.inf, 1e-300],
        "post_num_comments_reported": [0, -3],
    },
    "fetched_posts": {
        **dict.fromkeys(
            ["post_id", "title", "subreddit", "author", "permalink", "error"],
            _EDGE_CASE_TEXTS,
        ),
        "score": [0, -5, 2**62],
        "upvote_ratio": [0.0, 0.5, 0.5000001, math.nan, math.inf],
        "created_utc": [-0.5, 9e9, 1e13, math.nan],
    },
    "fetched_comments": {
        "body": _EDGE_CASE_TEXTS,
        "author": _EDGE_CASE_TEXTS,
        "score": [-1],
        "created_utc": [-1.5, math.inf],
    },
    "comment_vectors": {
        "embedding": [
            [],
            [0.0] * 32,
            [None] + [1.0] * 31,
            [math.inf] * 32,
            [3e38] * 32,
            [1.0] * 33,
        ]
    },
    "topic_labels": {
        "topic_label": [""],
        "topic_group": [""],
        "use_in_dashboard": ["", "no"],
    },
}
_EDGE_CASE_RULES = [
    ("theme", "safe_jobs", "(unclosed"),
    ("theme", "safe_jobs", r"^honestly|year\.$"),
    ("theme", "not_a_theme", r"\bweek\b"),
    ("occupation", "odd-job's_hand", r"\bthe\s+rest\b"),
    ("occupation", "trades_manual_labor", r"\bthe\b.*\bthe\b.*\bthe\b"),
    ("keyword_theme", "freelance", "UPPER"),
    ("keyword_occupation", "quoted", '"'),
    ("unknown_set", "safe_jobs", "a"),
]


def copy_with_transforms(
    source: Path, target: Path, **transforms: Callable[[pa.Table], pa.Table]
) -> Path:
    """Copy the input tables, applying each transform to the table of the same name."""
    target.mkdir(exist_ok=True)
    for name in (*DATA_TABLES, *CONFIG_TABLES, "sentence_model"):
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            transforms[name](table) if name in transforms else table,
            target / f"{name}.parquet",
        )
    return target


def copy_with_empty_tables(
    source: Path, target: Path, table_names: tuple[str, ...]
) -> Path:
    return copy_with_transforms(
        source, target, **dict.fromkeys(table_names, lambda table: table.slice(0, 0))
    )


def copy_with_null_columns(
    source: Path, target: Path, columns: tuple[str, ...]
) -> Path:
    """Copy the input tables, setting the given ``raw_comments`` columns to null in every row."""

    def nullify_columns(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [row | dict.fromkeys(columns) for row in table.to_pylist()], table.schema
        )

    return copy_with_transforms(source, target, raw_comments=nullify_columns)


def copy_with_dirty_data(source: Path, target: Path) -> Path:
    """Copy the input tables, injecting nulls, malformed values, duplicate rows and keys, and edge-case rules."""
    rng = random.Random(7)

    def make_corruptor(name: str) -> Callable[[pa.Table], pa.Table]:
        def corrupt(table: pa.Table) -> pa.Table:
            rows = table.to_pylist()
            if name == "raw_comments":
                rows = [
                    {**row, "row_id": row_id}
                    for row_id, row in enumerate(rows + rng.sample(rows, 60))
                ]
            for row in rows:
                for column, values in _EDGE_CASE_VALUES[name].items():
                    if rng.random() < 0.08:
                        row[column] = rng.choice(
                            [None, rng.choice(values), rng.choice(values)]
                        )
            return pa.Table.from_pylist(
                rows + (rows[::9] if name == "raw_comments" else []), table.schema
            )

        return corrupt

    def add_rules(table: pa.Table) -> pa.Table:
        rules = [
            {
                "rule_id": 10**6 + i,
                "rule_set": rule_set,
                "target": target,
                "priority": 3,
                "pattern": pattern,
            }
            for i, (rule_set, target, pattern) in enumerate(_EDGE_CASE_RULES)
        ]
        return pa.Table.from_pylist(table.to_pylist() + rules, table.schema)

    return copy_with_transforms(
        source,
        target,
        label_rules=add_rules,
        **{name: make_corruptor(name) for name in _EDGE_CASE_VALUES},
    )
