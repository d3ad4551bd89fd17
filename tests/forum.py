"""A small synthetic forum dataset: twelve raw comments, plus a fetch that updates one and inserts a new one."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql.types import StructType

from threadmill.sources.inputs import SCHEMAS, create_local_dataframe
from threadmill.sources.store import TableStore

LISTINGS_SCHEMA = """
    listing_id bigint, fetch_id bigint, comment_id string, body string, author string, score bigint, created_utc double,
    parent_id string, link_id string, is_submitter boolean, edited string, depth int, controversiality int
"""
RULES_SCHEMA = (
    "rule_id bigint, priority int, rule_set string, target string, pattern string"
)
TOPIC_LABELS_SCHEMA = (
    "topic_id bigint, topic_label string, topic_group string, use_in_dashboard string"
)


def write_inputs(store: TableStore) -> str:
    """Write the input tables to a subfolder and return its path."""
    folder = store.folder("inputs")

    def write_table(name: str, schema: str, *rows: dict | tuple) -> None:
        columns = StructType.fromDDL(schema).names
        row_values = [
            [row.get(column) for column in columns] if isinstance(row, dict) else row
            for row in rows
        ]
        folder.write(
            f"{name}.parquet",
            create_local_dataframe(store.spark, row_values, schema).coalesce(1),
        )

    post = {"post_id": "p", "subreddit": "jobs"}
    text = "this comment has quite enough words to be given a topic"
    base_row = {
        **post,
        "source_file": "p.csv",
        "landed_at": datetime(2024, 1, 1, tzinfo=UTC),
        "comment_body": text,
    }
    comments = [
        {**base_row, "row_id": n, "comment_id": f"c{n}", "score": str(n)}
        for n in range(12)
    ]
    fetch = {
        **post,
        "fetch_id": 1,
        "url": "u",
        "fetched_at": datetime(2024, 2, 1, tzinfo=UTC),
    }
    listings = [
        {
            "listing_id": n,
            "fetch_id": 1,
            "comment_id": f"c{n}",
            "body": f"{text}, nurse",
        }
        for n in (11, 12)
    ]
    write_table("raw_comments", SCHEMAS["raw_comments"], *comments)
    write_table("fetched_posts", SCHEMAS["fetched_posts"], fetch)
    write_table("fetched_comments", LISTINGS_SCHEMA, *listings)
    write_table(
        "comment_vectors",
        SCHEMAS["comment_vectors"],
        *[(f"c{n}", [1.0] * 32) for n in range(12)],
    )
    write_table("label_rules", RULES_SCHEMA, (1, 1, "occupation", "health", "nurse"))
    write_table(
        "sentiment_lexicon",
        "word string, kind string, weight double",
        ("enough", "valence", 1.0),
    )
    write_table("stop_words", "word string", ("to",))
    write_table(
        "topic_anchors", "topic_id bigint, anchor array<float>", (0, [1.0] * 32)
    )
    write_table("topic_labels", TOPIC_LABELS_SCHEMA, (0, "Work", "Life", "yes"))
    write_table("saved_views", "view_id bigint", (1,))
    return folder.root
