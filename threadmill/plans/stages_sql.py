"""DuckDB SQL for the row and distinct post counts of each pipeline stage."""

from threadmill.plans.cleaning_sql import CLEAN_ROWS, COMMENTS_WITH_TEXT
from threadmill.plans.combining_sql import COMBINED_COMMENTS
from threadmill.plans.dashboard_sql import VISIBLE_ROWS
from threadmill.plans.labelling_sql import LABELLED_ROWS, with_sentiment
from threadmill.plans.topics_sql import TOPIC_MEMBERS_SQL

_STAGE_QUERIES = {
    "landed": "FROM raw_comments",
    "combined": COMBINED_COMMENTS,
    "master": COMMENTS_WITH_TEXT,
    "clean": CLEAN_ROWS,
    "sentiment": with_sentiment(CLEAN_ROWS),
    "labels": LABELLED_ROWS,
    "topics": TOPIC_MEMBERS_SQL,
    "dashboard": VISIBLE_ROWS,
}

STAGE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, {order} AS stage_order, count(*) AS row_count, count(DISTINCT post_id) AS posts
    FROM ({query})"""
    for order, (stage, query) in enumerate(_STAGE_QUERIES.items(), 1)
)
