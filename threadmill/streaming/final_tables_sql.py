"""DuckDB reference queries for each streaming job's output table after all input has been processed."""

from threadmill.plans.expressions_sql import parse_epoch, epoch_to_timestamp, words
from threadmill.plans.labelling_sql import with_weak_labels
from threadmill.plans.topics_sql import NEAREST_ANCHORS_SQL

DEDUPLICATED_COMMENTS_SQL = """
SELECT row_id, post_id, comment_id, source_file, subreddit, comment_body, score, created_utc,
    count(DISTINCT row_id) OVER (PARTITION BY post_id, comment_id) AS copies
FROM raw_comments
QUALIFY row_number() OVER (PARTITION BY post_id, comment_id ORDER BY source_file, row_id) = 1
"""

_MIN_LENGTH_COMMENTS_SQL = (
    f"SELECT DISTINCT * FROM raw_comments WHERE {words('comment_body')} >= 3"
)

LIVE_LABELS_SQL = f"""
SELECT row_id, post_id, comment_id, label_source, primary_disruption_category, occupation_bucket, impact_severity,
    any_workforce_risk_flag
FROM ({with_weak_labels(_MIN_LENGTH_COMMENTS_SQL)})
"""

DAILY_ACTIVITY_SQL = f"""
SELECT written::DATE AS activity_date, subreddit, count(DISTINCT comment_id) AS comments,
    count(DISTINCT post_id) AS posts,
    comments - count(DISTINCT comment_id) FILTER (epoch_us(landed_at) - epoch_us(written) <= 604800e6) AS late_comments
FROM (SELECT *, {epoch_to_timestamp(parse_epoch("created_utc"))} AS written FROM raw_comments)
WHERE subreddit IS NOT NULL AND comment_id IS NOT NULL AND written IS NOT NULL
GROUP BY activity_date, subreddit
"""

LATEST_POSTS_SQL = """
SELECT url, attempts, failures, last_error, fetch_id, fetched_at, post_id, title, score, num_comments
FROM (
    SELECT url, count(*) AS attempts, count(error) AS failures,
        first(error ORDER BY fetched_at DESC, fetch_id DESC) AS last_error
    FROM fetched_posts GROUP BY url)
LEFT JOIN (
    SELECT * FROM fetched_posts WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1) USING (url)
"""

LIVE_TOPIC_STATS_SQL = f"""
SELECT topic_id, topic_label, count(*) AS comments, avg(similarity) AS avg_similarity, min(similarity) AS min_similarity
FROM ({NEAREST_ANCHORS_SQL}) LEFT JOIN topic_labels USING (topic_id) GROUP BY topic_id, topic_label
"""
