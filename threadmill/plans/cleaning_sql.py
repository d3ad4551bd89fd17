"""DuckDB reference queries for the cleaning jobs."""

from threadmill.plans.combining_sql import COMBINED_COMMENTS, HAS_TEXT
from threadmill.plans.expressions_sql import (
    format_epoch,
    parse_epoch,
    high_engagement,
    epoch_to_timestamp,
    number,
    top_decile_cutoff,
    words,
)

_THREAD_POSITION = """
if(post_id IS NULL, NULL, row_number() OVER (PARTITION BY post_id ORDER BY created_utc NULLS LAST, source_file, row_id))
    AS comment_order_within_post
"""

COMMENTS_WITH_TEXT = f"""
SELECT *, {epoch_to_timestamp("post_created_utc")} AS post_created_datetime, {epoch_to_timestamp("created_utc")} AS comment_created_datetime
FROM (
    SELECT * REPLACE ({number("score")} AS score, {parse_epoch("created_utc")} AS created_utc,
        {parse_epoch("post_created_utc")} AS post_created_utc)
    FROM ({COMBINED_COMMENTS}) WHERE {HAS_TEXT})
"""

MASTER_DATASET = f"""
WITH readable AS ({COMMENTS_WITH_TEXT})
SELECT row_id, post_id, comment_id, subreddit, score, created_utc, post_created_utc, post_created_datetime,
    comment_created_datetime, (created_utc - post_created_utc) / 60 AS comment_minutes_after_post, {_THREAD_POSITION},
    if(post_id IS NULL, NULL, count(*) OVER (PARTITION BY post_id)) AS scraped_comment_count,
    {high_engagement("readable")}
FROM readable
"""

CLEAN_ROWS = f"""
WITH kept AS (
    SELECT * FROM ({COMMENTS_WITH_TEXT}) WHERE comment_id IS NOT NULL AND {words("comment_body")} >= 3
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY source_file, row_id) = 1)
SELECT *, {words("comment_body")} AS comment_length_words, length(comment_body)::INT AS comment_length_chars,
    (created_utc - post_created_utc) / 3600 AS comment_hours_after_post, {_THREAD_POSITION},
    {format_epoch("created_utc", "%Y-%m")} AS comment_month,
    {format_epoch("post_created_utc", "%Y-%m")} AS post_month,
    {high_engagement("kept")}, {top_decile_cutoff("kept")} AS engagement_threshold_90p
FROM kept
"""

CLEAN_FEATURES = f"""
SELECT comment_id, row_id, post_id, subreddit, comment_body, score, comment_length_words, comment_length_chars,
    comment_hours_after_post, comment_order_within_post, comment_month, post_month, high_engagement,
    engagement_threshold_90p
FROM ({CLEAN_ROWS})
"""

DROPPED_COMMENTS = f"""
SELECT DISTINCT row_id, source_file, post_id, comment_id,
    CASE WHEN row_id NOT IN (SELECT row_id FROM ({COMBINED_COMMENTS})) THEN 'duplicate_in_post'
        WHEN lower(coalesce(comment_body, '')) IN ('', 'nan') THEN 'no_text'
        WHEN lower(comment_body) IN ('[deleted]', '[removed]') THEN 'deleted'
        WHEN comment_id IS NULL THEN 'no_id'
        WHEN {words("comment_body")} < 3 THEN 'too_short'
        ELSE 'duplicate_id' END AS reason
FROM raw_comments WHERE row_id NOT IN (SELECT row_id FROM ({CLEAN_ROWS}))
"""

TARGET_BALANCE = f"""
SELECT count(*) AS comments, count(score) AS scored_comments,
    any_value(clean.engagement_threshold_90p) AS engagement_threshold_90p,
    count(*) FILTER (high_engagement = 1) AS high_comments,
    count(*) FILTER (score = clean.engagement_threshold_90p) AS tied_comments,
    avg(high_engagement) AS high_engagement_rate
FROM ({CLEAN_ROWS}) clean
"""

ENGAGEMENT_BY_TIMING = f"""
SELECT CASE WHEN hours < 0 THEN 'before' WHEN hours < 1 THEN '0-1' WHEN hours < 3 THEN '1-3' WHEN hours < 12 THEN '3-12'
        WHEN hours < 48 THEN '12-48' WHEN hours >= 48 THEN '48+' ELSE 'unknown' END AS hours_band,
    CASE WHEN depth >= 3 THEN '3+' WHEN depth >= 0 THEN depth::VARCHAR ELSE 'unknown' END AS depth_band,
    count(*) AS comments, avg(high_engagement) AS high_engagement_rate, avg(score) AS avg_score,
    median(score) AS median_score
FROM (SELECT *, comment_hours_after_post AS hours FROM ({CLEAN_ROWS})) GROUP BY ALL
"""
