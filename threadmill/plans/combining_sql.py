"""DuckDB reference queries for the combining jobs."""

from threadmill.plans.expressions_sql import empty_to_null, parse_epoch, number, words

HAS_TEXT = "lower(comment_body) NOT IN ('', '[deleted]', '[removed]', 'nan')"

COMBINED_COMMENTS = """
SELECT * FROM raw_comments
QUALIFY row_number() OVER (PARTITION BY post_id, comment_id ORDER BY source_file, row_id) = 1
"""

COMBINED_PROFILE = f"""
SELECT count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE raw_comments)) AS column_count,
    count(DISTINCT post_id) AS unique_posts, count(DISTINCT subreddit) AS unique_subreddits,
    (SELECT list(column_name) FROM (DESCRIBE raw_comments)) AS column_names
FROM ({COMBINED_COMMENTS})
"""

COMBINED_FROM_CSV = f"""
SELECT row_id, {empty_to_null("source_file")}, landed_at, {empty_to_null("post_id", "post_title")}, post_upvote_ratio,
    {empty_to_null("comment_id", "comment_body", "author", "score", "created_utc", "is_submitter", "edited")}, depth
FROM ({COMBINED_COMMENTS})
"""

DUPLICATES_BY_FILE = f"""
SELECT source_file, count(*) AS rows_landed, count(*) - count(DISTINCT row_id) AS rows_redelivered,
    count(DISTINCT row_id) FILTER (NOT kept) AS rows_duplicate, count(DISTINCT row_id) FILTER (kept) AS rows_kept
FROM (SELECT *, row_id IN (SELECT row_id FROM ({COMBINED_COMMENTS})) AS kept FROM raw_comments)
GROUP BY source_file
"""

COLUMN_QUALITY = f"""
WITH cells AS (
    SELECT *, {words("cell")} = 0 AS blank, if(column_name = 'score', {number("cell")}, {parse_epoch("cell")}) AS parsed
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_comments) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count, count(*) FILTER (blank) AS blank_count,
    CASE WHEN column_name IN ('score', 'created_utc', 'post_created_utc')
        THEN count(*) FILTER (NOT blank AND parsed IS NULL) END AS unreadable_count
FROM cells GROUP BY column_name
"""

COLLECTION_COVERAGE = f"""
SELECT post_id, max(post_num_comments_reported) AS reported_comments, count(*) AS collected_comments,
    count(*) FILTER ({HAS_TEXT}) AS scraped_comment_count,
    if(reported_comments IS NULL, NULL, greatest(reported_comments - collected_comments, 0)) AS missing_comments,
    if(reported_comments > 0, collected_comments / reported_comments, NULL) AS coverage
FROM ({COMBINED_COMMENTS}) WHERE post_id IS NOT NULL GROUP BY post_id
"""

_COMMENTS_WITH_IDS = f"SELECT * FROM ({COMBINED_COMMENTS}) WHERE post_id IS NOT NULL AND comment_id IS NOT NULL"

THREAD_ROOTS = f"""
WITH RECURSIVE comments AS ({_COMMENTS_WITH_IDS}),
descendants AS (
    SELECT post_id, comment_id, comment_id AS root_comment_id,
        if(parent_id = 't3_' || post_id, 'rooted', 'orphaned') AS status
    FROM comments c
    WHERE NOT EXISTS (FROM comments p WHERE p.post_id = c.post_id AND 't1_' || p.comment_id = c.parent_id)
    UNION ALL
    SELECT c.post_id, c.comment_id, root_comment_id, status
    FROM descendants p JOIN comments c ON p.post_id = c.post_id AND 't1_' || p.comment_id = c.parent_id)
SELECT post_id, comment_id, root_comment_id, coalesce(status, 'loop') AS status, branch_size
FROM comments
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY post_id, root_comment_id) AS branch_size FROM descendants)
    USING (post_id, comment_id)
"""

MERGE_WITH_OLD_TEXT = f"""
WITH incoming AS (
    SELECT post_id, comment_id, title, body, c.score::DOUBLE AS new_score, fetched_at
    FROM fetched_comments c JOIN fetched_posts USING (fetch_id) WHERE error IS NULL AND post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id, comment_id ORDER BY fetched_at DESC, listing_id DESC) = 1)
SELECT post_id, comment_id,
    CASE WHEN landed_at IS NULL THEN 'inserted' WHEN fetched_at > landed_at THEN 'updated' ELSE 'kept' END AS action,
    if(action = 'kept', old.post_title, title) AS post_title,
    if(action = 'kept', old.comment_body, body) AS comment_body,
    if(action = 'kept', {number("old.score")}, new_score) AS score, if(action = 'kept', landed_at, fetched_at) AS as_of,
    old.post_title AS old_title, old.comment_body AS old_body
FROM ({_COMMENTS_WITH_IDS}) old FULL JOIN incoming USING (post_id, comment_id)
"""

MERGED_COMMENTS = f"SELECT * EXCLUDE (old_title, old_body) FROM ({MERGE_WITH_OLD_TEXT})"
