"""DuckDB reference queries for the collection jobs."""

from threadmill.plans.expressions_sql import (
    WHITESPACE_CHARS,
    format_epoch,
    number,
    trim_whitespace,
)


def _slugify(text: str) -> str:
    without_links = f"regexp_replace(lower(coalesce({text}, '')), 'http[^{WHITESPACE_CHARS}]+', '', 'g')"
    slug = f"trim(regexp_replace({without_links}, '[^a-z0-9]+', '_', 'g'), '_')"
    return f"coalesce(nullif(left({slug}, 70), ''), 'forum_post')"


TRACKED_POSTS = f"""
WITH lines AS (SELECT *, row_number() OVER (PARTITION BY sheet ORDER BY line_id) AS line FROM tracker_rows),
headers AS (
    SELECT sheet, line AS header_line, [lower({trim_whitespace("cell")}) FOR cell IN cells] AS names
    FROM lines WHERE line = 2 OR (line = 1 AND list_contains(cells, 'URL'))
    QUALIFY row_number() OVER (PARTITION BY sheet ORDER BY line) = 1),
posts AS (
    SELECT line_id, sheet, cells[list_position(names, 'url')] AS url, cells[list_position(names, 'r/')] AS subreddit,
        cells[list_position(names, 'title')] AS title, cells[list_position(names, 'votes')] AS votes_display,
        cells[list_position(names, 'comments')] AS comments_display,
        replace({trim_whitespace("comments_display")}, ',', '') AS plain,
        {trim_whitespace("regexp_replace(plain, '[kK]$', '')")} AS digits
    FROM lines JOIN headers USING (sheet) WHERE line > header_line)
SELECT line_id, sheet, {trim_whitespace("url")} AS url, subreddit, title, votes_display, comments_display,
    coalesce(try_cast(trunc({number("digits")} * if(regexp_matches(plain, '[kK]$'), 1000, 1)) AS BIGINT), 0)
        AS comments_numeric
FROM posts WHERE regexp_matches(url, '(?is)forum.example')
"""

_HIGH_VOLUME_POSTS = f"""
SELECT line_id, url, title AS tracker_title, subreddit AS tracker_subreddit,
    comments_numeric AS tracker_comments_numeric
FROM ({TRACKED_POSTS}) WHERE comments_numeric >= 100
"""

COLLECTED_POSTS = f"""
WITH answers AS (
    SELECT * FROM fetched_posts WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT line_id, fetch_id, post_id, title AS post_title, url AS post_url, subreddit,
    coalesce(author, '[deleted]') AS post_author, score AS post_score, upvote_ratio AS post_upvote_ratio,
    num_comments AS post_num_comments_reported, {format_epoch("created_utc")} AS post_created_time_readable,
    is_self AS post_is_self, selftext AS post_selftext, 'https://www.forum.example' || permalink AS post_permalink,
    tracker_title, tracker_subreddit, tracker_comments_numeric,
    (SELECT count(*) FROM fetched_comments c WHERE c.fetch_id = answers.fetch_id) AS comments_saved
FROM ({_HIGH_VOLUME_POSTS}) JOIN answers USING (url)
"""

FETCH_ERRORS = f"""
SELECT line_id, url, tracker_title, tracker_subreddit, tracker_comments_numeric, count(fetch_id) AS attempts,
    coalesce(first(error ORDER BY fetched_at DESC, fetch_id DESC), 'not fetched') AS error
FROM ({_HIGH_VOLUME_POSTS}) LEFT JOIN fetched_posts USING (url)
WHERE url NOT IN (SELECT url FROM fetched_posts WHERE error IS NULL)
GROUP BY ALL
"""

FLAT_COMMENTS = f"""
SELECT listing_id, post_id, title AS post_title, url AS post_url, subreddit, p.created_utc AS post_created_utc,
    {format_epoch("p.created_utc")} AS post_created_time_readable, p.score AS post_score,
    upvote_ratio AS post_upvote_ratio, num_comments AS post_num_comments_reported, comment_id, body AS comment_body,
    coalesce(c.author, '[deleted]') AS author, c.score, c.created_utc,
    {format_epoch("c.created_utc")} AS created_time_readable,
    parent_id, link_id, is_submitter, edited, depth, controversiality
FROM fetched_comments c JOIN fetched_posts p USING (fetch_id) WHERE error IS NULL
"""

VOTE_ESTIMATES = """
WITH solved AS (
    SELECT *, score / nullif(2 * upvote_ratio - 1, 0) AS total,
        try_cast(round_even(total * upvote_ratio, 0) AS BIGINT) AS up,
        try_cast(round_even(total - total * upvote_ratio, 0) AS BIGINT) AS down
    FROM fetched_posts WHERE error IS NULL)
SELECT fetch_id, post_id, score, upvote_ratio,
    if(down IS NULL, NULL, up) AS post_approx_upvotes, if(up IS NULL, NULL, down) AS post_approx_downvotes
FROM solved
"""

POST_FILE_NAMES = f"""
SELECT fetch_id, post_id, {_slugify("subreddit")} AS subreddit_slug, {_slugify("title")} AS title_slug,
    post_id || '_' || subreddit_slug || '_' || title_slug || '.csv' AS file_name
FROM fetched_posts WHERE error IS NULL AND post_id IS NOT NULL
"""
