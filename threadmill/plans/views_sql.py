"""DuckDB SQL equivalents of the dashboard page tables for every saved view."""

from threadmill.plans.dashboard_sql import VISIBLE_ROWS
from threadmill.plans.expressions_sql import (
    SUMMARY_AGGREGATES,
    fold_to_ascii,
    to_title_case,
)

_VIEW_ROWS_SQL = f"""
SELECT shown.*, view_id, settings.topic_label AS asked_for, search_term, sort_by, sort_ascending
FROM ({VISIBLE_ROWS}) shown
JOIN saved_views settings
    ON subreddit IS NOT NULL AND (subreddits IS NULL OR list_contains(subreddits, subreddit))
    AND topic_group IS NOT NULL AND (topic_groups IS NULL OR list_contains(topic_groups, topic_group))
    AND (categories IS NULL OR list_contains(categories, primary_disruption_category))
    AND (occupations IS NULL OR list_contains(occupations, occupation_bucket))
    AND impact_severity BETWEEN coalesce(severity_min, 1) AND coalesce(severity_max, 5)
    AND (high_engagement_only IS NOT TRUE OR high_engagement = 1)
"""

OVERVIEW_KPIS_SQL = f"""
SELECT view_id, count(comment_id) AS comments, count(DISTINCT post_id) AS posts,
    count(DISTINCT subreddit) AS subreddits, coalesce(avg(high_engagement), 0) AS high_engagement_rate,
    coalesce(avg(impact_severity), 0) AS avg_severity
FROM saved_views LEFT JOIN ({_VIEW_ROWS_SQL}) USING (view_id) GROUP BY view_id
"""

OVERVIEW_CHARTS_SQL = f"""
SELECT * EXCLUDE (avg_score),
    row_number() OVER (PARTITION BY view_id, chart ORDER BY comments DESC, label)::INT AS volume_rank
FROM (
    SELECT view_id, chart, label, {SUMMARY_AGGREGATES}
    FROM ({_VIEW_ROWS_SQL}) UNPIVOT (label FOR chart IN (subreddit, primary_disruption_category, topic_group))
    GROUP BY ALL)
QUALIFY chart = 'subreddit' OR volume_rank <= if(chart = 'topic_group', 15, 12)
"""

TOPIC_SUMMARY_SQL = f"""
SELECT view_id, topic_id, topic_label, topic_group, {SUMMARY_AGGREGATES}, median(score) AS median_score,
    row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, topic_id)::INT AS volume_rank
FROM ({_VIEW_ROWS_SQL}) WHERE topic_label IS NOT NULL GROUP BY view_id, topic_id, topic_label, topic_group
"""

_DRILLDOWN_ROWS_SQL = f"""
SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY view_id, topic_id) AS topic_size
    FROM ({_VIEW_ROWS_SQL}) WHERE topic_label IS NOT NULL)
QUALIFY topic_label = first_value(topic_label)
    OVER (PARTITION BY view_id ORDER BY topic_label IS DISTINCT FROM asked_for, topic_size DESC, topic_id)
"""

TOPIC_DRILLDOWN_SQL = f"""
SELECT view_id, topic_label, count(DISTINCT topic_id) AS topics, {SUMMARY_AGGREGATES} FROM ({_DRILLDOWN_ROWS_SQL}) GROUP BY ALL
"""

TOP_COMMENTS_SQL = f"""
SELECT view_id,
    row_number() OVER (PARTITION BY view_id ORDER BY score DESC NULLS LAST, comment_id)::INT AS list_position,
    comment_id, topic_label, subreddit, post_title, score, impact_severity, primary_disruption_category, comment_body
FROM ({_DRILLDOWN_ROWS_SQL}) QUALIFY list_position <= 20
"""

IMPACT_RANKINGS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY view_id, dimension ORDER BY comments DESC, label)::INT AS volume_rank,
    row_number() OVER (PARTITION BY view_id, dimension ORDER BY high_engagement_rate DESC, label)::INT AS rate_rank
FROM (
    SELECT view_id, dimension, label, {to_title_case("label")} AS display_name, {SUMMARY_AGGREGATES}
    FROM ({_VIEW_ROWS_SQL}) UNPIVOT (label FOR dimension IN (primary_disruption_category, occupation_bucket))
    GROUP BY view_id, dimension, label)
"""

ALL_MATCHES_SQL = f"""
SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY sort_key NULLS LAST, comment_id) AS list_position,
    comment_id, subreddit, post_title, score, high_engagement, topic_label, topic_group, primary_disruption_category,
    occupation_bucket, impact_severity, comment_body
FROM (
    SELECT *, if(sort_ascending, 1, -1) * CASE sort_by WHEN 'impact_severity' THEN impact_severity
        WHEN 'comment_length_words' THEN comment_length_words
        WHEN 'comment_hours_after_post' THEN comment_hours_after_post ELSE score END AS sort_key
    FROM ({_VIEW_ROWS_SQL}))
WHERE search_term IS NULL
    OR try(regexp_matches({fold_to_ascii("comment_body")}, '(?i)' || {fold_to_ascii("search_term")}))
"""

TOP_MATCHES_SQL = f"SELECT * FROM ({ALL_MATCHES_SQL}) WHERE list_position <= 200"
