"""DuckDB reference queries for the dashboard dataset, summaries and public export."""

from threadmill.operators.dashboard import DASHBOARD_COLUMNS
from threadmill.plans.expressions_sql import (
    SUMMARY_AGGREGATES,
    empty_to_null,
    high_engagement,
    to_title_case,
)
from threadmill.plans.labelling_sql import with_sentiment
from threadmill.plans.topics_sql import TOPIC_LABELLED_ROWS_SQL

_VOLUME_RANK = "row_number() OVER (ORDER BY count(*) DESC, {})::INT AS volume_rank"

VISIBLE_ROWS = f"""
WITH labelled AS ({TOPIC_LABELLED_ROWS_SQL})
SELECT * REPLACE ({high_engagement("labelled")}) FROM labelled WHERE coalesce(use_in_dashboard, 'yes') = 'yes'
"""

DASHBOARD_DATASET = (
    f"SELECT {', '.join(DASHBOARD_COLUMNS)} FROM ({with_sentiment(VISIBLE_ROWS)})"
)

PUBLIC_FEATURES = f"""
SELECT * EXCLUDE (comment_body, post_title)
FROM (
    SELECT * REPLACE ({empty_to_null(*[name for name, dtype in DASHBOARD_COLUMNS.items() if dtype == "string"])})
    FROM ({DASHBOARD_DATASET}))
"""

TOPIC_SUMMARY = f"""
SELECT topic_id, topic_label, topic_group, {SUMMARY_AGGREGATES}, median(score) AS median_score,
    avg(sentiment_compound) AS avg_sentiment, {_VOLUME_RANK.format("topic_id")}
FROM ({DASHBOARD_DATASET}) WHERE topic_label IS NOT NULL AND topic_group IS NOT NULL
GROUP BY topic_id, topic_label, topic_group
"""

CATEGORY_SUMMARY = f"""
SELECT primary_disruption_category, {SUMMARY_AGGREGATES}, {_VOLUME_RANK.format("primary_disruption_category")}
FROM ({VISIBLE_ROWS}) GROUP BY primary_disruption_category
"""

OCCUPATION_SUMMARY = f"""
SELECT occupation_bucket, {SUMMARY_AGGREGATES}, {_VOLUME_RANK.format("occupation_bucket")}
FROM ({VISIBLE_ROWS}) GROUP BY occupation_bucket
"""

COMMUNITY_SUMMARY = f"""
SELECT subreddit, {SUMMARY_AGGREGATES}, count(DISTINCT post_id) AS posts, {_VOLUME_RANK.format("subreddit")}
FROM ({VISIBLE_ROWS}) WHERE subreddit IS NOT NULL GROUP BY subreddit
"""

FACET_OPTIONS = f"""
WITH shown AS ({VISIBLE_ROWS})
SELECT facet, option_value,
    if(facet IN ('subreddit', 'topic_group'), option_value, {to_title_case("option_value")}) AS display_name,
    row_number() OVER (PARTITION BY facet ORDER BY option_value)::INT AS list_position,
    (SELECT min(impact_severity) FROM shown) AS severity_min, (SELECT max(impact_severity) FROM shown) AS severity_max
FROM (SELECT subreddit, topic_group, primary_disruption_category, occupation_bucket FROM shown)
    UNPIVOT (option_value FOR facet IN (COLUMNS(*)))
GROUP BY facet, option_value
"""

MONTHLY_TRENDS = f"""
WITH months AS (
    SELECT comment_month, (comment_month || '-01')::DATE AS first_day, primary_disruption_category, {SUMMARY_AGGREGATES}
    FROM ({VISIBLE_ROWS}) WHERE comment_month IS NOT NULL GROUP BY ALL)
SELECT this.comment_month, this.primary_disruption_category, this.comments,
    this.comments / sum(this.comments) OVER (PARTITION BY this.comment_month) AS share_of_month,
    this.high_engagement_rate, this.avg_severity,
    if(this.first_day > min(this.first_day) OVER (), this.comments - coalesce(before.comments, 0), NULL)
        AS comments_change
FROM months this
LEFT JOIN months before ON before.primary_disruption_category = this.primary_disruption_category
    AND before.first_day + INTERVAL 1 MONTH = this.first_day
"""

OCCUPATION_BY_CATEGORY = f"""
SELECT *, comments / sum(comments) OVER (PARTITION BY occupation_bucket) AS share_of_occupation,
    share_of_occupation * sum(comments) OVER () / sum(comments) OVER (PARTITION BY primary_disruption_category) AS lift
FROM (SELECT occupation_bucket, primary_disruption_category, {SUMMARY_AGGREGATES} FROM ({VISIBLE_ROWS}) GROUP BY ALL)
"""
