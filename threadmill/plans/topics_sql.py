"""DuckDB SQL equivalents of the topic jobs."""

from threadmill.plans.cleaning_sql import CLEAN_ROWS
from threadmill.plans.expressions_sql import usable
from threadmill.plans.labelling_sql import with_sentiment, with_weak_labels

_CANDIDATES_SQL = f"SELECT * FROM ({CLEAN_ROWS}) WHERE comment_length_words >= 8"

_TOKENS_SQL = r"""
SELECT * FROM (
    SELECT comment_id, unnest(list) AS term, generate_subscripts(list, 1) AS place
    FROM (SELECT comment_id, regexp_extract_all(lower(comment_body), '[\pL\pN_]{2,}') AS list FROM members))
WHERE term NOT IN (SELECT word FROM stop_words)
"""

NEAREST_ANCHORS_SQL = f"""
SELECT comment_id, embedding::DOUBLE[] AS vector, nearest.*
FROM (SELECT * FROM comment_vectors WHERE {usable("embedding")})
JOIN LATERAL (
    SELECT topic_id, list_cosine_similarity(embedding::DOUBLE[], anchor::DOUBLE[]) AS similarity
    FROM topic_anchors WHERE {usable("anchor")} ORDER BY round(similarity, 13) DESC, topic_id LIMIT 1) nearest ON true
"""

TOPIC_MEMBERS_SQL = (
    f"SELECT * FROM ({_CANDIDATES_SQL}) JOIN ({NEAREST_ANCHORS_SQL}) USING (comment_id)"
)

TOPIC_LABELLED_ROWS_SQL = f"SELECT * FROM ({with_weak_labels(TOPIC_MEMBERS_SQL)}) LEFT JOIN topic_labels USING (topic_id)"

CACHE_GAPS_SQL = f"""
SELECT comment_id,
    CASE WHEN needed.comment_id IS NULL THEN 'unneeded' WHEN cache.comment_id IS NULL THEN 'missing'
        WHEN NOT {usable("embedding")} THEN 'unusable' END AS status
FROM ({_CANDIDATES_SQL}) needed FULL JOIN comment_vectors cache USING (comment_id) WHERE status IS NOT NULL
"""

TERM_VECTORS_SQL = f"""
WITH members AS ({_CANDIDATES_SQL}),
weighted AS (
    SELECT comment_id, term, count(*) AS occurrences,
        count(*) * (1 + ln(((SELECT count(*) FROM members) + 1) / (count(*) OVER (PARTITION BY term) + 1))) AS raw
    FROM ({_TOKENS_SQL}) GROUP BY comment_id, term)
SELECT comment_id, term, occurrences, raw / sqrt(sum(raw * raw) OVER (PARTITION BY comment_id)) AS weight FROM weighted
"""

ASSIGNED_TOPICS_SQL = (
    f"SELECT comment_id, topic_id, similarity FROM ({TOPIC_MEMBERS_SQL})"
)

TERM_COUNTS_SQL = f"""
WITH members AS ({TOPIC_MEMBERS_SQL}),
terms AS (
    SELECT comment_id, unnest([term, term || ' ' || following]) AS term
    FROM (SELECT *, lead(term) OVER (PARTITION BY comment_id ORDER BY place) AS following FROM ({_TOKENS_SQL})))
SELECT topic_id, term, count(*) AS occurrences, count(*) OVER (PARTITION BY term) AS topics_with_term
FROM terms JOIN members USING (comment_id) WHERE term IS NOT NULL
GROUP BY topic_id, term QUALIFY topics_with_term >= 10
"""

TOP_TERMS_SQL = f"""
WITH counts AS ({TERM_COUNTS_SQL}),
weighted AS (
    SELECT topic_id, term, occurrences / sum(occurrences) OVER (PARTITION BY topic_id)
        * ln(1 + (SELECT sum(occurrences) / count(DISTINCT topic_id) FROM counts)
            / sum(occurrences) OVER (PARTITION BY term)) AS weight
    FROM counts)
SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, term)::INT AS term_rank, term, weight
FROM weighted QUALIFY term_rank <= 10
"""

TOPIC_OVERVIEW_SQL = f"""
SELECT topic_id, comment_count, array_to_string([topic_id::VARCHAR] || coalesce(terms, [])[:4], '_') AS topic_name,
    coalesce(terms, []) AS terms, row_number() OVER (ORDER BY comment_count DESC, topic_id)::INT AS size_rank
FROM (SELECT topic_id, count(*) AS comment_count FROM ({TOPIC_MEMBERS_SQL}) GROUP BY topic_id)
LEFT JOIN (SELECT topic_id, list(term ORDER BY term_rank) AS terms FROM ({TOP_TERMS_SQL}) GROUP BY topic_id)
    USING (topic_id)
"""

_CENTROID_SIMILARITIES_SQL = f"""
WITH members AS ({TOPIC_MEMBERS_SQL}),
means AS (
    SELECT topic_id, axis, avg(x) AS mean
    FROM (
        SELECT topic_id, generate_subscripts(vector, 1) AS axis,
            unnest(vector) / sqrt(list_inner_product(vector, vector)) AS x
        FROM members)
    GROUP BY ALL)
SELECT topic_id, comment_id, comment_body,
    if(list_inner_product(centre, centre) = 0, 0, list_cosine_similarity(vector, centre)) AS similarity
FROM members JOIN (SELECT topic_id, list(mean ORDER BY axis) AS centre FROM means GROUP BY topic_id) USING (topic_id)
"""

REPRESENTATIVE_COMMENTS_SQL = f"""
SELECT topic_id,
    row_number() OVER (PARTITION BY topic_id ORDER BY round(similarity, 9) DESC, comment_id)::INT
        AS representative_rank,
    comment_id, comment_body, similarity
FROM ({_CENTROID_SIMILARITIES_SQL}) QUALIFY representative_rank <= 5
"""

OUTLIERS_SQL = f"""
SELECT *, if(is_outlier, -1, assigned_topic_id) AS topic_id
FROM (
    SELECT comment_id, topic_id AS assigned_topic_id, similarity,
        quantile_cont(similarity, 0.05) OVER (PARTITION BY topic_id) - similarity > 1e-9 AS is_outlier
    FROM ({_CENTROID_SIMILARITIES_SQL}))
"""

TOPIC_PROFILES_SQL = f"""
WITH members AS ({with_weak_labels(TOPIC_MEMBERS_SQL)}),
counted AS (
    SELECT *, count(subreddit) OVER (PARTITION BY topic_id, subreddit) AS in_subreddit,
        count(*) OVER (PARTITION BY topic_id, primary_disruption_category) AS in_category,
        count(*) OVER (PARTITION BY topic_id, occupation_bucket) AS in_occupation
    FROM members)
SELECT topic_id, count(*) AS comment_count, avg(score) AS avg_score, median(score) AS median_score,
    avg(impact_severity) AS avg_severity, first(subreddit ORDER BY in_subreddit DESC, subreddit) AS top_subreddit,
    first(primary_disruption_category ORDER BY in_category DESC, primary_disruption_category) AS top_category,
    first(occupation_bucket ORDER BY in_occupation DESC, occupation_bucket) AS top_occupation
FROM counted GROUP BY topic_id
"""

TOPIC_LABELLED_COMMENTS_SQL = f"""
SELECT comment_id, post_id, subreddit, score, topic_id, topic_label, topic_group, use_in_dashboard,
    primary_disruption_category, occupation_bucket, impact_severity, sentiment_compound
FROM ({with_sentiment(TOPIC_LABELLED_ROWS_SQL)})
"""
