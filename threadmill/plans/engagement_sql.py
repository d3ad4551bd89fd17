"""DuckDB SQL equivalents of the engagement features and baseline metrics."""

from threadmill.operators.features import ALL_FEATURES
from threadmill.plans.cleaning_sql import CLEAN_ROWS
from threadmill.plans.expressions_sql import high_engagement
from threadmill.plans.labelling_sql import with_sentiment
from threadmill.plans.topics_sql import TOPIC_LABELLED_ROWS_SQL

_IMPUTE_TEMPLATE = "coalesce({0}::DOUBLE, median({0}::DOUBLE) OVER ()) AS {0}"
_SCALE_TEMPLATE = "if(min({0}) OVER () < max({0}) OVER (), ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER (), 0) AS {0}"

FEATURE_TABLE = f"""
WITH labelled AS (
    SELECT * REPLACE (coalesce(is_submitter IN ('True', '1'), false)::INT AS is_submitter)
    FROM ({with_sentiment(TOPIC_LABELLED_ROWS_SQL)}))
SELECT comment_id, {", ".join(ALL_FEATURES.columns)}, {high_engagement("labelled")} FROM labelled
"""

SCALED_FEATURES = f"""
SELECT comment_id, {", ".join(map(_SCALE_TEMPLATE.format, ALL_FEATURES.numeric))}
FROM (SELECT comment_id, {", ".join(map(_IMPUTE_TEMPLATE.format, ALL_FEATURES.numeric))} FROM ({FEATURE_TABLE}))
"""

ACTIVE_SLOTS = f"""
WITH cells AS (
    SELECT comment_id, unnest({list(ALL_FEATURES.categorical)}) AS feature, unnest(range(10)) AS place,
        unnest([{", ".join(f"{name}::VARCHAR" for name in ALL_FEATURES.categorical)}]) AS cell
    FROM ({FEATURE_TABLE})),
fills AS (
    SELECT feature, cell AS fill FROM cells WHERE cell IS NOT NULL GROUP BY feature, cell
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, cell) = 1),
slots AS (
    SELECT *, feature || '_' || if(count(*) OVER (PARTITION BY feature, filled) >= 20, filled, 'infrequent') AS slot
    FROM (SELECT *, coalesce(cell, fill) AS filled FROM cells JOIN fills USING (feature)))
SELECT comment_id, list(slot ORDER BY place) AS active_slots FROM slots GROUP BY comment_id
"""

RANKING_METRICS = f"""
WITH ranked AS (
    SELECT feature, high_engagement AS actual,
        rank() OVER (PARTITION BY feature ORDER BY merit) + (count(*) OVER (PARTITION BY feature, merit) - 1) / 2
            AS mid_rank,
        avg(high_engagement) OVER (PARTITION BY feature ORDER BY merit DESC) AS precision_here
    FROM (
        SELECT high_engagement, comment_length_words::DOUBLE AS comment_length_words, comment_length_chars,
            -comment_hours_after_post AS comment_hours_after_post,
            -comment_order_within_post AS comment_order_within_post, -depth AS depth
        FROM ({CLEAN_ROWS})) UNPIVOT (merit FOR feature IN (COLUMNS(* EXCLUDE (high_engagement)))))
SELECT feature, count(actual) AS comments, count(*) FILTER (actual = 1) AS positives,
    (sum(mid_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * (comments - positives), 0)
        AS roc_auc,
    avg(precision_here) FILTER (actual = 1) AS average_precision
FROM (
    SELECT unnest(['comment_length_words', 'comment_length_chars', 'comment_hours_after_post',
        'comment_order_within_post', 'depth']) AS feature)
LEFT JOIN ranked USING (feature) GROUP BY feature
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT class::VARCHAR AS report_row, count(*) FILTER (actual = class AND predicted = class) AS hits,
        count(*) FILTER (actual = class) AS support,
        coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (
        SELECT unnest([0, 1]) AS class, high_engagement AS actual,
            coalesce(comment_order_within_post <= 10, false)::INT AS predicted
        FROM ({CLEAN_ROWS}))
    GROUP BY class)
SELECT report_row, p AS "precision", r AS recall, f AS f1_score, support FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'accuracy', sum(hits) / sum(support) AS accuracy, accuracy, accuracy, sum(support)::BIGINT FROM classes
"""

CONFUSION_MATRICES = f"""
SELECT cutoff, actual,
    count(*) FILTER (high_engagement = actual AND (place <= cutoff) IS NOT TRUE) AS predicted_0,
    count(*) FILTER (high_engagement = actual AND place <= cutoff) AS predicted_1
FROM (
    SELECT *, unnest([0, 1]) AS actual
    FROM (
        SELECT high_engagement, comment_order_within_post AS place, unnest([1, 5, 10, 25, 100]) AS cutoff
        FROM ({CLEAN_ROWS})))
GROUP BY cutoff, actual
"""
