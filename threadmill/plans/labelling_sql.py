"""DuckDB SQL equivalents of the labelling jobs."""

from threadmill.operators.taxonomy import (
    COMMENT_FLAGS,
    FINAL_FLAGS,
    KEYWORD_SUBJECTS,
    THEMES,
    TITLE_FLAGS,
)
from threadmill.plans.cleaning_sql import CLEAN_ROWS
from threadmill.plans.combining_sql import MERGE_WITH_OLD_TEXT
from threadmill.plans.expressions_sql import fold_to_ascii


def _theme_flag_columns(themes_column: str, flag_names: tuple[str, ...]) -> str:
    return ", ".join(
        f"('{theme}' IN {themes_column})::INT AS {name}"
        for theme, name in zip(THEMES, flag_names)
    )


def _pattern_matches(texts_sql: str) -> str:
    """Build a query joining each ``text`` to the regex rules it matches.

    A substring check on the pattern's literal prefix filters out most texts before the regex runs.
    """
    return rf"""
    SELECT text, rule_id, rule_set, target, priority
    FROM (SELECT text, lower({fold_to_ascii("text")}) AS folded FROM ({texts_sql}))
    JOIN (
        SELECT *, '(?i)' || {fold_to_ascii("pattern")} AS regex,
            if(contains(regexp_replace(pattern, '\([^()]*\)', '', 'g'), '|'), '',
                regexp_extract(pattern, '^\\b([a-z]+)[a-z]', 1)) AS first_letters
        FROM label_rules WHERE rule_set IN ('theme', 'occupation'))
        ON CASE WHEN contains(folded, first_letters) THEN try(regexp_matches(folded, regex)) END
    """


def with_weak_labels(comments_sql: str) -> str:
    """Add all weak label columns to a query that returns ``comment_body`` and ``post_title``."""
    texts_sql = "SELECT DISTINCT coalesce(unnest([comment_body, post_title]), '') AS text FROM unlabelled"
    category_template = """
        CASE WHEN 'job_displacement' IN {0} THEN 'direct_displacement'
            WHEN 'hiring_disruption' IN {0} THEN 'hiring_market_disruption'
            WHEN 'entry_level_pressure' IN {0} THEN 'entry_level_pressure'
            WHEN 'replacement_risk' IN {0} THEN 'replacement_risk'
            WHEN 'safe_jobs' IN {0} THEN 'safe_jobs_discussion'
            WHEN 'career_anxiety' IN {0} THEN 'career_anxiety'
            WHEN 'adaptation_reskilling' IN {0} THEN 'adaptation_reskilling'
            WHEN 'quality_trust_safety' IN {0} THEN 'quality_trust_safety_concern'
            WHEN 'corporate_cost_cutting' IN {0} THEN 'corporate_cost_cutting'
            WHEN 'macro_economic_concern' IN {0} THEN 'macro_economic_concern'
            WHEN 'ai_hype_skepticism' IN {0} THEN 'ai_hype_skepticism'
            WHEN 'productivity_augmentation' IN {0} THEN 'productivity_augmentation'
            ELSE 'general_discussion' END"""
    return f"""
    WITH unlabelled AS ({comments_sql}),
    found AS (
        SELECT text, list(target) FILTER (rule_set = 'theme' AND target IN {THEMES}) AS themes,
            first(target ORDER BY priority, rule_id) FILTER (rule_set = 'occupation') AS occupation
        FROM ({_pattern_matches(texts_sql)}) GROUP BY text),
    evidence AS (
        SELECT unlabelled.*, coalesce(body.themes, []) AS own, coalesce(title.themes, []) AS context,
            coalesce(body.themes, title.themes, []) AS themes,
            coalesce(body.occupation, title.occupation, 'unknown') AS occupation_bucket,
            if(body.occupation IS NULL AND title.occupation IS NOT NULL, 'post_title', 'comment')
                AS occupation_bucket_source
        FROM unlabelled
        LEFT JOIN found body ON body.text = coalesce(comment_body, '')
        LEFT JOIN found title ON title.text = coalesce(post_title, ''))
    SELECT *, {_theme_flag_columns("own", COMMENT_FLAGS)}, {_theme_flag_columns("context", TITLE_FLAGS)}, {_theme_flag_columns("themes", FINAL_FLAGS)},
        (len(own) > 0)::INT AS comment_has_workforce_signal,
        if(len(own) > 0, 'comment', 'post_title_fallback') AS label_source,
        {category_template.format("themes")} AS primary_disruption_category,
        {category_template.format("own")} AS comment_primary_disruption_category,
        list_has_any(themes, ['job_displacement', 'replacement_risk', 'hiring_disruption', 'entry_level_pressure',
            'career_anxiety', 'macro_economic_concern', 'corporate_cost_cutting'])::INT AS any_workforce_risk_flag,
        list_has_any(themes, ['adaptation_reskilling', 'safe_jobs', 'productivity_augmentation'])::INT
            AS any_adaptation_or_safe_jobs_flag,
        CASE WHEN 'job_displacement' IN own THEN 5
            WHEN list_has_any(own, ['hiring_disruption', 'entry_level_pressure'])
                OR list_has_all(own, ['replacement_risk', 'career_anxiety']) THEN 4
            WHEN list_has_any(own, ['replacement_risk', 'corporate_cost_cutting', 'macro_economic_concern']) THEN 3
            WHEN list_has_any(own, ['career_anxiety', 'quality_trust_safety', 'safe_jobs', 'adaptation_reskilling'])
                THEN 2
            WHEN len(own) > 0 THEN 1
            WHEN list_has_any(context, ['replacement_risk', 'job_displacement']) THEN 3
            ELSE 2 END AS impact_severity
    FROM evidence
    """


def with_sentiment(comments_sql: str) -> str:
    """Add sentiment columns to a query that returns ``comment_body`` and a unique ``comment_id``."""
    return rf"""
    WITH unscored AS ({comments_sql}),
    tokens AS (
        SELECT comment_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
        FROM (SELECT comment_id, regexp_extract_all(lower(comment_body), '[\pL\pN'']+') AS list FROM unscored)),
    valued AS (
        SELECT comment_id, if(kind = 'valence', weight, 0) AS valence,
            (valence + sign(valence) * coalesce(lag(if(kind = 'booster', weight, 0)) OVER reading, 0))
                * if(bool_or(kind = 'negator') OVER (reading ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), -0.74, 1) AS v
        FROM tokens LEFT JOIN sentiment_lexicon USING (word)
        WINDOW reading AS (PARTITION BY comment_id ORDER BY place)),
    sums AS (
        SELECT comment_id, sum(v) AS s, sum(if(v > 0, v + 1, 0)) AS p, sum(if(v < 0, 1 - v, 0)) AS n,
            count(*) FILTER (v = 0) AS z
        FROM valued GROUP BY comment_id)
    SELECT unscored.*, coalesce(n / (p + n + z), 0) AS sentiment_neg, coalesce(z / (p + n + z), 0) AS sentiment_neu,
        coalesce(p / (p + n + z), 0) AS sentiment_pos,
        coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment_compound,
        CASE WHEN sentiment_compound >= 0.05 THEN 'positive' WHEN sentiment_compound <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS sentiment_label
    FROM unscored LEFT JOIN sums USING (comment_id)
    """


LABELLED_ROWS = with_weak_labels(CLEAN_ROWS)

_KEYWORD_MATCHES = """
SELECT comment_id, rule_id, rule_set, target, priority
FROM (SELECT comment_id, lower(comment_body) AS lowered FROM clean)
JOIN label_rules ON rule_set IN ('keyword_theme', 'keyword_occupation') AND contains(lowered, pattern)
"""

_KEYWORD_ROWS = f"""
WITH clean AS ({CLEAN_ROWS}),
found AS (
    SELECT comment_id, list(target) FILTER (rule_set = 'keyword_theme') AS subjects,
        first(target ORDER BY priority, rule_id) FILTER (rule_set = 'keyword_occupation') AS occupation
    FROM ({_KEYWORD_MATCHES}) GROUP BY comment_id)
SELECT comment_id, comment_body, high_engagement,
    {", ".join(f"coalesce('{name}' IN subjects, false)::INT AS mentions_{name}" for name in KEYWORD_SUBJECTS)},
    coalesce(occupation, 'unknown') AS occupation_bucket,
    CASE WHEN mentions_job_loss THEN 'direct_job_loss' WHEN mentions_replacement THEN 'replacement_automation'
        WHEN mentions_hiring THEN 'hiring_market_disruption' WHEN mentions_entry_level THEN 'entry_level_pressure'
        WHEN mentions_reskilling THEN 'adaptation_reskilling' WHEN mentions_ai_skepticism THEN 'skepticism_counterpoint'
        WHEN mentions_white_collar THEN 'white_collar_disruption'
        WHEN mentions_freelance THEN 'freelance_client_disruption'
        ELSE 'general_ai_workforce_discussion' END AS primary_disruption_category
FROM clean LEFT JOIN found USING (comment_id)
"""

COMMENT_SENTIMENT = (
    f"SELECT comment_id, COLUMNS('^sentiment_') FROM ({with_sentiment(CLEAN_ROWS)})"
)

KEYWORD_LABELS = f"""
SELECT comment_id, COLUMNS('^mentions_'), occupation_bucket, primary_disruption_category, sentiment_label,
    high_engagement
FROM ({with_sentiment(_KEYWORD_ROWS)})
"""

WEAK_LABELS = f"""
SELECT comment_id, {", ".join(FINAL_FLAGS)}, any_workforce_risk_flag, any_adaptation_or_safe_jobs_flag, label_source,
    primary_disruption_category, comment_primary_disruption_category, occupation_bucket, occupation_bucket_source,
    impact_severity, high_engagement
FROM ({LABELLED_ROWS})
"""

THEME_FLAGS = f"""
SELECT comment_id, {", ".join(COMMENT_FLAGS + TITLE_FLAGS + FINAL_FLAGS)}, comment_has_workforce_signal, label_source
FROM ({LABELLED_ROWS})
"""

OCCUPATION_BUCKETS = f"SELECT comment_id, occupation_bucket, occupation_bucket_source FROM ({LABELLED_ROWS})"

SEVERITY_LEVELS = (
    f"SELECT comment_id, label_source, impact_severity FROM ({LABELLED_ROWS})"
)

LABEL_DISTRIBUTIONS = f"""
SELECT dimension, label, count(*) AS comments, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share,
    row_number() OVER (PARTITION BY dimension ORDER BY if(dimension = 'impact_severity', 0, count(*)) DESC, label)::INT
        AS list_position
FROM (
    SELECT primary_disruption_category, occupation_bucket, impact_severity::VARCHAR AS impact_severity, sentiment_label
    FROM ({with_sentiment(LABELLED_ROWS)})) UNPIVOT (label FOR dimension IN (COLUMNS(*)))
GROUP BY dimension, label
"""

FALLBACK_AUDIT = f"""
WITH marked AS (
    SELECT primary_disruption_category, label_source = 'post_title_fallback' AS fallback,
        if(fallback, post_id, NULL) AS fallback_post
    FROM ({LABELLED_ROWS}))
SELECT primary_disruption_category, count(*) AS comments, count(*) FILTER (NOT fallback) AS from_comment,
    count(*) FILTER (fallback) AS from_fallback, from_fallback / comments AS fallback_share,
    count(DISTINCT fallback_post) AS fallback_posts, max(in_post) AS largest_post_fallback
FROM (
    SELECT *, count(fallback_post) OVER (PARTITION BY primary_disruption_category, fallback_post) AS in_post
    FROM marked)
GROUP BY primary_disruption_category
"""

PACK_COMPARISON = f"""
SELECT *, count(*) AS comments,
    count(*) / sum(count(*)) OVER (PARTITION BY dimension, keyword_label) AS share_of_keyword_label
FROM (
    SELECT unnest(['category', 'occupation']) AS dimension,
        unnest([k.primary_disruption_category, k.occupation_bucket]) AS keyword_label,
        unnest([w.primary_disruption_category, w.occupation_bucket]) AS weak_label
    FROM ({_KEYWORD_ROWS}) k JOIN ({LABELLED_ROWS}) w USING (comment_id))
GROUP BY dimension, keyword_label, weak_label
"""

RULE_COVERAGE = f"""
WITH clean AS ({CLEAN_ROWS}),
hits AS (
    {_KEYWORD_MATCHES}
    UNION ALL
    SELECT comment_id, rule_id, rule_set, target, priority
    FROM clean JOIN ({_pattern_matches("SELECT DISTINCT comment_body AS text FROM clean")}) ON text = comment_body),
shared AS (SELECT rule_id, count(*) OVER (PARTITION BY comment_id, rule_set, target) AS rules FROM hits)
SELECT rule_id, rule_set, target, count(rules) AS comments_hit, count(*) FILTER (rules = 1) AS sole_hits
FROM label_rules LEFT JOIN shared USING (rule_id) GROUP BY ALL
"""

THEME_COOCCURRENCE = f"""
WITH labelled AS ({LABELLED_ROWS}),
pairs AS (SELECT theme_a, unnest({list(THEMES)}) AS theme_b FROM (SELECT unnest({list(THEMES)}) AS theme_a)),
counted AS (
    SELECT *, (SELECT count(*) FROM labelled WHERE theme_a IN own) AS comments_a,
        (SELECT count(*) FROM labelled WHERE theme_b IN own) AS comments_b,
        (SELECT count(*) FROM labelled WHERE theme_a IN own AND theme_b IN own) AS comments_both
    FROM pairs WHERE theme_a < theme_b)
SELECT *, comments_both * (SELECT count(*) FROM labelled) / nullif(comments_a * comments_b, 0) AS lift FROM counted
"""

SENTIMENT_BY_SEVERITY = f"""
SELECT impact_severity, sentiment_label, count(*) AS comments,
    count(*) / sum(count(*)) OVER (PARTITION BY impact_severity) AS share_of_severity,
    avg(sentiment_compound) AS avg_sentiment, avg(high_engagement) AS high_engagement_rate
FROM ({with_sentiment(LABELLED_ROWS)}) GROUP BY impact_severity, sentiment_label
"""

_OLD_TEXT = """
SELECT post_id, comment_id, old_body AS comment_body, old_title AS post_title FROM changed WHERE action = 'updated'
"""

CHANGED_LABELS_SQL = f"""
WITH changed AS (
    SELECT * FROM ({MERGE_WITH_OLD_TEXT})
    WHERE action = 'inserted' OR comment_body IS DISTINCT FROM old_body OR post_title IS DISTINCT FROM old_title)
SELECT post_id, comment_id, action,
    old.primary_disruption_category AS old_category, new.primary_disruption_category AS new_category,
    old.impact_severity AS old_severity, new.impact_severity AS new_severity
FROM ({with_weak_labels("FROM changed")}) new LEFT JOIN ({with_weak_labels(_OLD_TEXT)}) old USING (post_id, comment_id)
"""
