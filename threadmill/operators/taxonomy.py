"""The labelling taxonomy: themes, the categories they map to, and severity levels."""

# The themes, in the order of their flag columns.
THEMES = (
    "job_displacement",
    "replacement_risk",
    "hiring_disruption",
    "entry_level_pressure",
    "career_anxiety",
    "adaptation_reskilling",
    "safe_jobs",
    "macro_economic_concern",
    "quality_trust_safety",
    "corporate_cost_cutting",
    "ai_hype_skepticism",
    "productivity_augmentation",
)

# Theme -> category, in order of precedence. A comment's first matching theme sets its primary category.
CATEGORIES = {
    "job_displacement": "direct_displacement",
    "hiring_disruption": "hiring_market_disruption",
    "entry_level_pressure": "entry_level_pressure",
    "replacement_risk": "replacement_risk",
    "safe_jobs": "safe_jobs_discussion",
    "career_anxiety": "career_anxiety",
    "adaptation_reskilling": "adaptation_reskilling",
    "quality_trust_safety": "quality_trust_safety_concern",
    "corporate_cost_cutting": "corporate_cost_cutting",
    "macro_economic_concern": "macro_economic_concern",
    "ai_hype_skepticism": "ai_hype_skepticism",
    "productivity_augmentation": "productivity_augmentation",
}
GENERAL_CATEGORY = "general_discussion"
UNKNOWN_OCCUPATION = "unknown"

# Combination of themes in a comment -> severity. The highest matching severity is used.
COMMENT_SEVERITY = {
    ("job_displacement",): 5,
    ("replacement_risk", "career_anxiety"): 4,
    ("hiring_disruption",): 4,
    ("entry_level_pressure",): 4,
    ("replacement_risk",): 3,
    ("corporate_cost_cutting",): 3,
    ("macro_economic_concern",): 3,
    ("career_anxiety",): 2,
    ("quality_trust_safety",): 2,
    ("safe_jobs",): 2,
    ("adaptation_reskilling",): 2,
    (): 1,
}
# Fallback based on the post title when a comment has no themes. Context alone is capped at moderate severity.
TITLE_SEVERITY = {("job_displacement",): 3, ("replacement_risk",): 3, (): 2}

# Summary flag -> the themes that set it.
SUMMARY_FLAGS = {
    "any_workforce_risk_flag": (
        "job_displacement",
        "replacement_risk",
        "hiring_disruption",
        "entry_level_pressure",
        "career_anxiety",
        "macro_economic_concern",
        "corporate_cost_cutting",
    ),
    "any_adaptation_or_safe_jobs_flag": (
        "adaptation_reskilling",
        "safe_jobs",
        "productivity_augmentation",
    ),
}

# The subjects of the first-generation substring rules, in the order of their columns.
KEYWORD_SUBJECTS = (
    "job_loss",
    "replacement",
    "hiring",
    "entry_level",
    "white_collar",
    "freelance",
    "reskilling",
    "ai_skepticism",
)

# Subject -> category, in order of precedence.
KEYWORD_CATEGORIES = {
    "job_loss": "direct_job_loss",
    "replacement": "replacement_automation",
    "hiring": "hiring_market_disruption",
    "entry_level": "entry_level_pressure",
    "reskilling": "adaptation_reskilling",
    "ai_skepticism": "skepticism_counterpoint",
    "white_collar": "white_collar_disruption",
    "freelance": "freelance_client_disruption",
}
GENERAL_KEYWORD_CATEGORY = "general_ai_workforce_discussion"

FINAL_FLAGS = tuple(f"{theme}_flag" for theme in THEMES)
COMMENT_FLAGS = tuple(f"comment_{flag}" for flag in FINAL_FLAGS)
TITLE_FLAGS = tuple(f"post_context_{flag}" for flag in FINAL_FLAGS)
MENTION_FLAGS = tuple(f"mentions_{subject}" for subject in KEYWORD_SUBJECTS)
