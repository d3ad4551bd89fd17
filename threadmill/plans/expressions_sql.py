"""DuckDB SQL expressions shared across jobs."""

from __future__ import annotations

# Unicode whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

SUMMARY_AGGREGATES = """count(*) AS comments, avg(score) AS avg_score,
    avg(high_engagement) AS high_engagement_rate, avg(impact_severity) AS avg_severity"""


def number(text: str, max_abs: str = "1.7976931348623157e308") -> str:
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{decimal_pattern}') AND abs({value}) <= {max_abs} THEN {value} END"


def parse_epoch(text: str) -> str:
    return number(text, "9e9")


def epoch_to_timestamp(seconds: str) -> str:
    return f"make_timestamp(round({seconds} * 1e6)::BIGINT)"


def format_epoch(seconds: str, date_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    whole_seconds = (
        f"try_cast(floor(CASE WHEN abs({seconds}) <= 9e9 THEN {seconds} END) AS BIGINT)"
    )
    return f"strftime(make_timestamp({whole_seconds} * 1000000), '{date_format}')"


def words(text: str) -> str:
    return f"len(regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+'))::INT"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def fold_to_ascii(text: str) -> str:
    """Replace non-ASCII letters, digits and whitespace with ASCII placeholders.

    DuckDB's regex word and whitespace classes only match ASCII characters.
    """
    case_folded = rf"translate({text}, 'ſ' || chr(8490), 'sk')"
    alnum_folded = (
        rf"regexp_replace({case_folded}, '[^\x00-\x7f\PL]|[^\x00-\x7f\PN]', '_', 'g')"
    )
    return (
        rf"regexp_replace({alnum_folded}, '[\v\x{{85}}]|[^\x00-\x7f\PZ]', chr(12), 'g')"
    )


def to_title_case(label: str) -> str:
    tokens = rf"regexp_extract_all(replace({label}, '_', ' '), '\pL+|\PL+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def usable(vector: str) -> str:
    finite_count = f"len([x FOR x IN {vector} IF isfinite(x)])"
    return f"coalesce(len({vector}) = 32 AND {finite_count} = 32 AND len([x FOR x IN {vector} IF x != 0]) > 0, false)"


def top_decile_cutoff(relation: str) -> str:
    return f"(SELECT round(quantile_cont(score, 0.9), 9) FROM {relation})"


def high_engagement(relation: str) -> str:
    return f"coalesce(score >= {top_decile_cutoff(relation)}, false)::INT AS high_engagement"


def empty_to_null(*columns: str) -> str:
    """Convert empty strings in ``columns`` to null, matching a CSV round trip."""
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)
