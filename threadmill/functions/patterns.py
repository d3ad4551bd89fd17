r"""Match curated regular expressions against text, in the JVM wherever possible.

Matching is Unicode case-insensitive, word characters are letters, digits and the underscore, and
a dot matches anything but a line feed.

Evaluating a few hundred patterns separately would scan each text a few hundred times. Nearly all of them
start with a literal word (``\blaid\s+off\b``), so a single scan finds the prefixes whose suffix also matches.
Patterns are only checked individually when several could have matched at the same offset.

The JVM regex engine recurses for each repetition of a group, which can overflow the stack on long text.
Patterns with repeated groups therefore run in Python Arrow UDFs, as do patterns supplied in a column.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.literals import look_up, nested_literal, evaluate_once

FLAGS = "(?iuUd)"
# Java's built-in \w also matches combining marks and joiners. The letter U+10000 is redundant in the
# class, but it makes Java evaluate lookbehinds by code point rather than by UTF-16 code unit.
WORD = "[\\p{L}\\p{N}_\U00010000]"
NON_WORD = f"[^{WORD[1:]}"
WORD_ESCAPES = {
    r"\w": WORD,
    r"\W": r"[^\p{L}\p{N}_]",
    r"\b": f"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))",
    r"\B": f"(?:(?<={WORD})(?={WORD})|(?<!{WORD})(?!{WORD}))",
}
# List the characters individually so that Java compiles the class to a lookup table.
ASCII_NON_WORD = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if re.match(r"\W", chr(code)))
    + "]"
)
# Letters that match an ASCII letter case-insensitively but do not lowercase to it.
ASCII_CASE_FOLDS = {"İ": "i", "ı": "i", "ſ": "s"}

# Maximum number of patterns inlined in the query plan as separate expressions, each evaluated on every row.
MAX_INLINE_PATTERNS = 200
# Java tries alternatives sequentially, so long alternations use lookaheads to skip this many letters at a time.
LETTERS_PER_RANGE = 5

_ESCAPE = re.compile(r"\\Q.*?(?:\\E|\Z)|\\.", re.DOTALL)
_CHAR_CLASS = r"\[(?:[^\[\]\\]|\\[sSdDwW\W])+\]"
# A word or an alternation of words, followed only by literals, character classes, groups and simple quantifiers.
_LEADING_WORD = re.compile(
    r"\\b(?:(?P<word>[A-Za-z]+)|\((?:\?:)?(?P<choice>[A-Za-z]+(?:\|[A-Za-z]+)*)\))"
    rf"(?P<rest>(?:\\b|\||\((?:\?:)?|(?:{_CHAR_CLASS}|\\[sSdDwW\W]|[^\\\[\](|?*+{{])(?:[?*+]|\{{[0-9,]+\}})?)*)"
)


class _PatternPrefix(NamedTuple):
    """The pattern at ``position``, split into a literal prefix ``word`` at a word boundary and a suffix ``rest``."""

    word: str
    rest: str
    position: int


def find_invalid_patterns(spark: SparkSession, patterns: Iterable[str]) -> set[str]:
    """Return the ``patterns`` that fail to compile in Python or the JVM, since either engine may run them."""
    compile_pattern = getattr(spark._jvm, "java.util.regex.Pattern").compile
    invalid = set()
    for pattern in set(patterns):
        try:
            re.compile(pattern)
            compile_pattern(to_java_regex(pattern))
        except (re.error, OverflowError, IllegalArgumentException):
            invalid.add(pattern)
    return invalid


def to_java_regex(pattern: str) -> str:
    """Convert a pattern to a Java regex for ``rlike``."""
    return FLAGS + _ESCAPE.sub(
        lambda escape: WORD_ESCAPES.get(escape[0], escape[0]), pattern
    )


def match_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Return the zero-based indices of the ``patterns`` that match anywhere in ``text``, possibly with duplicates.

    Patterns must be valid. Null text is treated as empty.
    """
    text = F.coalesce(text, F.lit(""))
    prefixes, inline_exprs, udf_patterns = [], [], {}
    for position, pattern in enumerate(patterns):
        parts = _LEADING_WORD.fullmatch(pattern)
        if re.search(r"\)[*+{]", _mask_classes_and_escapes(pattern)):
            udf_patterns[position] = pattern
        elif parts and not _has_top_level_alternation(parts["rest"]):
            words = (parts["word"] or parts["choice"]).lower().split("|")
            prefixes += [
                _PatternPrefix(word, parts["rest"], position) for word in words
            ]
        elif len(inline_exprs) < MAX_INLINE_PATTERNS:
            inline_exprs.append(F.when(text.rlike(to_java_regex(pattern)), position))
        else:
            udf_patterns[position] = pattern
    matches = [
        evaluate_once(
            _fold_case(text), lambda folded_text: _match_prefixes(folded_text, prefixes)
        )
    ]
    if inline_exprs:
        matches.append(F.array_compact(F.array(*inline_exprs)))
    if udf_patterns:
        matches.append(_match_in_batches(text, udf_patterns))
    return F.concat(*matches)


def matches_row_pattern(text: Column, pattern: Column) -> Column:
    """Check whether each row's pattern matches anywhere in its text. Nulls and invalid patterns never match."""

    @F.arrow_udf("boolean")
    def search(texts: pa.Array, patterns: pa.Array) -> pa.Array:
        compile_cached = functools.cache(_compile)
        pairs = zip(texts.to_pylist(), patterns.to_pylist())
        return pa.array(
            [
                None not in pair and bool(compile_cached(pair[1]).search(pair[0]))
                for pair in pairs
            ],
            pa.bool_(),
        )

    return search(text, pattern)


def match_substrings(text: Column, literals: Sequence[str]) -> Column:
    """Return the zero-based indices of the ``literals`` found in the lowercased text, treating null as empty."""
    entries = [
        {"position": position, "literal": literal}
        for position, literal in enumerate(literals)
    ]
    entries_array = nested_literal(
        entries, "array<struct<position: int, literal: string>>"
    )
    return evaluate_once(
        F.lower(F.coalesce(text, F.lit(""))),
        lambda lower_text: F.filter(
            entries_array, lambda entry: lower_text.contains(entry.literal)
        ).position,
    )


def _compile(pattern: str) -> re.Pattern:
    try:
        return re.compile(pattern, re.IGNORECASE)
    except (re.error, OverflowError):
        return re.compile("(?!)")


def _match_in_batches(text: Column, patterns: dict[int, str]) -> Column:
    @F.arrow_udf("array<int>")
    def match_rules(texts: pa.Array) -> pa.Array:
        matchers = [
            (position, _compile(pattern).search)
            for position, pattern in patterns.items()
        ]
        matches = [
            [position for position, search in matchers if search(text)]
            for text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.int32()))

    return match_rules(text)


def _mask_classes_and_escapes(pattern: str) -> str:
    """Replace each character class and escape with a placeholder letter, leaving only the pattern's structure."""
    return re.sub(rf"{_CHAR_CLASS}|\\.", "x", pattern)


def _is_ascii(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)


def _fold_case(text: Column) -> Column:
    """Case-fold the text and prepend a space so that every word is preceded by a delimiter."""
    normalized = text
    for variant, ascii_letter in ASCII_CASE_FOLDS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(ascii_letter))
    return F.concat(
        F.lit(" "), F.lower(F.when(_is_ascii(text), text).otherwise(normalized))
    )


def _to_ascii_regex(pattern: str) -> str:
    """Convert a pattern for ASCII text, where Java's built-in word classes are correct and much shorter and faster."""
    return FLAGS + pattern


def _match_prefixes(folded_text: Column, prefixes: Sequence[_PatternPrefix]) -> Column:
    if not prefixes:
        return nested_literal([], "array<int>")
    checks_by_word = defaultdict(list)
    suffixes_by_word = defaultdict(set)
    for word, suffix, position in prefixes:
        # Spark recompiles these regexes on each use.
        ascii_regex = rf"{word}(?<!\w{word}){_to_ascii_regex(suffix)}"
        unicode_regex = f"{word}(?<!{WORD}{word}){to_java_regex(suffix)}"
        checks_by_word[word].append(
            {"position": position, "for_ascii": ascii_regex, "for_any": unicode_regex}
        )
        suffixes_by_word[word].add(suffix)
    candidates_by_word = {}
    for word, checks in checks_by_word.items():
        # If a word has only one suffix, the scan has already confirmed the match.
        word_checks = (
            checks
            if len(suffixes_by_word[word]) > 1
            else [{"position": check["position"]} for check in checks]
        )
        # The scan returns only the longest word at each offset, so include the checks for its prefixes too.
        candidates_by_word[word] = [
            check
            for end in range(1, len(word))
            for check in checks_by_word.get(word[:end], [])
        ] + word_checks
    schema = "array<struct<position: int, for_ascii: string, for_any: string>>"
    is_ascii = _is_ascii(folded_text)

    def scan(delimiter: str, to_regex: Callable[[str], str]) -> Column:
        return F.regexp_extract_all(
            folded_text,
            F.lit(f"{delimiter}({_build_prefix_regex(prefixes, to_regex)})"),
            1,
        )

    def is_match(check: Column) -> Column:
        regex = F.when(is_ascii, check.for_ascii).otherwise(check.for_any)
        return check.for_any.isNull() | F.regexp_like(folded_text, regex)

    words = F.when(is_ascii, scan(ASCII_NON_WORD, _to_ascii_regex)).otherwise(
        scan(NON_WORD, to_java_regex)
    )
    candidates = F.flatten(
        F.transform(
            F.array_distinct(words),
            lambda word: look_up(candidates_by_word, schema, word),
        )
    )
    return F.filter(candidates, is_match).position


def _build_prefix_regex(
    prefixes: Sequence[_PatternPrefix], to_regex: Callable[[str], str]
) -> str:
    """Build a trie-structured regex that matches the longest prefix word followed by one of its suffixes."""
    by_letter = defaultdict(list)
    for prefix in prefixes:
        by_letter[prefix.word[:1]].append(prefix._replace(word=prefix.word[1:]))
    suffixes = dict.fromkeys(terminal.rest for terminal in by_letter.pop("", []))
    letters = sorted(by_letter)
    branches = [
        letter + _build_prefix_regex(by_letter[letter], to_regex) for letter in letters
    ]
    if len(letters) > 2 * LETTERS_PER_RANGE:
        ranges = [
            slice(start, start + LETTERS_PER_RANGE)
            for start in range(0, len(letters), LETTERS_PER_RANGE)
        ]
        branches = [
            f"(?=[{''.join(letters[part])}])(?:{'|'.join(branches[part])})"
            for part in ranges
        ]
    if suffixes:
        branches.append(f"(?={to_regex('|'.join(suffixes))})" if all(suffixes) else "")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _has_top_level_alternation(suffix: str) -> bool:
    """Check for a ``|`` outside all groups, which means the prefix applies to only one alternative."""
    masked = _mask_classes_and_escapes(suffix)
    num_removed = 1
    while num_removed:
        masked, num_removed = re.subn(r"\([^()]*\)", "", masked)
    return "|" in masked
