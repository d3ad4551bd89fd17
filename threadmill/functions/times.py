"""Convert epoch seconds to timestamps, dates and strings, using UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.numbers import parse_number

# Larger values are not epoch seconds; they are usually milliseconds.
EPOCH_LIMIT = 9e9
SECONDS_PER_DAY = 86_400


def parse_epoch(text: Column) -> Column:
    """Parse epoch seconds from a string. Return null if it is malformed or out of range."""
    return parse_number(text, EPOCH_LIMIT)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert valid epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return F.timestamp_micros(F.rint(seconds * 1e6).cast("long"))


def utc_date(seconds: Column) -> Column:
    """Convert valid epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(F.floor(seconds) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(seconds: Column) -> Column:
    """Format valid epoch seconds as a UTC month, ``yyyy-MM``."""
    return F.substring(utc_date(seconds).cast("string"), 1, 7)


def format_epoch(seconds: Column) -> Column:
    """Format epoch seconds as UTC ``yyyy-MM-dd HH:mm:ss``, rounding down. Return null if out of range."""
    whole_seconds = F.floor(F.when(F.abs(seconds) <= EPOCH_LIMIT, seconds))
    return F.timestamp_add(
        "SECOND", whole_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null if it is malformed."""
    has_offset = text.rlike(r":\d\d(?:\.\d*)? ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?) *\z")
    utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return F.when(has_offset, text).otherwise(utc_text).try_cast("timestamp")
