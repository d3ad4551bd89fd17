"""Numeric parsing for dirty input, and arithmetic that never raises under ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which would also accept 'NaN', 'inf' and '1.5d'.
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
LONG_RANGE = 2.0**63


def parse_number(text: Column, limit: float = math.nextafter(math.inf, 0)) -> Column:
    """Parse a decimal string as a double. Return null if it is malformed or its magnitude exceeds ``limit``."""
    text = text.cast("string")
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) <= limit), number)


def fits_long(number: Column) -> Column:
    """Check whether a double is finite and within the range of a 64-bit integer."""
    return (number >= -LONG_RANGE) & (number < LONG_RANGE)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
