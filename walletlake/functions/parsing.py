"""Strict parsers for raw strings. Surrounding whitespace is ignored; malformed values become null.

Spark's casts alone are too lenient: they accept ``1990`` as a date, and ``NaN`` and ``5d`` as numbers.
Each parser is one regex and a cast. Keep them small: the JVM does not JIT-compile generated methods
over 8,000 bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, concat, lit, substring_index, when

_WHITESPACE = " \t\n\v\f\r"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d++)?+"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+{pattern}\s*+\z")


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(_WHITESPACE))


def is_integer(text: Column) -> Column:
    """Check whether the text is an optionally signed integer of any length."""
    return _matches_pattern(text, r"[+-]?+\d++")


def as_number(text: Column) -> Column:
    """Parse a finite double, allowing an optional sign, decimal point and exponent."""
    value = text.try_cast("double")
    return when(
        _matches_pattern(text, _NUMBER_PATTERN) & (F.abs(value) < math.inf), value
    )


def as_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date in year 1 or later."""
    return when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def as_time(text: Column) -> Column:
    """Parse a timestamp: a date with optional time, fractional seconds and zone offset (default UTC)."""
    has_negative_offset = substring_index(text, "-", 3) != text
    suffix = (
        when(text.contains("Z") | text.contains("+") | has_negative_offset, "")
        .when(text.contains(":"), "Z")
        .otherwise(" 00:00:00Z")
    )
    timestamp = concat(strip_whitespace(text), suffix).try_cast("timestamp")
    return when(
        _matches_pattern(
            text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN}{_TIMEZONE_PATTERN}?+)?+"
        ),
        timestamp,
    )
