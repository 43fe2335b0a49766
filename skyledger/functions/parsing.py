"""Strict string parsers that return null for invalid input and never raise.

Spark's casts alone are too lenient: they accept ``7d`` and ``NaN`` as numbers and ``2024`` as a date.
"""

from __future__ import annotations

from skyledger.functions.clock import to_utc_ntz
from skyledger.functions.sql import literal

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_INTEGER = r" *+[+-]?+\d++ *+"

# For strings limited to these characters, a cast accepts only well-formed decimals.
_DECIMAL = r"[ 0123456789.eE+-]++"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a regular expression."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def _cast_if_matches(text: str, pattern: str, target_type: str) -> str:
    return (
        f"CASE WHEN {matches(text, pattern)} THEN try_cast({text} AS {target_type}) END"
    )


def local_time(text: str) -> str:
    """Parse a valid ``YYYY-MM-DDTHH:MM`` timestamp, the format used by the weather service."""
    return _cast_if_matches(text, _DATE + r"T\d\d:\d\d", "timestamp_ntz")


def finite_decimal(text: str) -> str:
    """Parse a decimal as a finite double, allowing a sign, an exponent and surrounding spaces."""
    # Modulo infinity leaves a finite number unchanged and turns an overflow such as 1e999 into NaN.
    return f"nanvl({_cast_if_matches(text, _DECIMAL, 'double')} % double('inf'), NULL)"


def whole_number(text: str) -> str:
    """Parse an integer that fits in a bigint."""
    return _cast_if_matches(text, _INTEGER, "bigint")


def iso_date(text: str) -> str:
    """Parse a valid ``YYYY-MM-DD`` date."""
    return _cast_if_matches(text, _DATE, "date")


def iso_date_time(text: str) -> str:
    """Parse an ISO timestamp with seconds. Values with an offset are converted to UTC; others are left as is."""
    instant = _cast_if_matches(text, _DATE_TIME + _UTC_OFFSET, "timestamp_ltz")
    return f"coalesce({_cast_if_matches(text, _DATE_TIME, 'timestamp_ntz')}, {to_utc_ntz(instant)})"


def flag(text: str) -> str:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return _cast_if_matches(text, "(?i)true|false", "boolean")
