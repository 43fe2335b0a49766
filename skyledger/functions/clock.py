"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone, so they are
affected by its daylight-saving transitions. These expressions use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def utc_today() -> date:
    """Return the current UTC date."""
    return utc_now().date()


def epoch_hours(timestamp: str) -> str:
    """Return whole hours since the Unix epoch, so that consecutive hours differ by one."""
    return f"(unix_date(CAST({timestamp} AS date)) * 24L + hour({timestamp}))"


def epoch_minutes(timestamp: str) -> str:
    """Return whole minutes since the Unix epoch."""
    return f"(({timestamp} - {EPOCH}) div INTERVAL '1' MINUTE)"


def plus_hours(timestamp: str, hours: str | int) -> str:
    """Add a whole number of hours to ``timestamp``."""
    return f"({timestamp} + INTERVAL '1' HOUR * ({hours}))"


def minus_seconds(timestamp: str, seconds: str | int) -> str:
    """Subtract a number of seconds from ``timestamp``."""
    return f"({timestamp} - INTERVAL '1' SECOND * ({seconds}))"


def start_of_hour(timestamp: str) -> str:
    """Truncate ``timestamp`` to the hour."""
    return plus_hours(EPOCH, epoch_hours(timestamp))


def start_of_week(day: str) -> str:
    """Return the Monday on or before a date or timestamp."""
    return f"trunc(CAST({day} AS date), 'week')"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return f"((({end} - {start}) div INTERVAL '0.000001' SECOND) / 1e6)"


def to_utc_ntz(instant: str) -> str:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"({EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({instant}))"
