"""Column expressions for event times.

Source tables carry times as text. Every parser here is a JVM-side expression, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of time text: a full timestamp, or a bare date meaning midnight.
FULL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_date_only(c: str | Column) -> Column:
    """True for a bare ``yyyy-MM-dd`` value."""
    return _col(c).rlike(DATE_ONLY_PATTERN)


def is_full_time(c: str | Column) -> Column:
    return _col(c).rlike(FULL_TIME_PATTERN)


def pad_date_only(c: str | Column) -> Column:
    """Append `` 00:00:00`` to a bare date; other values pass unchanged."""
    return F.regexp_replace(_col(c), r"^(\d{4}-\d{2}-\d{2})$", "$1 00:00:00")


def parse_time_text(c: str | Column) -> Column:
    """Time text to ``timestamp_ntz``.

    ``yyyy-MM-dd HH:mm:ss`` parses as written and a bare ``yyyy-MM-dd`` is that
    day's midnight. Null, any other shape, or an impossible calendar value gives
    null; the shape check comes first because a plain cast would also accept
    forms such as a bare year.
    """
    c = _col(c)
    return F.when(is_full_time(c) | is_date_only(c), pad_date_only(c).try_cast("timestamp_ntz"))


def time_shape(c: str | Column) -> Column:
    """Classify time text as ``null``, ``date_only``, ``full`` or ``bad``."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(is_date_only(c) & parse_time_text(c).isNotNull(), F.lit("date_only"))
        .when(is_full_time(c) & parse_time_text(c).isNotNull(), F.lit("full"))
        .otherwise(F.lit("bad"))
    )



def shift_seconds(c: str | Column, seconds: int) -> Column:
    """Add a whole number of seconds; null stays null."""
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds from ``start`` to ``end`` (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def elapsed_minutes(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)
