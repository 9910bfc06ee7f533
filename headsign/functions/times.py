"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``timestampdiff``, ``date_trunc`` and ``unix_micros`` convert through the session time zone and give
wrong results around DST transitions. Nothing in this module depends on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    hour,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    to_date,
)

# The feeds' ISO 8601 format. Capture groups: local time, offset sign, offset hours and minutes.
FEED_TIME = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$"
)
MICROS_PER_SECOND = 1_000_000
MICROSECOND = "INTERVAL '0.000001' SECOND"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_literal(day: date) -> Column:
    """Return a date literal. ``lit`` fails on years before 1000, which feeds use as placeholders."""
    return lit(day.isoformat()).cast("date")


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr(f"INTERVAL '{count:d}' SECOND")


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return seconds(60 * count)


def parse_wall_time(text: Column) -> Column:
    """Parse a feed timestamp, dropping the offset and sub-microsecond digits; null if invalid."""
    return nullif(regexp_extract(text, FEED_TIME, 1), lit("")).try_cast("timestamp_ntz")


def parse_utc_time(text: Column) -> Column:
    """Parse a feed timestamp and convert it to UTC. Assume UTC if it has no offset."""
    sign, hours, mins = (regexp_extract(text, FEED_TIME, group) for group in (2, 3, 4))
    hours, mins = (
        concat(sign, lit("0"), digits).cast("int") for digits in (hours, mins)
    )
    return parse_wall_time(text) - make_dt_interval(lit(0), hours, mins)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    elapsed = _column(end) - _column(start)
    return call_function("div", elapsed, expr(MICROSECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01, for sorting and bucketing."""
    return micros_between(expr(EPOCH), timestamp)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert the output of :func:`epoch_micros` back to a timestamp."""
    return expr(EPOCH) + expr(MICROSECOND) * _column(micros)


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
