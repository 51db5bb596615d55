"""Arithmetic on dates and timezone-naive timestamps (``timestamp_ntz``).

Stored timestamps have no time zone, so every day has 24 hours. Several Spark datetime functions
convert through the session time zone and give wrong results around daylight saving transitions;
the ones used here do not.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(value: date) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(day_of(timestamp), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def intervals_between(
    start: Column | str, end: Column | str, step: timedelta
) -> Column:
    """Count whole intervals of length ``step`` from ``start`` to ``end``."""
    return F.call_function("div", _to_column(end) - _to_column(start), F.lit(step))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return intervals_between(start, end, timedelta(microseconds=1))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return micros_between(start, end) / MICROS_PER_HOUR


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step`` after midnight."""
    midnight = day_of(timestamp).cast("timestamp_ntz")
    return midnight + F.lit(step) * intervals_between(midnight, timestamp, step)


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null for an empty range."""
    return F.when(start <= end, F.sequence(start, end))


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month starts from ``start`` to ``end``, or null for an empty range."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
