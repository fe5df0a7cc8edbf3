"""Time helpers that do not depend on the session time zone.

Spark's ``timestamp`` type is an instant; its calendar view depends on
``spark.sql.session.timeZone``. The helpers here work on instants (elapsed
microseconds) so that results are the same in any session, and they accept
both ``timestamp`` and ``timestamp_ntz`` columns.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000

# Accepted text form of an API time: seconds precision, UTC written as Z or +00:00.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|\+00:00)$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def parse_utc(col: Column | str) -> Column:
    """Read ISO-8601 text such as ``2020-01-01T10:00:00Z`` as a UTC instant.

    Only ``Z`` and ``+00:00`` zones are accepted; anything else, including an
    impossible calendar date, gives null instead of an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(c, F.lit(ISO_UTC_FORMAT))
    ).cast("timestamp")


def is_unreadable(col: Column | str) -> Column:
    """True for non-null text that :func:`parse_utc` cannot read."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_utc(c).isNull()


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (instant arithmetic)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed, floored: 23 hours is 0 days, whatever the dates."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def plus(ts: Column | str, span: timedelta) -> Column:
    """``ts`` moved forward by an exact duration."""
    micros = int(span / timedelta(microseconds=1))
    return F.timestamp_add("MICROSECOND", F.lit(micros), ts)


def utc_date(ts: Column | str, ntz: bool = False) -> Column:
    """UTC calendar date of an instant, independent of the session zone.

    ``timestamp_ntz`` values carry no zone and are taken as UTC wall time.
    """
    if ntz:
        return F.to_date(ts)
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def as_span(window: timedelta | str | int | float) -> timedelta:
    """Normalise a window given as a timedelta, a number of days or text like '12 hours'."""
    if isinstance(window, timedelta):
        return window
    if isinstance(window, (int, float)):
        return timedelta(days=window)
    amount, unit = str(window).split()
    unit = unit.lower().rstrip("s")
    return timedelta(**{f"{unit}s": float(amount)})
