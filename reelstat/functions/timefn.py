"""Time helpers that do not depend on the session time zone.

Timestamps are instants; truncating through epoch microseconds gives UTC minutes and days
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: str | Column) -> Column:
    return F.unix_micros(_col(c))


def floor_micros(c: str | Column, width: int) -> Column:
    """Epoch microseconds rounded down to a multiple of ``width``."""
    m = micros(c)
    return m - F.pmod(m, F.lit(width))


def utc_minute(c: str | Column) -> Column:
    """Start of the UTC minute holding ``c``."""
    return F.timestamp_micros(floor_micros(c, MICROS_PER_MINUTE))


def utc_date(c: str | Column) -> Column:
    """UTC calendar day of ``c``."""
    return F.date_from_unix_date((floor_micros(c, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, from whole microseconds."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def utc_instant(value: str) -> Column:
    """A timestamp literal read as UTC, e.g. ``'2026-03-15 00:00:00'``."""
    parsed = dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = parsed - epoch
    return F.timestamp_micros(F.lit((delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds))
