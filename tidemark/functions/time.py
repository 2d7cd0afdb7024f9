"""Time helpers that do not depend on the session time zone.

Trade and delivery times are instants.  Their UTC calendar date and their
alignment to fixed windows are computed from epoch microseconds, so the
result is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long window holding an instant, aligned to
    UTC multiples of the window length."""
    step = seconds * MICROS_PER_SECOND
    start = F.floor(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step)
    return F.timestamp_micros(start.cast("long"))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """An instant shifted by a whole number of seconds."""
    micros = F.unix_micros(_col(ts)) + F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(micros)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(
        float(MICROS_PER_SECOND))


def date_start_utc(d: Column | str) -> Column:
    """The instant at which a UTC calendar date starts."""
    days = F.unix_date(_col(d)).cast("long")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def weekday_index(d: Column | str) -> Column:
    """Day of week of a date with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(d))


def monday_of(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(_col(d), F.weekday(_col(d)))
