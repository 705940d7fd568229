"""UTC time buckets that do not depend on the session time zone.

Truncation works on epoch microseconds, so an hour or a day bucket is the same
instant on every cluster whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_floor(ts: Column | str, unit_micros: int) -> Column:
    """Truncate an instant to a multiple of ``unit_micros`` since the epoch (TIMESTAMP)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_hour(ts: Column | str) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_second(ts: Column | str) -> Column:
    return utc_floor(ts, MICROS_PER_SECOND)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (DATE)."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_monday(day: Column | str) -> Column:
    """The Monday on or before a DATE."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))
