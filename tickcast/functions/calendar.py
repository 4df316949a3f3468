"""Calendar expressions: weekdays and US exchange hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exchange time zone and regular session, both ends included.
EXCHANGE_TZ = "America/New_York"
SESSION_OPEN_US = (9 * 3600 + 30 * 60) * 1_000_000
SESSION_CLOSE_US = 16 * 3600 * 1_000_000


def weekday(ts: Column) -> Column:
    """Monday 0 ... Sunday 6 (Spark's ``dayofweek`` would give Sunday 1)."""
    return F.weekday(ts).cast("int")


def to_exchange_time(utc_wall_ts: Column) -> Column:
    """UTC wall time (``timestamp_ntz``) as New York wall time, DST observed."""
    return F.convert_timezone(F.lit("UTC"), F.lit(EXCHANGE_TZ), utc_wall_ts)


def micros_of_day(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.date_trunc("day", ts), ts)


def market_open(utc_wall_ts: Column) -> Column:
    """True on Monday-Friday from 09:30:00 to 16:00:00 New York time."""
    local = to_exchange_time(utc_wall_ts)
    t = micros_of_day(local)
    return ((weekday(local) < 5)
            & (t >= SESSION_OPEN_US) & (t <= SESSION_CLOSE_US))


def is_weekday(d: Column) -> Column:
    return F.weekday(d) < 5
