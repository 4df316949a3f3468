"""Null-safe numeric helpers.

Spark runs with ANSI arithmetic, where ``x / 0`` raises; the quote data has
zero prices, so divisions go through :func:`F.try_divide`, which gives NULL.
NaN sorts above every number in Spark, so NaN metrics are turned into NULL
before they are clamped or compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def pct_of(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100``; NULL on a zero or NULL denominator."""
    return F.try_divide(numerator, denominator) * 100


def minutes_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 60_000_000.0


def millis_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 1_000.0


def deviation(column: str) -> Column:
    """Aggregate: the population standard deviation, exactly 0 for equal values."""
    return F.when(F.min(column) == F.max(column), F.lit(0.0)).otherwise(F.stddev_pop(column))
