"""Exchange hours in New York time, both ends included, daylight saving observed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickcast.functions.calendar import market_open, to_exchange_time

CASES = [
    (dt.datetime(2026, 1, 5, 14, 30), True),            # Monday 09:30:00 EST
    (dt.datetime(2026, 1, 5, 21, 0), True),             # 16:00:00 EST
    (dt.datetime(2026, 1, 5, 21, 0, 0, 1), False),      # 16:00:00.000001
    (dt.datetime(2026, 1, 5, 14, 29, 59), False),
    (dt.datetime(2026, 1, 10, 15, 0), False),           # Saturday
    (dt.datetime(2026, 3, 9, 13, 30), True),            # after the March change, 09:30 EDT
    (dt.datetime(2026, 3, 6, 13, 30), False),           # before it, 08:30 EST
    (dt.datetime(2026, 11, 2, 14, 30), True),           # after the November change
    (dt.datetime(2026, 10, 30, 20, 0), True),           # 16:00 EDT
    (dt.datetime(2026, 11, 2, 21, 0, 1), False),
]


@pytest.mark.parametrize("ts,expected", CASES)
def test_market_open(spark, ts, expected):
    df = spark.createDataFrame([(ts,)], "ts timestamp_ntz")
    assert df.select(market_open(F.col("ts"))).first()[0] is expected


def test_local_time_shift(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 1, 12, 0),), (dt.datetime(2026, 12, 1, 12, 0),)],
                               "ts timestamp_ntz")
    out = [r[0] for r in df.select(to_exchange_time(F.col("ts"))).collect()]
    assert out == [dt.datetime(2026, 7, 1, 8, 0), dt.datetime(2026, 12, 1, 7, 0)]
