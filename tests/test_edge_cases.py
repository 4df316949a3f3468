"""Edge cases: warm-up and gates, zero and constant prices, ties, exact symbols."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import ramp_quotes, ticks
from tickcast.operators import snapshots as snap


def bars_of(spark, n, symbol="BAR"):
    q = ramp_quotes(spark, n, symbol)
    return (q.withColumnRenamed("ts", "bar_ts").withColumn("bar_date", F.to_date("bar_ts"))
            .drop("seq"))


def test_equal_timestamps_are_ordered_by_id(spark):
    ts = dt.datetime(2026, 3, 2, 15)
    t = ticks(spark, [(5, "E", ts, 1.0), (3, "E", ts, 2.0), (9, "E", ts, 3.0)])
    assert snap.latest_quote(t).first().tick_id == 9
    ranks = {r.tick_id: r.recency_rank for r in snap.last_quotes(t, 2).collect()}
    assert ranks == {9: 1, 5: 2}


def test_symbols_match_exactly(spark):
    base = dt.datetime(2026, 3, 2, 15)
    t = ticks(spark, [(1, "V", base, 1.0), (2, "NVDA", base, 2.0), (3, "Q", base, 3.0),
                      (4, "QVZ", base, 4.0), (5, "XQVZ", base, 5.0)])
    watch = spark.createDataFrame([("V", True), ("Q", True), ("NVDA", False)],
                                  "symbol string, tracked boolean")
    from tickcast.sources.conform import conform_ticks
    kept = (conform_ticks(t).join(watch.filter("tracked").select("symbol"), "symbol", "left_semi")
            .select("symbol").collect())
    assert sorted(r.symbol for r in kept) == ["Q", "V"]


def test_constant_price_volatility_floor(spark):
    base = dt.datetime(2026, 3, 2, 15)
    t = ticks(spark, [(i, "C", base + dt.timedelta(minutes=i), 7.0) for i in range(12)])
    assert snap.recent_volatility(t).first().volatility == pytest.approx(0.005)
    short = ticks(spark, [(i, "S", base + dt.timedelta(minutes=i), 7.0 + i) for i in range(9)])
    assert snap.recent_volatility(short).first().volatility == pytest.approx(0.015)
