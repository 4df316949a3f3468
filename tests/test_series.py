"""Bucketed series give the same answer as whole-symbol windows, and indicators
match brute-force versions computed in pandas."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import ticks
from tickcast.operators import indicators as ind
from tickcast.operators import series
from tickcast.operators import snapshots as snap
from tickcast.operators import validation as val
from tickcast.sources.tables import load_ticks


@pytest.fixture(scope="module")
def sample(spark, tables_root):
    return load_ticks(spark, os.path.join(tables_root, "sf0.001"),
                      ["symbol", "ts", "current_price", "received_at"]).cache()


def rows(df, key):
    return sorted(df.collect(), key=lambda r: r[key])


@pytest.mark.parametrize("bucket_rows", [1, 7, 50])
def test_bucketed_operators_equal_whole_windows(spark, sample, bucket_rows):
    for fn in (ind.rsi, ind.price_move_alert, ind.rolling_time_stats, val.late_ticks, ind.macd):
        whole = rows(fn(sample), "tick_id")
        small = rows(fn(sample, rows_per_bucket=bucket_rows), "tick_id")
        assert len(whole) == len(small)
        for a, b in zip(whole, small):
            for x, y in zip(a, b):
                if isinstance(x, float):
                    assert x == pytest.approx(y, rel=1e-9, abs=1e-9)
                else:
                    assert x == y


def test_positions_are_dense(spark, sample):
    b = series.assign_buckets(sample.withColumn("seq", F.col("tick_id")), rows_per_bucket=5)
    p = series.with_positions(b).toPandas().sort_values(["symbol", "ts", "seq"])
    for _, g in p.groupby("symbol"):
        assert list(g["_pos"]) == list(range(1, len(g) + 1))
        assert set(g["_n"]) == {len(g)}


def test_macd_matches_pandas_ewm(spark, sample):
    got = ind.macd(sample, rows_per_bucket=20).toPandas().set_index("tick_id")
    pdf = sample.filter("current_price is not null").toPandas().sort_values(["symbol", "ts",
                                                                               "tick_id"])
    for _, g in pdf.groupby("symbol"):
        p = g["current_price"]
        line = p.ewm(span=12, adjust=False).mean() - p.ewm(span=26, adjust=False).mean()
        signal = line.ewm(span=9, adjust=False).mean()
        mine = got.loc[g["tick_id"]]
        np.testing.assert_allclose(mine["macd"].to_numpy(), line.to_numpy(), rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(mine["signal"].to_numpy(), signal.to_numpy(), rtol=1e-9,
                                   atol=1e-9)


def test_long_series_recurrence_crosses_chunks(spark):
    n = 3000
    start = dt.datetime(2026, 1, 1)
    prices = 100 + np.cumsum(np.sin(np.arange(n) / 7.0))
    t = ticks(spark, [(i, "LONG", start + dt.timedelta(minutes=i), float(p))
                      for i, p in enumerate(prices)])
    got = ind.macd(t, rows_per_bucket=700).orderBy("tick_id").toPandas()
    s = pd.Series(prices)
    line = s.ewm(span=12, adjust=False).mean() - s.ewm(span=26, adjust=False).mean()
    np.testing.assert_allclose(got["macd"], line, rtol=1e-9, atol=1e-9)


def test_staleness_rules(spark):
    base = dt.datetime(2026, 3, 2, 10)
    t = ticks(spark, [
        (1, "FLAT", base, 5.0), (2, "FLAT", base + dt.timedelta(minutes=5), 5.0),
        (3, "MOVE", base, 5.0), (4, "MOVE", base + dt.timedelta(minutes=1), None),
        (5, "MOVE", base + dt.timedelta(minutes=2), None),
        (6, "MOVE", base + dt.timedelta(minutes=30), None),
        (7, "ONE", base, 1.0)])
    at = F.lit("2026-03-03 00:00:00").cast("timestamp_ntz")
    out = {r.symbol: r for r in snap.price_staleness(t, at).collect()}
    assert out["FLAT"].stale and out["FLAT"].last_change_ts is None
    assert out["MOVE"].last_change_ts == base + dt.timedelta(minutes=1)
    assert out["MOVE"].minutes_since_change == pytest.approx(29.0)
    assert not out["ONE"].stale


def test_late_ticks_by_arrival(spark):
    base = dt.datetime(2026, 3, 2, 10)
    t = ticks(spark, [
        (1, "S", base, 1.0, None, None, None, None, base),
        (2, "S", base + dt.timedelta(minutes=10), 1.0, None, None, None, None,
         base + dt.timedelta(minutes=10)),
        (3, "S", base + dt.timedelta(minutes=5), 1.0, None, None, None, None,
         base + dt.timedelta(hours=2)),
        (4, "T", base, 1.0, None, None, None, None, base)])
    out = val.late_ticks(t, rows_per_bucket=1).collect()
    assert [(r.tick_id, r.lag_seconds) for r in out] == [(3, 300.0)]


def test_busy_symbol_spreads_over_many_buckets(spark, tables_root):
    t = load_ticks(spark, os.path.join(tables_root, "sf0.01"), ["symbol", "ts"])
    b = series.assign_buckets(t.withColumn("seq", F.col("tick_id")), rows_per_bucket=100)
    sizes = (b.groupBy("symbol", series.BUCKET).count()
             .groupBy("symbol").agg(F.count("*").alias("buckets"), F.max("count").alias("most"),
                                    F.sum("count").alias("rows"))
             .orderBy(F.col("rows").desc()).first())
    assert sizes.buckets >= sizes.rows // 200
    assert sizes.most < sizes.rows / 4


def test_a_stray_date_leaves_buckets_small(spark):
    start = dt.datetime(2026, 1, 5)
    rows = [("A", start + dt.timedelta(minutes=7 * k), k) for k in range(5000)]
    rows += [("A", dt.datetime(1970, 1, 1), 5000), ("A", dt.datetime(2199, 1, 1), 5001)]
    rows += [("B", start + dt.timedelta(seconds=k), k) for k in range(3000)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, seq long")
    buckets = series.assign_buckets(df, rows_per_bucket=100)
    sizes = buckets.groupBy("symbol", series.BUCKET).count()
    assert sizes.where("count >= 200 AND symbol = 'A'").isEmpty() and sizes.count() > 50
    window = Window.partitionBy("symbol").orderBy("ts")
    assert buckets.withColumn("_p", F.lag(series.BUCKET).over(window)).where("_p > _bucket").isEmpty()
