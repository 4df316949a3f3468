"""Reading landed CSV files of both layouts, in any column order."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import ticks
from tickcast.sources import csv_files
from tickcast.sources.conform import conform_ticks


def write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_layouts_read_by_name(spark, scratch):
    # Made-up landed files for the test: two layouts, a reordered header,
    # an empty file and a value that is not a number.
    write(scratch, "aaa_update_1_20260105_100000.csv",
          "timestamp,symbol,current_price,open,high,low,volume\n"
          "2026-01-05T10:00:00.123456,AAA,10.5,10.0,11.0,9.5,100\n"
          "2026-01-05T10:01:00,AAA,abc,10.0,11.0,9.5,\n")
    write(scratch, "aab_update_1_20260105_100000.csv",
          "symbol,timestamp,volume,low,high,open,current_price\n"
          "AAB,2026-01-05 10:02:00,7,1.0,2.0,1.5,1.75\n")
    write(scratch, "bbb_stock_data.csv",
          "timestamp,prev_close_price,open_price,high_price,low_price,current_price,volume\n"
          "2026-01-05,20.0,20.5,21.0,19.5,20.25,5000\n")
    write(scratch, "empty.csv", "")
    rows = {(r.symbol, r.ts): r for r in csv_files.read_landed_csv(spark, scratch).collect()}
    assert len(rows) == 4
    a = rows[("AAA", dt.datetime(2026, 1, 5, 10, 0, 0, 123456))]
    assert (a.current_price, a.open_price, a.high_price, a.low_price, a.volume) == \
        (10.5, 10.0, 11.0, 9.5, 100.0)
    assert a.prev_close_price is None
    bad = rows[("AAA", dt.datetime(2026, 1, 5, 10, 1))]
    assert bad.current_price is None and bad.volume is None
    b = rows[("AAB", dt.datetime(2026, 1, 5, 10, 2))]
    assert (b.current_price, b.open_price, b.low_price, b.volume) == (1.75, 1.5, 1.0, 7.0)
    c = rows[("BBB", dt.datetime(2026, 1, 5))]
    assert (c.prev_close_price, c.current_price) == (20.0, 20.25)


def test_required_columns_are_reported(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "current_price double, open double")
    assert csv_files.missing_columns(df, csv_files.REQUIRED_COLLECTOR) == \
        ["timestamp", "symbol", "high", "low", "volume"]
    with pytest.raises(ValueError):
        csv_files.require_columns(df, csv_files.REQUIRED_COLLECTOR)
    filled = df.select(*csv_files.conform_columns(df, fill=0.0)).first()
    assert (filled.current_price, filled.open_price, filled.high_price) == (1.0, 2.0, 0.0)


def test_collector_csv_round_trip(spark, scratch):
    base = dt.datetime(2026, 1, 5, 10, 0, 0, 654321)
    t = ticks(spark, [(i, "RT" if i % 2 else "RU", base + dt.timedelta(seconds=i), 10.0 + i,
                       10.0, 11.0 + i, 9.0, 100.0 * i) for i in range(6)])
    quotes = conform_ticks(t)
    out = os.path.join(scratch, "store")
    csv_files.write_collector_csv(quotes, out)
    back = csv_files.read_landed_csv(spark, out, "*.csv")
    got = sorted((r.symbol, r.ts, r.current_price, r.volume) for r in back.collect())
    want = sorted((r.symbol, r.ts, r.current_price, r.volume) for r in quotes.collect())
    assert got == want


def test_new_csv_files_stream_once(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    # Made-up landed collector files for the test.
    for i in range(3):
        write(src, f"aaa_update_{i + 1}_20260105_10000{i}.csv",
              "timestamp,symbol,current_price,open,high,low,volume\n"
              f"2026-01-05T10:0{i}:00,AAA,{10 + i},10,11,9,1\n")
    seen = []
    stream = csv_files.stream_landed_csv(
        spark, src, "timestamp string, symbol string, current_price string, open string, "
                    "high string, low string, volume string", files_per_trigger=1)
    query = (stream.writeStream.foreachBatch(lambda df, i: seen.extend(df.collect()))
             .option("checkpointLocation", os.path.join(scratch, "ckpt"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.current_price for r in seen) == ["10", "11", "12"]
    write(src, "aaa_update_4_20260105_100004.csv",
          "timestamp,symbol,current_price,open,high,low,volume\n2026-01-05T10:04:00,AAA,13,10,11,9,1\n")
    seen.clear()
    query = (stream.writeStream.foreachBatch(lambda df, i: seen.extend(df.collect()))
             .option("checkpointLocation", os.path.join(scratch, "ckpt"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert [r.current_price for r in seen] == ["13"]
