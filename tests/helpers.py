"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

TICK_SCHEMA = ("tick_id bigint, symbol string, ts timestamp_ntz, current_price double, "
               "open double, high double, low double, volume double, "
               "received_at timestamp_ntz, file_path string")

QUOTE_SCHEMA = ("symbol string, ts timestamp_ntz, seq bigint, current_price double, "
                "open_price double, high_price double, low_price double, "
                "prev_close_price double, volume double")


def ramp_quotes(spark: SparkSession, n: int = 50, symbol: str = "RAMP") -> DataFrame:
    """Fifty daily rows from 2023-01-01: a linear price ramp."""
    start = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(n):
        p = 101 + 0.5 * i
        rows.append((symbol, start + dt.timedelta(days=i), i, p, 101 + 0.4 * i, 102 + 0.6 * i,
                     99 + 0.3 * i, p - 0.5 if i else p, float(1_000_000 + 10_000 * i)))
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def ticks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Ticks from ``(tick_id, symbol, ts, price[, open, high, low, volume, received_at])``."""
    full = []
    for r in rows:
        tick_id, symbol, ts, price = r[:4]
        rest = list(r[4:]) + [None] * (5 - len(r[4:]))
        o, h, lo, v, recv = rest
        full.append((tick_id, symbol, ts, price, o, h, lo, v, recv or ts, f"f/{symbol.lower()}.csv"))
    return spark.createDataFrame(full, TICK_SCHEMA)
