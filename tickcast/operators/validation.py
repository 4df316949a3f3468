"""Data-quality checks: raw tick reasons, bar checks, late arrivals and gaps in collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.calendar import (SESSION_CLOSE_US, SESSION_OPEN_US, is_weekday, market_open,
                                         micros_of_day, to_exchange_time)
from tickcast.operators import series


def tick_reason():
    """First failing check of a tick, NULL when it is valid."""
    p = F.col("current_price")
    return (F.when(p.isNull(), F.lit("missing_price"))
            .when(p <= 0, F.lit("nonpositive_price"))
            .when(F.col("high") < F.col("low"), F.lit("high_below_low")))


def quote_validation(raw_ticks: DataFrame) -> DataFrame:
    """Every raw tick with its reason; all but one copy of a tick are ``duplicate``.

    Copies are identical, so equal rows are counted, combined before the shuffle,
    and each count comes back as one judged row and so many duplicates less one.
    """
    columns = ["tick_id", "symbol", "ts", "current_price", "high", "low"]
    counted = raw_ticks.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return copies.select("tick_id", "symbol", "ts", F.when(F.col("_copy") > 1, F.lit("duplicate"))
                         .otherwise(tick_reason()).alias("reason"))


BAR_NUMBERS = ["prev_close_price", "open_price", "high_price", "low_price",
               "current_price", "volume"]
BAR_PRICES = ["prev_close_price", "open_price", "high_price", "low_price", "current_price"]


def bar_reason(prev_price) -> F.Column:
    any_null = F.lit(False)
    for c in BAR_NUMBERS:
        any_null = any_null | F.col(c).isNull()
    nonpositive = F.lit(False)
    for c in BAR_PRICES:
        nonpositive = nonpositive | (F.col(c) <= 0)
    hi = F.greatest("open_price", "current_price")
    lo = F.least("open_price", "current_price")
    return (F.when(any_null, F.lit("missing_value"))
            .when(nonpositive, F.lit("nonpositive_price"))
            .when(F.col("high_price") < hi, F.lit("high_below_open_close"))
            .when(F.col("low_price") > lo, F.lit("low_above_open_close"))
            .when(prev_price.isNotNull() & (F.col("prev_close_price") != prev_price),
                  F.lit("prev_close_mismatch")))


def bar_validation(merged_bars: DataFrame) -> DataFrame:
    """Failing merged bars with the first reason that applies.

    The previous bar is the symbol's bar on the latest earlier date (a window
    over the bar history, one row per symbol and day).
    """
    w = Window.partitionBy("symbol").orderBy("bar_date")
    checked = merged_bars.withColumn("reason", bar_reason(F.lag("current_price").over(w)))
    return (checked.filter(F.col("reason").isNotNull())
            .select("symbol", "bar_date", "file_path", "reason"))


def late_ticks(ticks: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Ticks that arrived after a tick of the same symbol that is later in series order.

    ``seen`` is the running maximum of ``(ts, tick_id)`` over the earlier
    arrivals. It is a prefix maximum: inside each arrival-time bucket a
    window, across buckets the maximum of all earlier buckets' maxima from a
    per-bucket table, so no task holds a whole symbol.
    """
    base = ticks.select("tick_id", "symbol", "ts", "received_at")
    b = series.assign_buckets(base, ts="received_at", rows_per_bucket=rows_per_bucket)
    key = F.struct(F.col("ts"), F.col("tick_id"))
    inside = (Window.partitionBy("symbol", series.BUCKET)
              .orderBy("received_at", "tick_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_k", key).withColumn("_within", F.max("_k").over(inside))
    per_bucket = b.groupBy("symbol", series.BUCKET).agg(F.max("_k").alias("_bmax"))
    earlier = (Window.partitionBy("symbol").orderBy(series.BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select("symbol", series.BUCKET,
                              F.max("_bmax").over(earlier).alias("_carry"))
    out = (b.join(carry, ["symbol", series.BUCKET])
           .withColumn("_seen", F.greatest("_within", "_carry"))
           .filter(F.col("_seen") > F.col("_k")))
    seen_ts = F.col("_seen.ts")
    return out.select("tick_id", "symbol", "ts", "received_at", seen_ts.alias("seen_ts"),
                      (F.timestamp_diff("MICROSECOND", F.col("ts"), seen_ts) / 1e6)
                      .alias("lag_seconds"))


MINUTE_US = 60_000_000


def collection_health(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Polls, covered minutes and the longest gap per symbol and weekday of market hours.

    ``ticks`` has one row per tick. Every weekday between the first and last local
    date of all ticks counts for each of ``symbols (symbol)``, also without a tick;
    holidays look like silent days. Ticks are summed up per minute first, so no window
    holds more than a minute's ticks or a day's minutes.
    """
    local = to_exchange_time(F.col("ts"))
    day = local.cast("date")
    span = ticks.agg(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()
    days = (symbols.select("symbol").distinct()
            .withColumn("session_date", F.explode(F.sequence(span["first"], span["last"])))
            .where(is_weekday(F.col("session_date"))))
    rows = ticks.where(market_open(F.col("ts"))).join(symbols, "symbol", "left_semi").select(
        "symbol", day.alias("session_date"), F.floor(micros_of_day(local) / MINUTE_US).alias("_minute"),
        F.when(tick_reason().isNull(), micros_of_day(local)).alias("_at"))
    keys = ["symbol", "session_date"]
    inside = Window.partitionBy(*keys, "_minute").orderBy("_at")
    minutes = (rows.withColumn("_gap", F.col("_at") - F.lag("_at").over(inside)).groupBy(*keys, "_minute")
               .agg(F.count("*").alias("polls"), F.count("_at").alias("valid"), F.min("_at").alias("_first"),
                    F.max("_at").alias("_last"), F.max("_gap").alias("_gap")))
    earlier = Window.partitionBy(*keys).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.max("_last").over(earlier), F.lit(SESSION_OPEN_US))
    sessions = (minutes.withColumn("_gap", F.greatest("_gap", F.col("_first") - before)).groupBy(*keys)
                .agg(F.sum("polls").alias("polls"), F.sum("valid").alias("valid"),
                     F.count("_first").alias("covered_minutes"), F.max("_gap").alias("_gap"),
                     F.max("_last").alias("_last")))
    to_close = SESSION_CLOSE_US - F.coalesce("_last", F.lit(SESSION_OPEN_US))
    return days.join(sessions, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("polls", "valid", "covered_minutes")],
        (F.greatest("_gap", to_close) / MINUTE_US).alias("longest_gap_minutes"))
