"""Technical indicators over the tick series.

Row frames run over bucketed series with a halo (see
:mod:`tickcast.operators.series`), time frames over buckets at least as wide
as the frame with a time halo, and exponential averages as chunked sums; no
task ever holds a whole symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.operators import series
from tickcast.operators.snapshots import price_changes
from tickcast.session import materialize


def priced_series(ticks: DataFrame) -> DataFrame:
    """Ticks with a price, keyed for the series helpers (``seq`` = ``tick_id``)."""
    return (ticks.filter(F.col("current_price").isNotNull())
            .select("tick_id", "symbol", "ts", "current_price")
            .withColumn("seq", F.col("tick_id")))


def price_move_alert(ticks: DataFrame, threshold: float = 0.5,
                     rows_per_bucket: int | None = None) -> DataFrame:
    """Ticks whose price moved more than ``threshold`` percent from the previous tick."""
    t = price_changes(ticks.select("tick_id", "symbol", "ts", "current_price"), rows_per_bucket)
    pct = (F.try_divide(F.col("current_price"), F.col("_prev_price")) - 1) * 100
    return (t.withColumn("pct", pct)
            .filter(F.abs("pct") > threshold)
            .select("tick_id", "symbol", "ts", F.col("_prev_price").alias("prev_price"),
                    "current_price", "pct",
                    F.when(F.col("pct") > 0, F.lit("up")).otherwise(F.lit("down"))
                    .alias("direction")))


#: Length of the rolling time frame, both ends included.
ROLLING_WINDOW_US = 5 * 60 * 1_000_000


def rolling_time_stats(ticks: DataFrame, window_us: int = ROLLING_WINDOW_US,
                       rows_per_bucket: int | None = None) -> DataFrame:
    """Count, mean and sample std of each symbol's prices over the last minutes.

    Rows with equal ``ts`` share one frame. Buckets are at least the frame
    wide, so each row's frame lies in its bucket plus the halo copied from the
    previous bucket.
    """
    s = priced_series(ticks)
    b = series.assign_buckets(s, rows_per_bucket=rows_per_bucket, min_width_us=window_us)
    h = series.with_time_halo(b, window_us)
    frame = (series.bucket_window(order=(series.OFFSET_US,))
             .rangeBetween(-window_us, 0))
    out = (h.select("tick_id", "symbol", "ts", series.HALO,
                    F.count("current_price").over(frame).alias("n_5min"),
                    F.avg("current_price").over(frame).alias("mean_5min"),
                    F.stddev_samp("current_price").over(frame).alias("std_5min"))
           .filter(~F.col(series.HALO)).drop(series.HALO))
    return out.withColumn("std_5min", F.when(F.col("n_5min") > 1, F.col("std_5min")))


def daily_vwap(ticks: DataFrame) -> DataFrame:
    """Volume-weighted price per symbol and calendar day."""
    used = F.col("current_price").isNotNull() & F.col("volume").isNotNull()
    agg = (ticks.groupBy("symbol", F.to_date("ts").alias("trade_date"))
           .agg(F.count(F.lit(1)).alias("ticks"),
                F.count(F.when(used, 1)).alias("used"),
                F.sum(F.when(used, F.col("volume"))).alias("volume_sum"),
                F.sum(F.when(used, F.col("current_price") * F.col("volume"))).alias("_pv")))
    return agg.select("symbol", "trade_date", "ticks", "used", "volume_sum",
                      F.try_divide(F.col("_pv"), F.col("volume_sum")).alias("vwap"))


RSI_PERIOD = 14


def rsi(ticks: DataFrame, period: int = RSI_PERIOD,
        rows_per_bucket: int | None = None) -> DataFrame:
    """Relative strength index from simple mean gains and losses.

    ``100*G/(G+L)`` over the last ``period`` changes, 50 when both are 0 and
    NULL until ``period`` changes exist.
    """
    s = priced_series(ticks)
    b = series.assign_buckets(s, rows_per_bucket=rows_per_bucket)
    h = series.with_row_halo(b, period)
    w = series.bucket_window()
    change = F.col("current_price") - F.lag("current_price").over(w)
    h = h.withColumn("_chg", change)
    frame = w.rowsBetween(-(period - 1), 0)
    gain = F.avg(F.greatest(F.col("_chg"), F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-F.col("_chg"), F.lit(0.0))).over(frame)
    full = F.count("_chg").over(frame) == period
    out = h.select("tick_id", "symbol", "ts", series.HALO,
                   F.when(full, F.when((gain == 0) & (loss == 0), F.lit(50.0))
                          .otherwise(100 * gain / (gain + loss))).alias("rsi"))
    return out.filter(~F.col(series.HALO)).drop(series.HALO)


def ema_decay(span: int) -> float:
    return 1.0 - 2.0 / (span + 1)


MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9


def macd(ticks: DataFrame, fast: int = MACD_FAST, slow: int = MACD_SLOW,
         signal: int = MACD_SIGNAL, rows_per_bucket: int | None = None) -> DataFrame:
    """MACD line, signal line and histogram, each EMA seeded with its first value.

    Both price averages come from one chunked pass; the line is checkpointed
    before the signal pass reads it twice (chunk sums and carries).
    """
    s = priced_series(ticks)
    b = series.assign_buckets(s, rows_per_bucket=rows_per_bucket)
    p = series.with_positions(b)
    e = series.linear_recurrences(p, [("current_price", ema_decay(fast), "_fast"),
                                      ("current_price", ema_decay(slow), "_slow")])
    e = materialize(e.withColumn("macd", F.col("_fast") - F.col("_slow"))
                    .select("tick_id", "symbol", "ts", "seq", "_pos", "macd"))
    e = series.linear_recurrence(e, "macd", ema_decay(signal), "signal")
    return e.select("tick_id", "symbol", "ts", "macd", "signal",
                    (F.col("macd") - F.col("signal")).alias("histogram"))


def linear_trend(ticks: DataFrame) -> DataFrame:
    """Least-squares price trend per symbol against days since its first tick.

    Moments are summed after centring on the symbol's first time, so the fit
    is a two-pass aggregate; ``r2`` is the squared correlation.
    """
    s = priced_series(ticks)
    t0 = s.groupBy("symbol").agg(F.min("ts").alias("_t0"))
    x = F.timestamp_diff("MICROSECOND", F.col("_t0"), F.col("ts")) / 86_400_000_000.0
    pts = s.join(t0, "symbol").select("symbol", x.alias("x"), F.col("current_price").alias("y"))
    agg = (pts.groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("n"),
                F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
                F.covar_pop("x", "y").alias("_cxy"),
                F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
                (F.min("x") < F.max("x")).alias("_times"), (F.min("y") < F.max("y")).alias("_prices")))
    ok = (F.col("n") >= 2) & F.col("_times")
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    return agg.select(
        "symbol", "n", slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok & F.col("_prices"),
               F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"))

