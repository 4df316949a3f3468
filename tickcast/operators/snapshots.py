"""Per-symbol snapshots of the quote series for the dashboard.

All of these are aggregates by symbol (``max_by``/``min_by`` over the series
key ``(ts, tick_id)``), combined map-side before the shuffle, or grouped top-k
windows that Spark limits per partition before the shuffle. Inputs are ticks
with one row per ``tick_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.numeric import minutes_between, pct_of
from tickcast.operators import series
from tickcast.sources.conform import daily_price_summary

QUOTE_FIELDS = ["tick_id", "ts", "current_price", "open", "high", "low", "volume"]


def series_key(ts: str = "ts", seq: str = "tick_id") -> Column:
    return F.struct(F.col(ts), F.col(seq))


def up_to(ticks: DataFrame, as_of: Column | None, ts: str = "ts") -> DataFrame:
    return ticks if as_of is None else ticks.filter(F.col(ts) <= as_of)


def latest_quote(ticks: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each symbol's last tick by ``(ts, tick_id)``, values as given."""
    last = (up_to(ticks, as_of).groupBy("symbol")
            .agg(F.max_by(F.struct(*QUOTE_FIELDS), series_key()).alias("_q")))
    return last.select("symbol", *[F.col("_q")[c].alias(c) for c in QUOTE_FIELDS])


def previous_close(ticks: DataFrame, as_of: Column) -> DataFrame:
    """As-of previous close per symbol with a priced tick.

    The last priced tick dated before ``as_of``'s date, else the first priced
    tick; ``source`` says which, ``prev_close_ts`` is that tick's time.
    """
    priced = up_to(ticks, as_of).filter(F.col("current_price").isNotNull())
    earlier = F.to_date("ts") < F.to_date(as_of)
    pick = F.struct("current_price", "ts")
    agg = (priced.groupBy("symbol")
           .agg(F.max_by(pick, F.when(earlier, series_key())).alias("_e"),
                F.min_by(pick, series_key()).alias("_f")))
    return agg.select(
        "symbol",
        F.coalesce(F.col("_e.current_price"), F.col("_f.current_price")).alias("prev_close"),
        F.when(F.col("_e").isNotNull(), F.lit("earlier_day")).otherwise(F.lit("first_price"))
        .alias("source"),
        F.coalesce(F.col("_e.ts"), F.col("_f.ts")).alias("prev_close_ts"))


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Close of every symbol-day with a price, beside the previous day's close.

    The first day's previous close is its own open. The window runs over the
    day table (one row per symbol and day).
    """
    days = (daily_price_summary(ticks, seq="tick_id")
            .filter(F.col("day_close").isNotNull()))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return days.select(
        "symbol", "trade_date", "ticks", "day_open", "day_close",
        F.coalesce(F.lag("day_close").over(w), F.col("day_open")).alias("prev_close"))


def headline_change(ticks: DataFrame, as_of: Column) -> DataFrame:
    """Latest price and volume against the as-of previous close."""
    latest = latest_quote(ticks, as_of).select(
        "symbol", F.col("current_price").alias("latest_price"),
        F.col("volume").alias("latest_volume"))
    prev = previous_close(ticks, as_of).select("symbol", "prev_close")
    out = latest.join(prev, "symbol", "left")
    change = F.col("latest_price") - F.col("prev_close")
    return out.select("symbol", "latest_price", "latest_volume", "prev_close",
                      change.alias("change"),
                      pct_of(change, F.col("prev_close")).alias("change_pct"))


def key_statistics(quotes: DataFrame, as_of: Column) -> DataFrame:
    """Daily change and distance from the day's range on the last quote.

    ``quotes`` is the canonical table (``prev_close_price`` filled).
    """
    fields = ["ts", "current_price", "open_price", "high_price", "low_price",
              "prev_close_price"]
    last = (up_to(quotes, as_of).groupBy("symbol")
            .agg(F.max_by(F.struct(*fields), F.struct("ts", "seq")).alias("_q"))
            .select("symbol", *[F.col("_q")[c].alias(c) for c in fields]))
    p = F.col("current_price")
    change = p - F.col("prev_close_price")
    return last.select(
        "symbol", "ts", "current_price", change.alias("daily_change"),
        pct_of(change, F.col("prev_close_price")).alias("daily_change_pct"),
        pct_of(F.col("high_price") - p, F.col("high_price")).alias("pct_from_high"),
        pct_of(p - F.col("low_price"), F.col("low_price")).alias("pct_from_low"),
        "open_price", F.col("low_price").alias("day_low"),
        F.col("high_price").alias("day_high"))


def price_changes(ticks: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Ticks with ``_prev_price`` and ``_has_prev`` from the preceding tick.

    Bucketed series with a one-row halo, so no task holds a whole symbol.
    """
    cols = ticks.columns
    b = series.assign_buckets(ticks.withColumnRenamed("tick_id", "seq"),
                              rows_per_bucket=rows_per_bucket)
    h = series.with_row_halo(b, 1)
    w = series.bucket_window()
    out = (h.select(*[c if c != "tick_id" else "seq" for c in cols], series.HALO,
                    F.lag("current_price").over(w).alias("_prev_price"),
                    F.lag("seq").over(w).isNotNull().alias("_has_prev"))
           .filter(~F.col(series.HALO)).drop(series.HALO))
    return out.withColumnRenamed("seq", "tick_id")


def price_staleness(ticks: DataFrame, as_of: Column,
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Minutes since the price last changed, and whether the feed is frozen.

    A change is a price that differs from the previous tick's (two NULLs are
    equal); the first tick is no change.
    """
    t = price_changes(up_to(ticks, as_of).select("tick_id", "symbol", "ts", "current_price"),
                      rows_per_bucket)
    changed = F.col("_has_prev") & ~F.col("current_price").eqNullSafe(F.col("_prev_price"))
    agg = (t.groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.max(F.when(changed, F.col("ts"))).alias("last_change_ts"),
                F.max("ts").alias("_last_ts")))
    return agg.select(
        "symbol", "rows", "last_change_ts",
        minutes_between(F.col("last_change_ts"), F.col("_last_ts")).alias("minutes_since_change"),
        ((F.col("rows") > 1) & F.col("last_change_ts").isNull()).alias("stale"))


def price_volume_summary(ticks: DataFrame) -> DataFrame:
    return (ticks.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("current_price").alias("min_price"),
                 F.max("current_price").alias("max_price"),
                 F.avg("volume").alias("mean_volume"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def last_rows(ticks: DataFrame, n: int, rank_col: str = "recency_rank",
              key: str = "symbol") -> DataFrame:
    """Each key's last ``n`` rows by ``(ts, tick_id)``, ranked 1 = newest.

    A grouped top-k: Spark limits each partition to ``n`` rows per key before
    the shuffle, so a busy symbol sends only ``n`` rows per partition.
    """
    w = Window.partitionBy(key).orderBy(F.col("ts").desc(), F.col("tick_id").desc())
    return (ticks.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n))


def last_quotes(ticks: DataFrame, n: int = 10) -> DataFrame:
    return (last_rows(ticks.select("symbol", "tick_id", "ts", "current_price"), n)
            .select("symbol", "tick_id", "ts", "current_price",
                    F.col("recency_rank").cast("int")))


#: Volatility estimate: default below 10 priced ticks, scale and band.
VOLATILITY_ROWS = 10
VOLATILITY_DEFAULT = 0.015
VOLATILITY_SCALE = 0.8
VOLATILITY_BAND = (0.005, 0.03)


def recent_volatility(ticks: DataFrame) -> DataFrame:
    """0.8 x population std of the last nine returns, clamped to a band."""
    symbols = ticks.select("symbol").distinct()
    last = last_rows(ticks.filter(F.col("current_price") > 0)
                     .select("symbol", "tick_id", "ts", "current_price"),
                     VOLATILITY_ROWS, "_r")
    w = Window.partitionBy("symbol").orderBy("_r")
    rets = last.withColumn("_ret", F.col("current_price") / F.lead("current_price").over(w) - 1)
    agg = (rets.groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("_n"), F.stddev_pop("_ret").alias("_sd")))
    lo, hi = VOLATILITY_BAND
    vol = F.when(F.col("_n") < VOLATILITY_ROWS, F.lit(VOLATILITY_DEFAULT)).otherwise(
        F.least(F.lit(hi), F.greatest(F.lit(lo), F.col("_sd") * VOLATILITY_SCALE)))
    return (symbols.join(agg, "symbol", "left")
            .select("symbol", F.coalesce(vol, F.lit(VOLATILITY_DEFAULT)).alias("volatility")))


#: Chart look-back and the fallback tail length.
CHART_HOURS = 24
CHART_TAIL = 30


def chart_window(ticks: DataFrame, as_of: Column) -> DataFrame:
    """Ticks of the last 24 hours before ``as_of``, else each symbol's last 30."""
    base = up_to(ticks, as_of).select("symbol", "tick_id", "ts", "current_price")
    recent_cut = as_of - F.expr(f"INTERVAL {CHART_HOURS} HOURS")
    recent = base.filter(F.col("ts") > recent_cut)
    tail = (last_rows(base.join(recent.select("symbol").distinct(), "symbol", "left_anti"),
                      CHART_TAIL, "_r").drop("_r"))
    return (recent.withColumn("window_kind", F.lit("last_24h"))
            .unionByName(tail.withColumn("window_kind", F.lit("tail_30"))))
