"""Jobs over the quote series: canonical table, features, snapshots, indicators.

Every job takes a folder of tables (``<dir>/<name>.parquet``) and returns a
DataFrame; nothing is collected. :mod:`tickcast.plans.stores` writes the results
to the stores that jobs keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.calendar import market_open, to_exchange_time, weekday
from tickcast.functions.labels import (age_text, clean_name, grouped_int_text, money_text,
                                       signed_pct_text, timestamp_text)
from tickcast.operators import features as feat
from tickcast.operators import indicators as ind
from tickcast.operators import snapshots as snap
from tickcast.operators import validation as val
from tickcast.operators.baseline import ma5_baseline_signals as baseline_signals
from tickcast.sources.conform import conform_ticks
from tickcast.sources.tables import (DEFAULT_AS_OF, as_of_literal, load_ticks, read_table)

TICK_VALUES = ["symbol", "ts", "current_price", "open", "high", "low", "volume"]


def conform_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical quotes: one row per tick, aliased columns, previous close filled."""
    return conform_ticks(read_table(spark, tables_dir, "quote_ticks"))


def tick_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling trainer features over the canonical tick series, complete rows only."""
    return feat.tick_features(conform_quotes(spark, tables_dir))


def ma5_baseline_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current signal per symbol with the 5-row mean as the forecast."""
    return baseline_signals(tick_feature_table(spark, tables_dir))


def tracked_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical quotes of the symbols on the tracked watchlist (exact match)."""
    watch = (read_table(spark, tables_dir, "instruments", ["symbol", "tracked"])
             .filter(F.col("tracked")).select("symbol"))
    return conform_quotes(spark, tables_dir).join(watch, "symbol", "left_semi")


def symbol_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label ``SYMBOL - Company name`` per quoted symbol."""
    symbols = read_table(spark, tables_dir, "quote_ticks", ["symbol"]).distinct()
    inst = (read_table(spark, tables_dir, "instruments")
            .select("symbol", clean_name(F.col("name")).alias("_name"), "tracked"))
    out = symbols.join(inst, "symbol", "left")
    has_name = F.col("_name").isNotNull() & (F.col("_name") != "")
    return out.select("symbol",
                      F.when(has_name, F.concat(F.col("symbol"), F.lit(" - "), F.col("_name")))
                      .otherwise(F.col("symbol")).alias("label"),
                      F.coalesce(F.col("tracked"), F.lit(False)).alias("tracked"))


def latest_quote(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each symbol's most recent quote at or before ``as_of``."""
    ticks = load_ticks(spark, tables_dir, TICK_VALUES)
    return snap.latest_quote(ticks, as_of_literal(as_of))


def previous_close(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """As-of previous close per symbol."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return snap.previous_close(ticks, as_of_literal(as_of))


def daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close and previous close per symbol and trading day."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return snap.daily_closes(ticks)


def headline_change(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest price and volume against the previous close."""
    ticks = load_ticks(spark, tables_dir, TICK_VALUES)
    return snap.headline_change(ticks, as_of_literal(as_of))


def key_statistics(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily change and distance from the day's range on each latest quote."""
    return snap.key_statistics(conform_quotes(spark, tables_dir), as_of_literal(as_of))


def price_staleness(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Minutes since each symbol's price last changed; frozen feeds."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return snap.price_staleness(ticks, as_of_literal(as_of))


def price_volume_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, price range and mean volume per symbol over the whole history."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price", "volume"])
    return snap.price_volume_summary(ticks)


def recent_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent volatility estimate per symbol from its last ten priced ticks."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return snap.recent_volatility(ticks)


def chart_window(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows to chart: last 24 hours, else the last 30 quotes."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return snap.chart_window(ticks, as_of_literal(as_of))


def last_quotes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top-``n`` most recent quotes per symbol."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return snap.last_quotes(ticks, n)


def market_session_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick inside or outside regular New York exchange hours."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts"])
    local = to_exchange_time(F.col("ts"))
    return ticks.select("tick_id", "symbol", "ts", local.alias("local_ts"),
                        weekday(local).alias("local_weekday"),
                        market_open(F.col("ts")).alias("market_open"))


def quote_labels(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard texts per symbol: price, change, volume, age of last change."""
    at = as_of_literal(as_of)
    ticks = load_ticks(spark, tables_dir, TICK_VALUES)
    head = snap.headline_change(ticks, at)
    stale = snap.price_staleness(ticks.select("tick_id", "symbol", "ts", "current_price"), at)
    last_ts = snap.latest_quote(ticks, at).select("symbol", "ts")
    out = head.join(stale, "symbol", "left").join(last_ts, "symbol", "left")
    return out.select("symbol", money_text(F.col("latest_price")).alias("price_text"),
                      money_text(F.col("prev_close")).alias("prev_close_text"),
                      signed_pct_text(F.col("change_pct")).alias("change_text"),
                      grouped_int_text(F.col("latest_volume")).alias("volume_text"),
                      age_text(F.col("minutes_since_change")).alias("last_change_text"),
                      timestamp_text(F.col("ts")).alias("ts_text"))


def quote_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw tick tagged valid (NULL) or with its first failing reason."""
    return val.quote_validation(read_table(spark, tables_dir, "quote_ticks"))


def collection_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely market hours were collected per tracked symbol and trading day."""
    tracked = read_table(spark, tables_dir, "instruments", ["symbol", "tracked"]).where("tracked")
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price", "high", "low"])
    return val.collection_health(ticks, tracked.select("symbol"))


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that arrived after a later-stamped tick of the same symbol."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "received_at"])
    return val.late_ticks(ticks)


def price_move_alert(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Ticks that moved more than ``threshold`` percent from the previous tick."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return ind.price_move_alert(ticks, threshold)


def rolling_5min_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and std of each symbol's prices over the five minutes ending at a tick."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return ind.rolling_time_stats(ticks)


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and day."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price", "volume"])
    return ind.daily_vwap(ticks)


def rsi_14(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen-step relative strength index per tick."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return ind.rsi(ticks)


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, signal and histogram per tick."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return ind.macd(ticks)


def linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares price trend per symbol, slope per day."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return ind.linear_trend(ticks)
