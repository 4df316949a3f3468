"""The canonical quote table and the merged daily bar history.

``quotes(symbol, ts, seq, current_price, open_price, high_price, low_price,
prev_close_price, volume)`` is the one table every quote operator reads. It is
built from collector ticks, whose columns are named ``open/high/low``, or from
bar files, whose symbol is only in the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.sources.tables import unique_bars, unique_ticks

QUOTE_COLUMNS = ["symbol", "ts", "seq", "current_price", "open_price", "high_price",
                 "low_price", "prev_close_price", "volume"]

BAR_COLUMNS = ["symbol", "bar_date", "bar_ts", "prev_close_price", "open_price",
               "high_price", "low_price", "current_price", "volume", "file_path"]


def daily_price_summary(quotes: DataFrame, key: str = "symbol", ts: str = "ts",
                        seq: str = "seq", price: str = "current_price") -> DataFrame:
    """One row per key and calendar date of ``ts`` with a tick.

    ``ticks`` counts every row; ``day_open``/``day_close`` are the first and
    last non-null prices of the day in ``(ts, seq)`` order, with the times of
    those rows. A plain aggregate, combined map-side before its shuffle.
    """
    order = F.struct(F.col(ts), F.col(seq))
    has_price = F.col(price).isNotNull()
    priced_order = F.when(has_price, order)
    return (quotes.groupBy(key, F.to_date(ts).alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.min_by(price, priced_order).alias("day_open"),
                 F.min(priced_order)[ts].alias("day_open_ts"),
                 F.max_by(price, priced_order).alias("day_close"),
                 F.max(priced_order)[ts].alias("day_close_ts")))


def previous_close_by_day(days: DataFrame, key: str = "symbol") -> DataFrame:
    """Previous close of every day in ``days`` (from :func:`daily_price_summary`).

    ``prev_close`` is the close of the latest earlier day with a price, else the
    key's first price ever. The window runs over the day table, one row per
    key and day, never over the ticks.
    """
    by_day = Window.partitionBy(key).orderBy("trade_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    return (days
            .withColumn("_earlier_close", F.last("day_close", ignorenulls=True).over(earlier))
            .withColumn("_earlier_ts", F.last("day_close_ts", ignorenulls=True).over(earlier))
            .withColumn("_first_price", F.min_by("day_open", F.when(
                F.col("day_open").isNotNull(), F.col("day_open_ts"))).over(whole))
            .withColumn("_first_ts", F.min("day_open_ts").over(whole))
            .select(key, "trade_date",
                    F.coalesce("_earlier_close", "_first_price").alias("prev_close_price"),
                    F.when(F.col("_earlier_close").isNotNull(), F.lit("earlier_day"))
                    .when(F.col("_first_price").isNotNull(), F.lit("first_price"))
                    .alias("prev_close_source"),
                    F.coalesce("_earlier_ts", "_first_ts").alias("prev_close_ts")))


def conform_ticks(ticks: DataFrame) -> DataFrame:
    """Canonical quotes from collector ticks, one row per ``tick_id``.

    Values are kept as given, nulls and zeros included. ``prev_close_price`` is
    the last price of the symbol on an earlier date, else its first price.
    """
    base = (unique_ticks(ticks, ["symbol", "ts", "current_price", "open", "high", "low",
                                 "volume"])
            .select("symbol", "ts", F.col("tick_id").alias("seq"), "current_price",
                    F.col("open").alias("open_price"), F.col("high").alias("high_price"),
                    F.col("low").alias("low_price"), "volume"))
    prev = previous_close_by_day(daily_price_summary(base)).select(
        "symbol", "trade_date", "prev_close_price")
    return (base.withColumn("trade_date", F.to_date("ts"))
            .join(prev, ["symbol", "trade_date"], "left")
            .select(*QUOTE_COLUMNS))


def symbol_from_path(path_col: str = "file_path"):
    """Upper-cased file-name prefix before ``_stock_data`` or ``_update_``."""
    name = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    prefix = F.regexp_extract(name, r"^(.*?)(_stock_data|_update_)", 1)
    return F.when(prefix != "", F.upper(prefix))


def bar_file_rank(path_col: str = "file_path"):
    """Precedence of a bar file: bulk history 0, update file ``n`` gives ``n``."""
    name = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    n = F.regexp_extract(name, r"_update_(\d+)_", 1)
    return F.when(n != "", n.cast("long")).otherwise(F.lit(0))


def merge_bar_history(bars: DataFrame) -> DataFrame:
    """One daily bar per symbol and date; later files replace earlier rows.

    An update file beats the bulk file, a higher update number a lower one,
    and inside one file the later line wins. Bars are one row per symbol and
    day, so the winner is a ``max_by`` aggregate, combined map-side.
    """
    rows = (unique_bars(bars)
            .filter(F.col("bar_ts").isNotNull())
            .withColumn("symbol", symbol_from_path())
            .withColumn("bar_date", F.to_date("bar_ts"))
            .withColumn("_rank", F.struct(bar_file_rank().alias("f"),
                                          F.col("line_no").alias("l"))))
    payload = ["bar_ts", "prev_close_price", "open_price", "high_price", "low_price",
               "current_price", "volume", "file_path"]
    merged = (rows.groupBy("symbol", "bar_date")
              .agg(F.max_by(F.struct(*payload), "_rank").alias("_w")))
    return merged.select("symbol", "bar_date", *[F.col("_w")[c].alias(c) for c in payload])


def complete_bar_history(merged: DataFrame, ticks: DataFrame) -> DataFrame:
    """Merged file bars, and for weekdays without one a bar from the day's ticks.

    ``ticks`` has one row per ``tick_id``. A quote bar's previous close is the
    latest earlier close of the whole history, else its own opening price.
    """
    def positive(column: str) -> Column:
        return F.when(F.col(column) > 0, F.col(column))

    at = F.when(F.col("current_price") > 0, F.struct("ts", "tick_id"))
    quoted = ["current_price", "high", "low"]
    days = (ticks.withColumn("bar_date", F.to_date("ts")).where(F.weekday("bar_date") < 5)
            .groupBy("symbol", "bar_date")
            .agg(F.min_by("current_price", at).alias("open_price"),
                 F.greatest(*[F.max(positive(c)) for c in quoted]).alias("high_price"),
                 F.least(*[F.min(positive(c)) for c in quoted]).alias("low_price"),
                 F.max_by("current_price", at).alias("current_price"), F.max("volume").alias("volume"))
            .where("current_price IS NOT NULL").join(merged, ["symbol", "bar_date"], "left_anti")
            .withColumn("bar_ts", F.expr("CAST(bar_date AS timestamp_ntz) + INTERVAL 16 HOURS"))
            .withColumns({"prev_close_price": F.lit(None).cast("double"), "source": F.lit("quotes")}))
    columns = ["symbol", "bar_date", "bar_ts", "prev_close_price", "open_price", "high_price",
               "low_price", "current_price", "volume", "source"]
    rows = merged.withColumn("source", F.lit("file")).select(*columns).unionByName(days.select(*columns))
    earlier = (Window.partitionBy("symbol").orderBy("bar_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    close = F.coalesce(F.last("current_price", ignorenulls=True).over(earlier), F.col("open_price"))
    return rows.withColumn("prev_close_price", F.when(F.col("source") == "quotes", close)
                           .otherwise(F.col("prev_close_price")))
