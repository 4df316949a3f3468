"""Jobs over the prediction log: signals, history, evaluation and intervals.

The prediction log holds ``(forecast_id, symbol, tick_id, ts, model_id,
model_type, predicted_price, confidence, made_at)``; ``confidence`` is a
share from 0 to 1. Ticks are one row per ``tick_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.functions.labels import timestamp_text
from tickcast.functions.numeric import millis_between, nan_to_null
from tickcast.functions.signals import signal_columns
from tickcast.operators.evaluation import ordered_pair_metrics
from tickcast.operators.registry import symbol_confidence
from tickcast.operators.snapshots import last_rows, up_to

def forecast_signals(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """A BUY/SELL/HOLD signal for every logged forecast of a known tick."""
    f = forecasts.filter(F.col("predicted_price").isNotNull()).select(
        "forecast_id", "symbol", "tick_id", "predicted_price", "made_at",
        (F.coalesce(nan_to_null(F.col("confidence")), F.lit(0.0)) * 100).alias("confidence"))
    t = ticks.select("tick_id", F.col("ts").alias("tick_ts"), "current_price")
    joined = f.join(t, "tick_id")
    return joined.select(
        "forecast_id", "symbol", "current_price", "predicted_price", "confidence",
        *signal_columns(F.col("predicted_price"), F.col("current_price"), F.col("confidence"),
                        with_text=True),
        "made_at", "tick_ts", "tick_id")


def recommendation_history(signals: DataFrame) -> DataFrame:
    """Past recommendations per symbol, marking the newest one as current.

    The newest forecast per symbol is an aggregate (one row per symbol) joined
    back, not a window over the symbol's history.
    """
    newest = (signals.groupBy("symbol")
              .agg(F.max(F.struct("made_at", "forecast_id")).alias("_newest")))
    return (signals.join(newest, "symbol")
            .select("forecast_id", "symbol", timestamp_text(F.col("tick_ts")).alias("ts_text"),
                    "current_price", "predicted_price",
                    F.col("pct").alias("price_change_pct"),
                    F.col("signal_text").alias("recommendation"),
                    (F.struct("made_at", "forecast_id") == F.col("_newest")).alias("is_current")))


def current_trade_signals(forecasts: DataFrame, ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """Current advice per symbol from its newest forecast, metrics and price."""
    newest = (forecasts.filter(F.col("predicted_price").isNotNull())
              .groupBy("symbol")
              .agg(F.max_by(F.struct("forecast_id", "predicted_price"),
                            F.struct("made_at", "forecast_id")).alias("_f"))
              .select("symbol", F.col("_f.forecast_id").alias("forecast_id"),
                      F.col("_f.predicted_price").alias("predicted_price")))
    price = (ticks.filter(F.col("current_price").isNotNull()).groupBy("symbol")
             .agg(F.max_by("current_price", F.struct("ts", "tick_id")).alias("current_price")))
    conf = symbol_confidence(runs)
    out = (newest.join(price, "symbol", "left").join(conf, "symbol", "left")
           .withColumn("confidence", F.coalesce("confidence", F.lit(0.0))))
    pct, threshold, action, strength, text = signal_columns(
        F.col("predicted_price"), F.col("current_price"), F.col("confidence"), with_text=True)
    return out.select("symbol", "forecast_id", "current_price", "predicted_price", pct,
                      "confidence", threshold, action, strength, text)


def newest_forecast_per_tick(forecasts: DataFrame) -> DataFrame:
    return (forecasts.groupBy("tick_id")
            .agg(F.max_by(F.struct("forecast_id", "predicted_price"),
                          F.struct("made_at", "forecast_id")).alias("_f"))
            .select("tick_id", F.col("_f.forecast_id").alias("forecast_id"),
                    F.col("_f.predicted_price").alias("predicted_price")))


def actual_vs_predicted(ticks: DataFrame, forecasts: DataFrame, n: int = 10) -> DataFrame:
    """Each symbol's last ``n`` ticks beside the newest forecast made for them."""
    last = last_rows(ticks.select("symbol", "tick_id", "ts", "current_price"), n, "_r")
    wanted = forecasts.join(last.select("tick_id"), "tick_id", "left_semi")
    return (last.join(newest_forecast_per_tick(wanted), "tick_id", "left")
            .select("symbol", "tick_id", "ts", F.col("current_price").alias("actual_price"),
                    "forecast_id", "predicted_price"))


def evaluation_pairs(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Forecasts with the actual price of their tick, both present."""
    t = ticks.select("tick_id", F.col("ts").alias("tick_ts"), F.col("current_price").alias("actual"))
    return (forecasts.select("forecast_id", "symbol", "tick_id", "model_type",
                             F.col("predicted_price").alias("predicted"))
            .filter(F.col("predicted").isNotNull())
            .join(t, "tick_id")
            .filter(F.col("actual").isNotNull()))


def forecast_evaluation(forecasts: DataFrame, ticks: DataFrame,
                        rows_per_bucket: int | None = None) -> DataFrame:
    """MSE, R-squared and direction accuracy per symbol and model type."""
    pairs = evaluation_pairs(forecasts, ticks)
    return ordered_pair_metrics(pairs, ["symbol", "model_type"],
                                ("tick_ts", "tick_id", "forecast_id"), rows_per_bucket)


#: Two-sided 95% normal quantile.
Z_95 = 1.96


def prediction_interval(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """A 95% interval around every forecast from its group's residual spread."""
    pairs = evaluation_pairs(forecasts, ticks)
    spread = (pairs.groupBy("symbol", "model_type")
              .agg(F.stddev_samp(F.col("actual") - F.col("predicted")).alias("s")))
    f = forecasts.filter(F.col("predicted_price").isNotNull()).select(
        "forecast_id", "symbol", "model_type", "predicted_price")
    cond = (f["symbol"] == spread["symbol"]) & f["model_type"].eqNullSafe(spread["model_type"])
    joined = f.join(spread, cond, "left").select(f["forecast_id"], f["symbol"], f["model_type"],
                                                f["predicted_price"], spread["s"])
    return joined.select("forecast_id", "symbol", "model_type", "predicted_price", "s",
                         (F.col("predicted_price") - Z_95 * F.col("s")).alias("lower"),
                         (F.col("predicted_price") + Z_95 * F.col("s")).alias("upper"))


def average_confidence(forecasts: DataFrame, as_of: Column) -> DataFrame:
    return (up_to(forecasts, as_of, ts="made_at").groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("forecasts"),
                 F.avg("confidence").alias("avg_confidence")))


#: Percentiles reported for each latency kind, and the sketch accuracy
#: (rank error about 1/accuracy of the rows).
LATENCY_PERCENTILES = [0.5, 0.95, 0.99]
LATENCY_ACCURACY = 10_000


def latency_percentiles(ticks: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Approximate percentiles of collection and prediction latency (ms).

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches map-side, so a busy symbol costs no more memory than a quiet one.
    """
    collect = ticks.select("symbol", F.lit("collect").alias("kind"),
                           millis_between(F.col("ts"), F.col("received_at")).alias("delay"))
    predict = (forecasts.select("symbol", "tick_id", "made_at")
               .join(ticks.select("tick_id", "received_at"), "tick_id")
               .select("symbol", F.lit("predict").alias("kind"),
                       millis_between(F.col("received_at"), F.col("made_at")).alias("delay")))
    delays = collect.unionByName(predict).filter(F.col("delay").isNotNull())
    agg = (delays.groupBy("symbol", "kind")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("delay", LATENCY_PERCENTILES, LATENCY_ACCURACY).alias("_q"),
                F.max("delay").alias("max_ms")))
    return agg.select("symbol", "kind", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"), "max_ms")
