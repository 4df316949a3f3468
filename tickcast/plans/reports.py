"""Jobs over the model registry, the metrics log and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.calendar import market_open
from tickcast.operators import forecasts as fc
from tickcast.operators import model_review as review
from tickcast.operators import registry as reg
from tickcast.operators import snapshots as snap
from tickcast.operators.scoring import model_inputs
from tickcast.operators.training import random_split as seeded_split
from tickcast.plans.bars import bar_feature_table
from tickcast.plans.quotes import TICK_VALUES, conform_quotes, symbol_labels
from tickcast.sources.tables import DEFAULT_AS_OF, as_of_literal, load_ticks, read_table


def latest_valid_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest saved model per symbol and type, and whether it is usable."""
    return reg.latest_models(read_table(spark, tables_dir, "model_registry"))


def metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-layout training log as one time-ordered table."""
    return reg.metrics_history(read_table(spark, tables_dir, "training_runs"))


def latest_model_metrics(spark: SparkSession, tables_dir: str,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest training metrics per symbol at ``as_of``."""
    return reg.latest_run(read_table(spark, tables_dir, "training_runs"), as_of_literal(as_of))


def retrain_due(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether each symbol's model is due for retraining."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "received_at"])
    runs = read_table(spark, tables_dir, "training_runs")
    return reg.retrain_due(ticks, runs, as_of_literal(as_of))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest inputs of each tick standardised by its symbol's newest valid forest."""
    models = reg.usable_models(read_table(spark, tables_dir, "model_registry"), "forest")
    ticks = load_ticks(spark, tables_dir, ["symbol", "current_price", "open", "high", "low",
                                           "volume"])
    joined = ticks.join(models.select("symbol", "model_id", "feature_names", "scaler_mean",
                                      "scaler_std"), "symbol")
    return joined.select("tick_id", "symbol", "model_id", model_inputs().alias("scaled"))


def random_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded random train/test split of each symbol's canonical quotes."""
    return seeded_split(conform_quotes(spark, tables_dir), seed)


def forecast_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A trade signal for every logged forecast."""
    ticks = load_ticks(spark, tables_dir, ["ts", "current_price"])
    out = fc.forecast_signals(read_table(spark, tables_dir, "forecasts"), ticks)
    return out.drop("made_at", "tick_ts", "tick_id")


def recommendation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past recommendations per symbol, the current one marked."""
    ticks = load_ticks(spark, tables_dir, ["ts", "current_price"])
    return fc.recommendation_history(
        fc.forecast_signals(read_table(spark, tables_dir, "forecasts"), ticks))


def current_trade_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current advice per symbol from its newest forecast."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return fc.current_trade_signals(read_table(spark, tables_dir, "forecasts"), ticks,
                                    read_table(spark, tables_dir, "training_runs"))


def actual_vs_predicted(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Last ``n`` ticks per symbol beside their newest forecast."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return fc.actual_vs_predicted(ticks, read_table(spark, tables_dir, "forecasts"), n)


def forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, R-squared and direction accuracy of logged forecasts."""
    ticks = load_ticks(spark, tables_dir, ["ts", "current_price"])
    return fc.forecast_evaluation(read_table(spark, tables_dir, "forecasts"), ticks)


def prediction_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% prediction interval around every logged forecast."""
    ticks = load_ticks(spark, tables_dir, ["ts", "current_price"])
    return fc.prediction_interval(read_table(spark, tables_dir, "forecasts"), ticks)


def average_confidence(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean logged prediction confidence per symbol."""
    return fc.average_confidence(read_table(spark, tables_dir, "forecasts"), as_of_literal(as_of))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate collection and prediction latency percentiles per symbol."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "received_at"])
    return fc.latency_percentiles(ticks, read_table(spark, tables_dir, "forecasts"))


def dashboard_snapshot(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One report row per symbol with a tick at ``as_of``: every dashboard panel joined."""
    at = as_of_literal(as_of)
    ticks = load_ticks(spark, tables_dir, TICK_VALUES)
    labels = symbol_labels(spark, tables_dir).select("symbol", "label")
    # One row per symbol with a tick at or before as_of: the report's rows.
    head = snap.headline_change(ticks, at)
    stats = snap.key_statistics(conform_quotes(spark, tables_dir), at).select(
        "symbol", "pct_from_high", "pct_from_low")
    stale = snap.price_staleness(ticks.select("tick_id", "symbol", "ts", "current_price"), at
                                 ).select("symbol", "minutes_since_change", "stale")
    metrics = reg.latest_run(read_table(spark, tables_dir, "training_runs"), at).select(
        "symbol", "r2", "accuracy", F.col("logged_at").alias("metrics_at"))
    conf = fc.average_confidence(read_table(spark, tables_dir, "forecasts"), at).select(
        "symbol", "avg_confidence")
    out = head
    for part in (labels, stats, stale, metrics, conf):
        out = out.join(part, "symbol", "left")
    return out.select("symbol", "label", "latest_price", "latest_volume", "prev_close", "change",
                      "change_pct", "pct_from_high", "pct_from_low", "minutes_since_change",
                      "stale", market_open(at).alias("market_open"), "r2", "accuracy",
                      "metrics_at", "avg_confidence")


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each input adds to the newest forest of a symbol."""
    return review.forest_feature_importance(read_table(spark, tables_dir, "model_registry"),
                                            read_table(spark, tables_dir, "forest_trees"))


def scaler_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far new data have left the scalers of the newest forests and sequence models."""
    models = read_table(spark, tables_dir, "model_registry")
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price", "open", "high", "low", "volume"])
    return review.scaler_drift(models, ticks, "forest", "ts").unionByName(
        review.scaler_drift(models, bar_feature_table(spark, tables_dir), "lstm", "bar_ts"))


def signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return of the logged advice per symbol against buying and holding."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    signals = fc.forecast_signals(read_table(spark, tables_dir, "forecasts"), ticks)
    return review.signal_backtest(signals, ticks)


def confidence_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether logged advice of higher confidence is right more often."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price"])
    return review.confidence_calibration(fc.forecast_signals(read_table(spark, tables_dir, "forecasts"), ticks), ticks)


def forest_version_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each saved forest forecast the next price while it was the newest."""
    ticks = load_ticks(spark, tables_dir, ["symbol", "ts", "current_price", "open", "high", "low", "volume"])
    return review.forest_version_performance(ticks, read_table(spark, tables_dir, "model_registry"),
                                             read_table(spark, tables_dir, "forest_trees"))
