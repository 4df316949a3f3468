"""A model-free baseline signal: the 5-row moving average as the forecast.

Each feature row is forecast by the previous row's ``ma5``. The last fifth of
the rows that have a forecast are held out; their R-squared and direction
accuracy give the confidence, and the symbol's last row, forecast by its own
``ma5``, gives the current advice. This exercises the whole signal path with
exactly checkable numbers before fitted models replace the forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.functions.signals import model_confidence, signal_columns
from tickcast.operators import series
from tickcast.operators.evaluation import finish_metrics, metric_aggregates, step_match
from tickcast.session import materialize

#: Share of the rows held out for testing.
TEST_SHARE = 0.2


def ma5_baseline_signals(features: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """One row per symbol with feature rows (see the module docstring).

    The feature rows are computed once and checkpointed, since positions,
    buckets and neighbours each read them again.
    """
    base = materialize(features.select("symbol", "ts", "seq", "current_price", "ma5"))
    b = series.assign_buckets(base, rows_per_bucket=rows_per_bucket)
    p = series.with_positions(b)
    h = series.with_row_halo(p, 2)
    w = series.bucket_window()
    rows = (h.select("symbol", "seq", "current_price", "ma5", "_pos", "_n", series.HALO,
                     F.lag("ma5", 1).over(w).alias("_fc"),
                     F.lag("ma5", 2).over(w).alias("_prev_fc"),
                     F.lag("current_price", 1).over(w).alias("_prev_actual"))
            .filter(~F.col(series.HALO)))
    test_rows = F.ceil(F.col("_n") * TEST_SHARE)
    first_pair = F.greatest(F.col("_n") - test_rows + 1, F.lit(2))
    in_pairs = F.col("_pos") >= first_pair
    prev_in_pairs = (F.col("_pos") - 1) >= first_pair
    rows = rows.withColumn("_match", F.when(prev_in_pairs, step_match(
        F.col("current_price"), F.col("_prev_actual"), F.col("_fc"), F.col("_prev_fc"))))
    pairs = (rows.filter(in_pairs)
             .select("symbol", F.col("current_price").alias("actual"),
                     F.col("_fc").alias("predicted"), "_match"))
    metrics = finish_metrics(pairs.groupBy("symbol").agg(*metric_aggregates()), ["symbol"])
    last = (rows.groupBy("symbol")
            .agg(F.max("_n").alias("n"),
                 F.max_by(F.struct("current_price", "ma5"), "_pos").alias("_last")))
    out = last.join(metrics.withColumnRenamed("n", "pairs"), "symbol", "left")
    conf = model_confidence(F.col("r2"), F.col("direction_accuracy"))
    out = out.select("symbol", F.col("n").cast("long").alias("n"),
                     F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
                     "r2", "direction_accuracy", conf.alias("confidence"),
                     F.col("_last.current_price").alias("current_price"),
                     F.col("_last.ma5").alias("predicted_price"))
    return out.select("*", *signal_columns(F.col("predicted_price"), F.col("current_price"),
                                           F.col("confidence")))
