"""Readers of the quote tables.

Every table lives as ``<tables_dir>/<name>.parquet``. Readers select the
columns a job needs by name, so the Parquet scan reads only those columns and
filters given later are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.session import materialize

#: Column lists of the tables the library reads, in storage order.
TABLE_COLUMNS = {
    "quote_ticks": ["tick_id", "symbol", "ts", "current_price", "open", "high",
                    "low", "volume", "received_at", "file_path"],
    "daily_bars": ["file_path", "line_no", "bar_ts", "prev_close_price",
                   "open_price", "high_price", "low_price", "current_price",
                   "volume"],
    "quote_payloads": ["payload_id", "symbol", "fetched_at", "body"],
    "quote_messages": ["message_id", "topic_partition", "msg_offset", "msg_key",
                       "msg_value", "broker_ts"],
    "instruments": ["symbol", "name", "tracked"],
    "file_ledger": ["file_path", "processed_at"],
    "training_runs": ["run_id", "symbol", "logged_at", "model_type", "mse", "r2",
                      "samples", "prediction_accuracy", "train_mse", "test_mse",
                      "train_r2", "test_r2", "train_direction_accuracy",
                      "test_direction_accuracy", "features", "sequence_length",
                      "epochs"],
    "model_registry": ["model_id", "symbol", "model_type", "version", "saved_at",
                       "feature_names", "scaler_mean", "scaler_std",
                       "coefficients", "intercept", "artifact_path"],
    "forecasts": ["forecast_id", "symbol", "tick_id", "ts", "model_id",
                  "model_type", "predicted_price", "confidence", "made_at"],
    "forest_trees": ["tree_id", "model_id", "nodes"],
    "lstm_weights": ["model_id", "kernel_1", "recurrent_1", "bias_1", "kernel_2",
                     "recurrent_2", "bias_2", "dense_kernel", "dense_bias",
                     "output_kernel", "output_bias"],
}

#: Spark setting for the rows of a decoded Parquet batch, and its value for wide rows.
BATCH_ROWS_CONF = "spark.sql.parquet.columnarReaderBatchSize"
WIDE_BATCH_ROWS = 64

#: Default "now" of the dashboard reports.
DEFAULT_AS_OF = "2026-11-27 21:00:00"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table, projecting ``columns`` (all known columns by default)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = columns or TABLE_COLUMNS.get(name) or df.columns
    return df.select(*cols)


def materialize_wide(df: DataFrame) -> DataFrame:
    """Compute rows that hold long arrays, decoding only a few of them at a time.

    Parquet is decoded in batches of thousands of rows, which for rows of some hundred
    kilobytes take gigabytes in every task.
    """
    conf = df.sparkSession.conf
    before = conf.get(BATCH_ROWS_CONF)
    conf.set(BATCH_ROWS_CONF, WIDE_BATCH_ROWS)
    try:
        return materialize(df)
    finally:
        conf.set(BATCH_ROWS_CONF, before)


def as_of_literal(as_of: str):
    """``as_of`` text as a ``timestamp_ntz`` literal column."""
    return F.lit(as_of).cast("timestamp_ntz")


def unique_ticks(ticks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``tick_id``, projected to ``columns`` (``tick_id`` added).

    Copies of a tick are identical, so a ``DISTINCT`` over the projected
    columns leaves one row per tick. It is a hash aggregate on the row values
    that combines copies map-side before the shuffle, so a tick sent many
    times never concentrates in one task, and it reads only the columns asked
    for.
    """
    if columns:
        cols = ["tick_id"] + [c for c in columns if c != "tick_id"]
        ticks = ticks.select(*cols)
    return ticks.distinct()


def load_ticks(spark: SparkSession, tables_dir: str,
               columns: list[str] | None = None) -> DataFrame:
    """``quote_ticks``, one row per ``tick_id``, with the given columns."""
    return unique_ticks(read_table(spark, tables_dir, "quote_ticks"), columns)


def unique_bars(bars: DataFrame) -> DataFrame:
    """One row per bar-file line; exact copies of a line collapse."""
    return bars.distinct()
