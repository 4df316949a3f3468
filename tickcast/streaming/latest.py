"""Streaming latest quote per symbol.

A streaming aggregation keyed by symbol keeps, in its state, the tick with the
greatest ``(ts, tick_id)``: a late tick never replaces a later-stamped one and
a resent copy changes nothing. The state is one row per symbol; each
micro-batch writes the symbols it changed, and the table keeps the greatest
version of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.operators.snapshots import QUOTE_FIELDS
from tickcast.streaming.common import (StreamRun, read_batches, run_until_caught_up,
                                       table_schema, table_stream, write_batch)

STORED_LATEST_SCHEMA = ("symbol string, tick_id bigint, ts timestamp_ntz, "
                        "current_price double, open double, high double, low double, "
                        "volume double, batch_id bigint")


def start_latest_quote(spark: SparkSession, source_dir: str, run: StreamRun,
                       trigger: dict | None = None):
    schema = table_schema(spark, source_dir, "quote_ticks")
    ticks = table_stream(spark, source_dir, "quote_ticks", schema)
    latest = (ticks.groupBy("symbol")
              .agg(F.max_by(F.struct(*QUOTE_FIELDS), F.struct("ts", "tick_id")).alias("_q")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("symbol", *[F.col("_q")[c].alias(c) for c in QUOTE_FIELDS]),
                    run.path("latest"), batch_id)

    return (latest.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", run.checkpoint("latest"))
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_table(spark: SparkSession, run: StreamRun) -> DataFrame:
    stored = read_batches(spark, run.path("latest"), STORED_LATEST_SCHEMA)
    best = (stored.groupBy("symbol")
            .agg(F.max_by(F.struct(*QUOTE_FIELDS), F.struct("ts", "tick_id")).alias("_q")))
    return best.select("symbol", *[F.col("_q")[c].alias(c) for c in QUOTE_FIELDS])


def stream_latest_quote(spark: SparkSession, tables_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Stream every landed tick and return the latest-quote table."""
    run = StreamRun(spark, "latest-quote", work_dir)
    run_until_caught_up(start_latest_quote(spark, tables_dir, run))
    return latest_table(spark, run)
