"""Streaming consumption of the collector's broker topic.

Messages are decoded in the JVM; undecodable ones go to the quarantine with a
reason. A producer retry resends the same value under a new offset, so
accepted messages are reduced to one per distinct value, the smallest
``message_id``. Each micro-batch keeps the smallest id of every value it saw
and writes those rows to its own batch folder; reading the store keeps, per
value, the smallest id over all batches, which drops resends that arrived in
different micro-batches. The stream itself keeps no state beyond its
checkpoint, so nothing grows with the number of distinct messages and no late
message is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.sources.messages import MESSAGE_QUOTE_COLUMNS, decode_messages
from tickcast.streaming.common import (StreamRun, read_batches, run_until_caught_up,
                                       table_schema, table_stream, write_batch)

STORED_MESSAGES_SCHEMA = ("msg_value string, message_id bigint, symbol string, "
                          "ts timestamp_ntz, current_price double, open_price double, "
                          "high_price double, low_price double, volume double, "
                          "broker_ts timestamp_ntz, batch_id bigint")


def smallest_per_value(accepted: DataFrame) -> DataFrame:
    """One row per message value: the one with the smallest ``message_id``."""
    fields = [c for c in MESSAGE_QUOTE_COLUMNS if c != "message_id"]
    best = (accepted.groupBy("msg_value")
            .agg(F.min("message_id").alias("message_id"),
                 F.min_by(F.struct(*fields), "message_id").alias("_row")))
    return best.select("msg_value", "message_id", *[F.col("_row")[c].alias(c) for c in fields])


def start_message_consumer(spark: SparkSession, source_dir: str, run: StreamRun,
                           trigger: dict | None = None):
    """Start the consumer stream; returns the streaming query."""
    schema = table_schema(spark, source_dir, "quote_messages")
    messages = table_stream(spark, source_dir, "quote_messages", schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist()
        write_batch(smallest_per_value(decoded.filter(F.col("reason").isNull())),
                    run.path("quotes"), batch_id)
        write_batch(decoded.filter(F.col("reason").isNotNull())
                    .select("message_id", "msg_value", "reason"), run.path("rejects"), batch_id)
        decoded.unpersist()

    return (messages.writeStream.foreachBatch(process)
            .option("checkpointLocation", run.checkpoint("messages"))
            .trigger(**(trigger or {"availableNow": True})).start())


def consumed_quotes(spark: SparkSession, run: StreamRun) -> DataFrame:
    """One row per distinct accepted message value: its smallest-id version."""
    stored = read_batches(spark, run.path("quotes"), STORED_MESSAGES_SCHEMA)
    best = (stored.groupBy("msg_value")
            .agg(F.min_by(F.struct(*MESSAGE_QUOTE_COLUMNS), "message_id").alias("_m")))
    return best.select(*[F.col("_m")[c].alias(c) for c in MESSAGE_QUOTE_COLUMNS])


def consume_quote_messages(spark: SparkSession, tables_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Consume every landed message and return the decoded, de-duplicated quotes."""
    run = StreamRun(spark, "consume-messages", work_dir)
    run_until_caught_up(start_message_consumer(spark, tables_dir, run))
    return consumed_quotes(spark, run)
