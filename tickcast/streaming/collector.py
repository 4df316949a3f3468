"""Streaming collection: quote API payloads -> quote store, topic and quarantine.

Each micro-batch of fetched payloads is decoded in the JVM
(:func:`tickcast.sources.messages.decode_payloads`); accepted rows go to the
quote store partitioned by symbol and, as JSON messages keyed by symbol, to
the topic folder; bad payloads go to the quarantine with their reason. A bad
payload never stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.sources.messages import (MESSAGE_TS_FORMAT, PAYLOAD_QUOTE_COLUMNS,
                                       decode_payloads)
from tickcast.streaming.common import (StreamRun, read_batches, run_until_caught_up,
                                       table_schema, table_stream, write_batch)


#: Layout of the collected quote store, partition columns last.
STORED_QUOTES_SCHEMA = ("payload_id bigint, ts timestamp_ntz, quote_time timestamp_ntz, "
                        "current_price double, open_price double, high_price double, "
                        "low_price double, prev_close_price double, volume double, "
                        "batch_id bigint, symbol string")


def payload_messages(quotes: DataFrame) -> DataFrame:
    """Accepted quotes as ``(key, value)`` broker messages."""
    value = F.to_json(F.struct(
        F.date_format("ts", MESSAGE_TS_FORMAT).alias("timestamp"), "symbol",
        "current_price", F.col("open_price").alias("open"), F.col("high_price").alias("high"),
        F.col("low_price").alias("low"), "volume"), {"ignoreNullFields": "false"})
    return quotes.select(F.col("symbol").alias("key"), value.alias("value"), "payload_id")


def start_payload_collection(spark: SparkSession, source_dir: str, run: StreamRun,
                             trigger: dict | None = None):
    """Start the collection stream; returns the streaming query."""
    schema = table_schema(spark, source_dir, "quote_payloads")
    stream = table_stream(spark, source_dir, "quote_payloads", schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_payloads(batch).persist()
        accepted = decoded.filter(F.col("reason").isNull()).select(*PAYLOAD_QUOTE_COLUMNS)
        write_batch(accepted, run.path("quotes"), batch_id, partition_by=["symbol"],
                    cluster_by=["symbol", "payload_id"])
        write_batch(payload_messages(accepted), run.path("messages"), batch_id)
        write_batch(decoded.filter(F.col("reason").isNotNull())
                    .select("payload_id", "symbol", "reason"), run.path("rejects"), batch_id)
        decoded.unpersist()

    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", run.checkpoint("payloads"))
            .trigger(**(trigger or {"availableNow": True})).start())


def collected_quotes(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The quote store written by the collection stream."""
    stored = read_batches(spark, run.path("quotes"), STORED_QUOTES_SCHEMA)
    return stored.select(*PAYLOAD_QUOTE_COLUMNS)


def collect_quote_payloads(spark: SparkSession, tables_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Run collection over every landed payload and return the stored quotes."""
    run = StreamRun(spark, "collect-payloads", work_dir)
    run_until_caught_up(start_payload_collection(spark, tables_dir, run))
    return collected_quotes(spark, run)
