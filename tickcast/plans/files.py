"""Jobs over landed files, the ledger and the broker message format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.sources import files
from tickcast.sources.messages import encode_tick_messages
from tickcast.sources.tables import read_table


def unprocessed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed quote and bar files not yet in the processed-file ledger."""
    return files.unprocessed_files(read_table(spark, tables_dir, "quote_ticks"),
                                   read_table(spark, tables_dir, "daily_bars"),
                                   read_table(spark, tables_dir, "file_ledger"))


def ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every landed file that the ledger does not hold yet.

    :func:`tickcast.sources.files.run_ingest` appends these rows to the quote
    store and then records their paths in the ledger.
    """
    return files.new_file_rows(read_table(spark, tables_dir, "quote_ticks"),
                               read_table(spark, tables_dir, "daily_bars"),
                               read_table(spark, tables_dir, "file_ledger"))


def quote_message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick as the collector's broker message (symbol key, JSON value)."""
    return encode_tick_messages(read_table(spark, tables_dir, "quote_ticks"))
