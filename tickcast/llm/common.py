"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.session import materialize, ship_package
from tickcast.sources.tables import table_path

#: Rows up to which a materialised table is offered for broadcast.
BROADCAST_MAX_ROWS = 100_000

#: Bytes of rows sent to a Python worker at once; a longer row goes alone.
ARROW_BATCH_BYTES = 4 << 20

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def load(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table, in full."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def small_or_shuffled(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Compute ``df`` once; hint a broadcast only if its counted rows are few.

    Beyond ``max_rows`` the table comes back without a hint, and Spark joins it
    by shuffling both sides.
    """
    table = materialize(df)
    return F.broadcast(table) if table.count() <= max_rows else table


def tasks_for(rows: int, rows_a_task: int = 20_000) -> int:
    """A number of tasks for so many small rows, to which ``coalesce`` narrows a result.

    Steps that repeat on small tables would else start a task per shuffle partition.
    """
    return 8 + rows // rows_a_task


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the id's CRC-32 (of its decimal text) falls in ``fold``; null ids do not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and bound the bytes of an Arrow batch."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df`` in the Python workers."""
    prepare_workers(df.sparkSession)

    def run(batches):
        for batch in batches:
            yield from function(batch)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
