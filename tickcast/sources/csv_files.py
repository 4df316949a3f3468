"""Landed CSV files of the collector and of the bar feed.

Two header layouts exist:

* collector files: ``timestamp, symbol, current_price, open, high, low, volume``;
* bar files ``<symbol>_stock_data.csv`` / ``<symbol>_update_<n>_<stamp>.csv``:
  ``timestamp, prev_close_price, open_price, high_price, low_price,
  current_price, volume`` -- the symbol is only in the file name.

A schema given to the CSV reader binds by position, so files whose columns
come in another order would be read shuffled. Files are therefore grouped by
their header line (a small set of layouts), each group is read with its own
column order, and the groups are combined by name; absent columns become
NULL. Unparseable numbers and times become NULL, never NaN; unreadable files
are skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.numeric import nan_to_null
from tickcast.sources.conform import symbol_from_path

QUOTE_FIELDS = ["current_price", "open_price", "high_price", "low_price", "prev_close_price",
                "volume"]
#: Other names a field has in some layouts (first match wins).
ALIASES = {"current_price": ["current_price", "close"], "open_price": ["open_price", "open"],
           "high_price": ["high_price", "high"], "low_price": ["low_price", "low"],
           "prev_close_price": ["prev_close_price", "pc"], "volume": ["volume"]}
REQUIRED_COLLECTOR = ["timestamp", "symbol", "current_price", "open", "high", "low", "volume"]


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Names in ``required`` that ``df`` lacks (empty when the input is usable)."""
    have = set(df.columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"input lacks columns: {', '.join(missing)}")
    return df


def to_number(c: Column) -> Column:
    """Text or number as a double; unparseable values and NaN become NULL."""
    return nan_to_null(c.cast("string").try_cast("double"))


def to_timestamp_ntz(c: Column) -> Column:
    """ISO text with or without fraction, or a bare date, as ``timestamp_ntz``."""
    return F.regexp_replace(c.cast("string"), "T", " ").try_cast("timestamp_ntz")


def conform_columns(df: DataFrame, fill: float | None = None) -> list[Column]:
    """The canonical value columns from any layout, by name or alias.

    A field with no column under any of its names is ``fill`` (NULL by
    default; 0.0 reproduces the feature filling of a model input).
    """
    out = []
    for field, names in ALIASES.items():
        source = next((n for n in names if n in df.columns), None)
        value = to_number(F.col(source)) if source else F.lit(fill).cast("double")
        out.append(value.alias(field))
    return out


#: Every column name a landed layout may use; a line made only of these is a header.
KNOWN_COLUMNS = sorted({"timestamp", "ts", "bar_ts", "symbol", "open", "high", "low", "close",
                        "pc"} | set(QUOTE_FIELDS))


def header_groups(spark: SparkSession, folder: str, glob: str) -> dict[str, list[str]]:
    """Header line -> files having it.

    A header is a line whose comma-separated fields are all known column
    names; data lines hold numbers and times, so they never qualify. The
    result has one entry per layout, a handful at most.
    """
    known = F.array(*[F.lit(c) for c in KNOWN_COLUMNS])
    lines = (spark.read.option("pathGlobFilter", glob).text(folder)
             .select(F.trim("value").alias("line"), F.col("_metadata.file_path").alias("path")))
    fields = F.transform(F.split("line", ","), lambda x: F.trim(F.regexp_replace(x, '"', "")))
    is_header = (F.col("line") != "") & F.forall(fields, lambda x: F.array_contains(known, x))
    heads = (lines.filter(is_header)
             .groupBy("line").agg(F.collect_set("path").alias("paths")))
    return {r.line: sorted(r.paths) for r in heads.collect()}


def read_landed_csv(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every landed CSV in ``folder`` as quote rows with ``file_path``.

    Columns: ``file_path, symbol, ts, current_price, open_price, high_price,
    low_price, prev_close_price, volume``. The symbol is the ``symbol`` column
    when a layout has one, else the file-name prefix.
    """
    parts = []
    for header, paths in header_groups(spark, folder, glob).items():
        names = [h.strip().strip('"') for h in header.split(",")]
        schema = ", ".join(f"`{n}` string" for n in names)
        df = (spark.read.schema(schema).option("header", True).option("ignoreCorruptFiles", True)
              .option("mode", "PERMISSIVE").csv(paths)
              .withColumn("file_path", F.col("_metadata.file_path")))
        symbol = (F.col("symbol") if "symbol" in names else symbol_from_path("file_path"))
        ts_col = next((n for n in ("timestamp", "ts", "bar_ts") if n in names), None)
        ts = to_timestamp_ntz(F.col(ts_col)) if ts_col else F.lit(None).cast("timestamp_ntz")
        parts.append(df.select("file_path", symbol.alias("symbol"), ts.alias("ts"),
                               *conform_columns(df)))
    if not parts:
        return spark.createDataFrame([], "file_path string, symbol string, ts timestamp_ntz, "
                                         + ", ".join(f"{c} double" for c in QUOTE_FIELDS))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_collector_csv(quotes: DataFrame, folder: str) -> None:
    """Append quote rows as headered collector CSV files.

    The symbol stays a column, as in the collector layout; rows are
    range-partitioned by symbol and time, so each file holds a contiguous
    slice of a few symbols. Timestamps keep all six fraction digits.
    """
    (quotes.select(F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
                   "symbol", "current_price", F.col("open_price").alias("open"),
                   F.col("high_price").alias("high"), F.col("low_price").alias("low"), "volume")
     .repartitionByRange("symbol", "timestamp")
     .write.mode("append").option("header", True).csv(folder))


def stream_landed_csv(spark: SparkSession, folder: str, schema: str, glob: str = "*.csv",
                      files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files of one layout as a stream (each file once, not recursive)."""
    reader = (spark.readStream.schema(schema).option("header", True)
              .option("pathGlobFilter", glob))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(folder).withColumn("file_path", F.col("_metadata.file_path"))
