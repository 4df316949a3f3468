"""Ordered per-symbol series without putting a whole symbol into one task.

A window ``PARTITION BY symbol`` sends every row of a symbol to one task; when
one symbol carries a large share of all quotes that task has to sort it alone.
The helpers here split each symbol's series into time buckets sized to a row
target and handle what crosses a bucket edge explicitly:

* :func:`assign_buckets` -- per-symbol bucket numbers from the rows counted per
  day, monotone in time;
* :func:`with_row_halo` -- copies of the ``k`` rows that precede each bucket,
  so bounded row frames (``lag``, 5- or 10-row means) are exact inside it;
* :func:`with_time_halo` -- the same for time frames (rows in the last minutes);
* :func:`with_positions` -- global 1-based row numbers and series lengths,
  from per-bucket counts and their running sum;
* :func:`linear_recurrence` -- exponential moving averages, as chunked sums
  plus a carry between neighbouring chunks.

Everything is a window over ``(symbol, bucket)``, an aggregate, or a join to a
small per-bucket table, so no task ever holds more than one bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Spark setting that sizes the buckets (rows per bucket and symbol).
BUCKET_ROWS_CONF = "tickcast.series.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000

BUCKET = "_bucket"
HALO = "_halo"
ENDS = "_ends"
OFFSET_US = "_us"
DAY_US = 86_400_000_000


def bucket_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BUCKET_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BUCKET_ROWS


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (works on ``timestamp_ntz``)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def assign_buckets(df: DataFrame, key: str = "symbol", ts: str = "ts",
                   rows_per_bucket: int | None = None,
                   min_width_us: int = 1) -> DataFrame:
    """Add ``_bucket``: numbers that ascend with time, sized by counted rows.

    Neighbouring days share a bucket until it holds ``rows_per_bucket`` rows, so
    it has fewer than twice as many. A day with more rows is cut into equal times
    of at least ``min_width_us`` (at most a day). A stray date far from the others
    takes part in a bucket like any day. Also adds ``_us`` (microseconds since
    1970) and ``_ends`` (where the next bucket starts). The counts have one row
    per key and day, and adaptive execution plans the join to them.
    """
    target = rows_per_bucket or bucket_rows(df)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    df = (df.withColumn(OFFSET_US, micros_between(epoch, F.col(ts).cast("timestamp_ntz")))
          .withColumn("_day", F.floor(F.col(OFFSET_US) / DAY_US).cast("long")))
    order = Window.partitionBy(key).orderBy("_day")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Newest first, so that each frame grows by a row instead of being read anew.
    after = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    width = F.greatest(F.lit(int(min_width_us)), F.floor(F.lit(DAY_US) * target / F.col("_rows")))
    days = (df.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_slices", F.greatest(F.lit(1), F.floor(F.lit(DAY_US) / width)).cast("long"))
            .withColumn("_share", F.floor(F.coalesce(F.sum("_rows").over(before), F.lit(0)) / target))
            .withColumn("_new", F.coalesce(
                (F.col("_slices") > 1) | (F.lag("_slices").over(order) > 1)
                | (F.lag("_share").over(order) != F.col("_share")), F.lit(True)))
            .withColumn("_first", F.sum(F.when(F.col("_new"), F.col("_slices")).otherwise(0)).over(order)
                        - F.col("_slices"))
            .withColumn("_next_day", F.min(F.when(F.col("_new"), F.col("_day"))).over(after))
            .select(key, "_day", "_slices", "_first", "_next_day"))
    slice_us = F.floor(F.lit(DAY_US) / F.col("_slices"))
    part = F.least(F.floor((F.col(OFFSET_US) - F.col("_day") * DAY_US) / slice_us), F.col("_slices") - 1)
    ends = (F.when(part < F.col("_slices") - 1, F.col("_day") * DAY_US + (part + 1) * slice_us)
            .otherwise(F.col("_next_day") * DAY_US))
    return (df.join(days, [key, "_day"])
            .withColumn(BUCKET, (F.col("_first") + part).cast("long"))
            .withColumn(ENDS, ends.cast("long"))
            .drop("_day", "_slices", "_first", "_next_day"))


def drop_bucket_columns(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET, HALO, ENDS, OFFSET_US)


def with_row_halo(df: DataFrame, k: int, key: str = "symbol",
                  order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Add ``_halo``-flagged copies of the ``k`` rows preceding each bucket.

    ``df`` must carry ``_bucket``. Each bucket keeps at most its last ``k``
    rows as a tail (a grouped top-k, limited per partition before the
    shuffle). Ordered per key, the first tail row of a bucket sees the ``k``
    tail rows before it: exactly the ``k`` rows that precede the bucket,
    because every bucket contributes its own last ``k`` rows. Those rows are
    re-labelled with the following bucket and flagged ``_halo``. The tail
    table has at most ``k`` rows per bucket.
    """
    cols = [c for c in df.columns if c != BUCKET]
    desc = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    tails = (df.withColumn("_r", F.row_number().over(desc))
             .filter(F.col("_r") <= k).drop("_r"))
    per_key = Window.partitionBy(key).orderBy(BUCKET, *order)
    heads = (tails
             .withColumn("_before", F.collect_list(F.struct(*cols))
                         .over(per_key.rowsBetween(-k, -1)))
             .withColumn("_prev_bucket", F.lag(BUCKET).over(per_key))
             .filter(F.col("_prev_bucket").isNull()
                     | (F.col("_prev_bucket") != F.col(BUCKET)))
             .filter(F.size("_before") > 0)
             .select(F.col(BUCKET), F.explode("_before").alias("_row")))
    halo = heads.select(*[F.col("_row")[c].alias(c) for c in cols],
                        F.col(BUCKET), F.lit(True).alias(HALO))
    return (df.withColumn(HALO, F.lit(False))
            .unionByName(halo.select(*df.columns, HALO)))


def with_time_halo(df: DataFrame, range_us: int) -> DataFrame:
    """Add ``_halo`` copies of rows within ``range_us`` before the next bucket.

    ``df`` must come from :func:`assign_buckets` with ``min_width_us`` at
    least ``range_us``, so a row can only reach into the following bucket.
    """
    halo = (df.filter(F.col(OFFSET_US) >= F.col(ENDS) - F.lit(int(range_us)))
            .withColumn(BUCKET, F.col(BUCKET) + 1)
            .withColumn(HALO, F.lit(True)))
    return df.withColumn(HALO, F.lit(False)).unionByName(halo)


def bucket_window(key: str = "symbol", order: tuple[str, ...] = ("ts", "seq")):
    """The window all bucketed frames use: one key and bucket, series order."""
    return Window.partitionBy(key, BUCKET).orderBy(*order)


def with_positions(df: DataFrame, key: str = "symbol",
                   order: tuple[str, ...] = ("ts", "seq"),
                   pos: str = "_pos", count: str = "_n") -> DataFrame:
    """Add global 1-based positions and the series length per key.

    ``df`` must carry ``_bucket`` (and no halo rows). Per-bucket counts are an
    aggregate; their running sum is a window over the bucket table, one row
    per bucket; the position is that offset plus the row number inside the
    bucket.
    """
    counts = df.groupBy(key, BUCKET).agg(F.count(F.lit(1)).alias("_bn"))
    by_bucket = Window.partitionBy(key).orderBy(BUCKET)
    counts = (counts
              .withColumn("_before", F.coalesce(
                  F.sum("_bn").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .withColumn(count, F.sum("_bn").over(Window.partitionBy(key)))
              .drop("_bn"))
    return (df.join(counts, [key, BUCKET])
            .withColumn(pos, (F.col("_before") + F.row_number().over(
                bucket_window(key, order))).cast("long"))
            .drop("_before"))


#: Rows per chunk of :func:`linear_recurrence`, and the least number of earlier
#: chunks that feed a chunk's carry. Enough chunks are taken for the oldest one
#: to weigh less than 1e-17, so the carry is exact in double precision.
EMA_CHUNK = 1024
EMA_CARRY_CHUNKS = 3


def carry_chunks(decay: float, chunk: int = EMA_CHUNK) -> int:
    shrink = chunk * math.log(decay) if 0 < decay < 1 else -math.inf
    if shrink == -math.inf:
        return EMA_CARRY_CHUNKS
    return max(EMA_CARRY_CHUNKS, math.ceil(math.log(1e-17) / shrink) + 1)


def linear_recurrence(df: DataFrame, value: str, decay: float, out: str,
                      key: str = "symbol", order: tuple[str, ...] = ("ts", "seq"),
                      pos: str = "_pos") -> DataFrame:
    """Exponential moving average ``e1 = x1; ei = (1-d)*xi + d*e(i-1)``.

    See :func:`linear_recurrences`, which computes several in one pass.
    """
    return linear_recurrences(df, [(value, decay, out)], key, order, pos)


def linear_recurrences(df: DataFrame, specs: list[tuple[str, float, str]],
                       key: str = "symbol", order: tuple[str, ...] = ("ts", "seq"),
                       pos: str = "_pos") -> DataFrame:
    """Exponential moving averages ``(value, decay, out)`` over the same series at once.

    ``df`` must carry global positions ``pos`` (from :func:`with_positions`).
    The series is cut into chunks of :data:`EMA_CHUNK` rows. Inside a chunk
    the recurrence is a running sum, ``e_i = d^i * sum_t w_t x_t d^-t``, with
    ``w = 1 - d`` (``1`` for the series' first row, the seed). A chunk's
    value entering from earlier chunks is ``sum_m d^(C(m-1)) L_(k-m)``, where
    ``L`` is a chunk's last running value; it is formed by an aggregate over
    the previous chunks, not by a window over the whole key.
    """
    chunk_size = EMA_CHUNK
    idx = F.col(pos) - 1
    data = (df.withColumn("_chunk", F.floor(idx / chunk_size).cast("long"))
            .withColumn("_i", (idx % chunk_size + 1).cast("int")))
    running = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    for n, (value, decay, _) in enumerate(specs):
        weight = F.when(F.col(pos) == 1, F.lit(1.0)).otherwise(F.lit(1.0 - decay))
        data = data.withColumn(
            f"_local{n}",
            F.pow(F.lit(decay), F.col("_i"))
            * F.sum(weight * F.col(value) * F.pow(F.lit(decay), -F.col("_i"))).over(running))
    lasts = data.groupBy(key, "_chunk").agg(
        *[F.max_by(f"_local{n}", "_i").alias(f"_last{n}") for n in range(len(specs))])
    most = max(carry_chunks(decay) for _, decay, _ in specs)
    shifted = (lasts.withColumn("_m", F.explode(F.sequence(F.lit(1), F.lit(most))))
               .select(key, (F.col("_chunk") + F.col("_m")).alias("_chunk"), "_m",
                       *[f"_last{n}" for n in range(len(specs))]))
    carries = shifted.groupBy(key, "_chunk").agg(
        *[F.sum(F.col(f"_last{n}") * F.pow(F.lit(decay ** chunk_size), F.col("_m") - 1))
          .alias(f"_carry{n}") for n, (_, decay, _) in enumerate(specs)])
    out_df = data.join(carries, [key, "_chunk"], "left")
    for n, (value, decay, out) in enumerate(specs):
        value_at = F.col(f"_local{n}") + F.coalesce(
            F.pow(F.lit(decay), F.col("_i")) * F.col(f"_carry{n}"), F.lit(0.0))
        out_df = out_df.withColumn(out, F.when(F.col(pos) == 1, F.col(value))
                                   .otherwise(value_at))
    helpers = ["_chunk", "_i"] + [f"{p}{n}" for n in range(len(specs))
                                  for p in ("_local", "_carry")]
    return out_df.drop(*helpers)
