"""Benchmark decontamination: find and remove test items that occur in documents.

Every benchmark item is turned into windows of ``WINDOW`` consecutive words (a
shorter item is one window). Documents hash each of their own word windows and
probe the benchmark's hashes with a broadcast hash join; a hit counts only after
its words have been compared. Everything is built from DataFrame functions.

Null and empty texts have no words and no hits. Repeated documents get equal
results. Items without an id still mark words but are not listed. An empty
benchmark marks nothing. Other columns of the documents are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.common import BROADCAST_MAX_ROWS, ascii_lower, load, small_or_shuffled
from tickcast.session import materialize

WINDOW = 10
#: What stands between words: ASCII other than digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PIECE = f"[^{BREAKS[1:-2]}]+[{BREAKS[1:-2]}]*"
#: A document of which benchmark text makes up more than this share is dropped.
MAX_HIT_SHARE = 0.5


def words_of(text: Column) -> Column:
    """The words of a text as written; an empty array without any."""
    return F.coalesce(F.array_remove(F.split(text, BREAKS), ""),
                      F.array().cast("array<string>"))


def with_window_hashes(df: DataFrame, words: str, size: int) -> DataFrame:
    """Add ``window_hashes``: at each word, a hash of the ``size`` words from there.

    Word hashes are combined over spans of 1, 2, 4, ... words, so a window costs
    a few steps whatever its size. The last words, with fewer than ``size`` left,
    get null. Case is ignored for all alphabets, so the hash finds every window
    that is equal once A-Z are lower-cased, and comparing the words decides.
    """
    df = df.withColumn("_span", F.transform(words, lambda w: F.xxhash64(F.lower(w))))
    covered, span = 0, 1
    while True:
        if size & span:
            df = df.withColumn("_window", _joined("_window", "_span", covered)
                               if covered else F.col("_span"))
            covered += span
        span *= 2
        if span > size:
            return df.withColumnRenamed("_window", "window_hashes").drop("_span")
        df = df.withColumn("_span", _joined("_span", "_span", span // 2))


def _joined(left: str, right: str, after: int) -> Column:
    """Hashes of the left spans continued by the right spans ``after`` words later."""
    return F.zip_with(left, F.slice(right, after + 1, F.greatest(F.size(right), F.lit(1))),
                      lambda a, b: a.bitwiseXOR(F.shiftleft(b, after % 13)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(gram, size, items)``: each distinct window and the ids it comes from."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             words_of(ascii_lower(F.col("text"))).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(window))
    grams = words.select("item", size.alias("size"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.slice("w", i, size))).alias("gram"))
    return grams.groupBy("gram", "size").agg(F.collect_set("item").alias("items"))


def window_hits(documents: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """``(text_key, at, size, gram, items)``: windows of ``size`` words whose hash occurs.

    The leading 16 bits of the benchmark's hashes (65,536 values at most) stand in
    the plan and sort out most positions before the rest meet the hash join.
    """
    windows = (with_window_hashes(windows.where(F.col("size") == size), "gram", size)
               .withColumn("hash", F.col("window_hashes")[0]).drop("window_hashes"))
    leads = windows.select(F.shiftrightunsigned("hash", 48).alias("lead")).distinct().collect()
    leads = ",".join(f"{row['lead']}L" for row in leads)
    hashed = with_window_hashes(
        documents.where(F.col("text").isNotNull())
        .select(F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("_words")),
        "_words", size)
    likely = F.expr("array_compact(transform(window_hashes, (h, i) -> CASE WHEN "
                    f"shiftrightunsigned(h, 48) IN ({leads}) THEN struct(i + 1 AS at, h AS hash) END))")
    return (hashed.select("text_key", F.explode(likely).alias("p")).select("text_key", "p.*")
            .join(F.broadcast(windows) if windows.count() <= BROADCAST_MAX_ROWS else windows, "hash").drop("hash"))


def mark_benchmark_text(documents: DataFrame, benchmark: DataFrame,
                        window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions from 1, ascending) and ``hit_items``."""
    windows = materialize(benchmark_windows(benchmark, window))
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    marked = documents.withColumn("_words", words_of(F.col("text")))
    if not sizes:
        return (marked.withColumn("n_words", F.size("_words").cast("long"))
                .withColumn("hit_words", F.array().cast("array<int>"))
                .withColumn("hit_items", F.array().cast("array<string>")).drop("_words"))
    found = reduce(DataFrame.unionByName, [window_hits(documents, windows, n) for n in sizes])
    found = small_or_shuffled(found.groupBy(F.col("text_key").alias("_text_key")).agg(
        F.collect_set(F.struct("at", "size", "gram", "items")).alias("_hits")), max_rows=10_000)
    marked = marked.join(found, F.xxhash64("text") == F.col("_text_key"), "left")
    verified = F.filter("_hits", lambda h: F.transform(
        F.slice("_words", h["at"], h["size"]), ascii_lower) == h["gram"])
    none = F.array().cast(found.schema["_hits"].dataType)
    return (marked.withColumn("_hits", F.coalesce(verified, none))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("hit_words", F.array_sort(F.array_distinct(F.flatten(F.transform(
                "_hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1))))))
            .withColumn("hit_items", F.array_sort(F.array_distinct(F.flatten(
                F.transform("_hits", lambda h: h["items"])))))
            .drop("_words", "_text_key", "_hits"))


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                          max_hit_share: float = MAX_HIT_SHARE) -> DataFrame:
    """The documents without benchmark passages.

    Hit words are cut out with what follows them up to the next word. Documents
    of which more than ``max_hit_share`` is hit are dropped; all others keep
    their columns, and those without hits their exact text.
    """
    whole = documents.select(F.struct("*").alias("document"), "text")
    marked = mark_benchmark_text(whole, benchmark, window)
    pieces = F.regexp_extract_all("text", F.lit(PIECE), F.lit(0))
    lead = F.regexp_extract("text", f"^[{BREAKS[1:-2]}]*", 0)
    hit = F.map_from_arrays("hit_words", F.transform("hit_words", lambda _: F.lit(True)))
    rest = F.filter(F.transform(pieces, lambda p, i: F.when(hit[i + 1].isNull(), p)),
                    lambda p: p.isNotNull())
    text = F.when(F.size("hit_words") == 0, F.col("text")).otherwise(
        F.concat(lead, F.array_join(rest, "")))
    clean = marked.where(F.size("hit_words") <= max_hit_share * F.col("n_words"))
    clean = clean.select("document", text.alias("_clean")).select("document.*", "_clean")
    return clean.withColumn("text", F.col("_clean")).drop("_clean")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they come from."""
    marked = mark_benchmark_text(load(spark, tables_dir, "documents", "doc_id", "text"),
                                 load(spark, tables_dir, "benchmark", "item_id", "text"))
    return marked.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
