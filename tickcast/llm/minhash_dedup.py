"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's set holds its distinct runs of five words; with fewer words, the
whole sequence is the only one. Hashed shingles fall into 256 buckets, and each
bucket stores the leading zeros and the next ten bits of its smallest hash in 16
bits. Documents with equal sets are one from here on.

Bands of registers, shorter for a lower threshold, put similar documents into common groups, in which
members are compared with leaders, and those still apart with each other. A
comparison of a pair first estimates the Jaccard similarity from the registers, less
the matches expected by chance; what may reach the threshold is then decided on both
full sets. Where many members are apart, their full sets are compared in blocks.
The sizes of two sets and one bit of each register, which travel with the groups, rule
out most pairs before any sketch is looked up.

Documents without words, and null texts, are linked with nothing. Rows without an
id are sketched but never name a component. Repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.common import load, map_batches, small_or_shuffled, tasks_for
from tickcast.llm.components import components_by_leaders
from tickcast.llm.word_hashes import hash_runs, hash_words, letter_table, text_bytes
from tickcast.session import materialize

SIMILARITY = 0.85
SHINGLE_WORDS = 5
WORD_BREAKS = bytes([0x20, *range(0x09, 0x0E)])
BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
#: Chance to share no band that a pair at the threshold may have.
MISSED = 1e-4
#: Standard errors below the threshold at which an estimate rules a pair out.
ESTIMATE_MARGIN = 5
#: Shingles whose places in two blocks of sets are compared at once.
SLICE_SHINGLES = 4_096


def shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """For each row, the sorted hashes of its distinct shingles."""
    table = letter_table(WORD_BREAKS)
    for _, data, ends in text_bytes(batch["text"]):
        words, stops, _ = hash_words(data, ends, table)
        for start, stop in zip(np.append(0, stops[:-1]), stops):
            yield np.unique(hash_runs(words[start:stop], SHINGLE_WORDS))


def registers(shingles: np.ndarray) -> np.ndarray:
    """Per bucket, the leading zeros and next bits of its smallest shingle hash.

    An empty bucket takes the register of the next one that is not.
    """
    buckets = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    rest = (shingles[first] << np.uint64(BUCKET_BITS)) | np.uint64(1 << (BUCKET_BITS - 1))
    mantissa, exponent = np.frexp(rest.astype(np.float64))
    values = ((64 - exponent).astype(np.int64) << MANTISSA_BITS) + (
        (2 * mantissa - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return values[np.searchsorted(buckets[first], np.arange(BUCKETS)) % len(first)].astype("<u2")


def chance_matches(sizes: np.ndarray) -> np.ndarray:
    """Probability per pair of set sizes that registers of different hashes are equal."""
    zeros = np.arange(40)
    rate = sizes[..., None] / BUCKETS
    each = np.exp(-rate * 0.5 ** (zeros + 1)) - np.exp(-rate * 0.5 ** zeros)
    return each.prod(axis=0).sum(axis=-1) / (1 << MANTISSA_BITS)


def estimated_similarity(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard estimates of rows of registers, corrected for chance matches."""
    chance = chance_matches(sizes)
    return ((left == right).mean(axis=1) - chance) / (1 - chance)


def may_reach(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of rows of registers do not rule out the similarity."""
    error = np.sqrt(similarity * (1 - similarity) / np.minimum(sizes.min(axis=0), BUCKETS))
    return estimated_similarity(left, right, sizes) >= similarity - ESTIMATE_MARGIN * error


def low_bits(sketch: np.ndarray) -> list[int]:
    """The lowest bit of each register, packed into whole numbers of 64 bits."""
    return np.packbits(sketch & 1).view("<i8").tolist()


def bits_may_reach(one: Column, other: Column, similarity: float) -> Column:
    """Whether two sets' sizes and low bits do not rule out the similarity.

    Registers of different hashes agree in a bit every other time. Registers that a
    small set repeats count as half as many independent ones as the set has shingles.
    """
    sizes = [one["n"], other["n"]]
    agree = (1 + similarity) / 2
    differ = sum(F.bit_count(one["bits"][k].bitwiseXOR(other["bits"][k])) for k in range(BUCKETS // 64))
    error = F.sqrt(agree * (1 - agree) * 2 / F.least(*sizes, F.lit(BUCKETS)))
    return ((F.least(*sizes) >= similarity * F.greatest(*sizes) - 1e-6)
            & (1 - differ / BUCKETS >= agree - ESTIMATE_MARGIN * error))


def likely_sets(left: pa.Array, right: pa.Array, similarity: float) -> np.ndarray:
    """Which sketches of ``left`` (rows) and ``right`` (columns) do not rule out the similarity."""
    sides = [stacked_registers(side.field("sketch")) for side in (left, right)]
    sizes = [side.field("n_shingles").to_numpy().astype(float) for side in (left, right)]
    return np.array([may_reach(np.broadcast_to(one, sides[1].shape), sides[1],
                               np.stack([np.full(len(right), size), sizes[1]]), similarity)
                     for one, size in zip(sides[0], sizes[0])])


def stacked_registers(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(-1, BUCKETS)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_key, sketch, bits)``; the last three are null for empty sets."""

    def sketched(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, keys, sketches, bits = [], [], [], []
        for shingles in shingle_sets(batch):
            some = len(shingles) > 0
            sizes.append(len(shingles))
            keys.append(int(shingles.sum(dtype=np.uint64).astype(np.int64)) if some else None)
            sketch = registers(shingles) if some else None
            sketches.append(sketch.tobytes() if some else None)
            bits.append(low_bits(sketch) if some else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
             pa.array(sketches, pa.binary()), pa.array(bits, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "sketch", "bits"])

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), sketched,
                       "doc_id bigint, n_shingles bigint, set_key bigint, sketch binary, bits array<bigint>")


def band_registers(similarity: float) -> int:
    """The most registers a band can have for pairs at the similarity to share one."""
    return max((n for n in range(1, BUCKETS + 1) if (1 - similarity ** n) ** (BUCKETS // n) <= MISSED),
               default=1)


def bands(sketches: DataFrame, similarity: float) -> DataFrame:
    """``(band, id)`` for each band of registers of each sketch."""
    count = band_registers(similarity)
    width = 2 * count
    hashed = F.array(*[F.xxhash64(F.lit(k), F.substring("sketch", 1 + width * k, width))
                       for k in range(BUCKETS // count)])
    return sketches.select("id", F.explode(hashed).alias("band"))


def full_sets(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """``(id, set)``: the shingle sets of the documents with these ids, as bytes."""

    def sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = pa.array([s.tobytes() for s in shingle_sets(batch)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["id", "set"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    texts = texts.join(small_or_shuffled(ids.withColumnRenamed("id", "doc_id")), "doc_id", "left_semi")
    return materialize(map_batches(texts, sets, "id bigint, set binary"))


def reaches(shared: np.ndarray, union: np.ndarray, similarity: float) -> np.ndarray:
    return round(100 * similarity) * union <= 100 * shared


def similar_sets(left: pa.Array, right: pa.Array, similarity: float) -> np.ndarray:
    """Which sets of ``left`` (rows) and ``right`` (columns) reach the similarity.

    Shared shingles are counted by products of slices of the incidence matrices.
    """
    sides = [[np.frombuffer(s.as_buffer(), np.uint64) for s in side] for side in (left, right)]
    sizes = [np.array([len(s) for s in side]) for side in sides]
    merged = [np.concatenate(side) for side in sides]
    both = np.intersect1d(*merged)
    owners = [np.repeat(np.arange(len(s)), s) for s in sizes]
    places = [np.searchsorted(both, m) for m in merged]
    known = [np.append(both, 0)[at] == m for at, m in zip(places, merged)]
    cells = [(at[k], owner[k]) for at, k, owner in zip(places, known, owners)]
    cells = [(at[order], owner[order]) for at, owner in cells for order in [np.argsort(at, kind="stable")]]
    shared = np.zeros((len(left), len(right)))
    for low in range(0, len(both), SLICE_SHINGLES):
        parts = []
        for (at, owner), side in zip(cells, sides):
            begin, end = np.searchsorted(at, [low, low + SLICE_SHINGLES])
            part = np.zeros((len(side), SLICE_SHINGLES), np.float32)
            part[owner[begin:end], at[begin:end] - low] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    return reaches(shared, sizes[0][:, None] + sizes[1] - shared, similarity)


def verified_links(pairs: DataFrame, sketches: DataFrame, documents: DataFrame,
                   similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""

    def likely(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not batch.num_rows:
            return
        sizes = np.stack([batch["n_a"].to_numpy(), batch["n_b"].to_numpy()]).astype(float)
        keep = may_reach(*[stacked_registers(batch[c]) for c in ("sketch_a", "sketch_b")], sizes, similarity)
        yield batch.select(["a", "b"]).filter(pa.array(keep))

    def similar(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keep = []
        for left, right in zip(batch["set_a"], batch["set_b"]):
            left, right = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
            shared = len(np.intersect1d(left, right, assume_unique=True))
            union = len(left) + len(right) - shared
            keep.append(reaches(shared, union, similarity))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def with_side(df: DataFrame, side: str, table: DataFrame, *columns: str) -> DataFrame:
        renamed = table.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])
        return df.join(renamed, side).coalesce(tasks)

    pairs = materialize(pairs)
    tasks = tasks_for(pairs.count(), rows_a_task=5_000)
    sized = sketches.withColumnRenamed("n_shingles", "n")
    pairs = with_side(with_side(pairs, "a", sized, "n", "sketch"), "b", sized, "n", "sketch")
    pairs = pairs.where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-6)
    pairs = materialize(map_batches(pairs, likely, "a bigint, b bigint"))
    if pairs.isEmpty():
        return pairs
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), documents)
    pairs = with_side(with_side(pairs, "a", sets, "set"), "b", sets, "set")
    return map_batches(pairs, similar, "a bigint, b bigint").distinct().coalesce(tasks)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per document.

    ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    document that has it.
    """
    sketches = materialize(sketch_documents(documents))
    distinct = materialize(
        sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key", "n_shingles")
        .agg(F.min(F.struct("doc_id", "sketch", "bits")).alias("first"))
        .select("set_key", "n_shingles", "first.sketch", "first.bits", F.col("first.doc_id").alias("id")))
    components = components_by_leaders(
        bands(distinct, similarity), lambda pairs: verified_links(pairs, distinct, documents, similarity),
        lambda ids: full_sets(ids, documents).dropDuplicates(["id"]).withColumnRenamed("set", "item"),
        lambda left, right: similar_sets(left, right, similarity),
        (lambda ids: distinct.join(ids, "id").select("id", F.struct("sketch", "n_shingles").alias("item")),
         lambda left, right: likely_sets(left, right, similarity)),
        (distinct.groupBy("id").agg(F.when(F.count("*") == 1, F.first(F.struct(
            F.col("n_shingles").alias("n"), "bits"))).alias("trait")),
         lambda one, other: F.coalesce(bits_may_reach(one, other, similarity), F.lit(True))))
    classes = (distinct.join(components, "id", "left")
               .select("set_key", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
    named = sketches.drop("sketch", "bits").join(classes, ["set_key", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, as it is.

    Rows that share an id count as documents of their own where their texts differ;
    of rows with equal id and text, one stays. Documents without an id all stay.
    """
    longest = max(documents.columns, key=len)
    key, shared = f"{longest}_key", f"{longest}_shared"
    repeated = materialize(documents.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"))
                           .where("n > 1").select("doc_id"))
    keyed = documents.withColumn(key, F.col("doc_id").cast("long"))
    if not repeated.isEmpty():
        hashed = F.xxhash64("text")
        differing = (documents.join(small_or_shuffled(repeated), "doc_id", "left_semi").groupBy("doc_id")
                     .agg((F.min(hashed) < F.max(hashed)).alias(shared)).where(F.col(shared)))
        keyed = keyed.join(small_or_shuffled(differing), "doc_id", "left").withColumn(
            key, F.when(F.col(shared), F.xxhash64("doc_id", "text")).otherwise(F.col(key)))
    ids = materialize(near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), similarity)
                      .where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias(key))
                      .agg(F.max("kept").alias("kept"), F.count("*").alias("copies")))
    left = keyed.join(small_or_shuffled(ids.where("NOT kept").select(key)), key, "left_anti")
    copied = small_or_shuffled(ids.where("kept AND copies > 1").select(key))
    if copied.isEmpty():
        return left.select(*documents.columns)
    single = left.join(copied, key, "left_semi").dropDuplicates([key])
    return left.join(copied, key, "left_anti").unionByName(single).select(*documents.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate classes of all documents."""
    return near_duplicates(load(spark, tables_dir, "documents", "doc_id", "text"))
