"""Near-duplicate vectors by lattice hashing, confirmed by cosine.

In each of several tables, a unit vector is projected at random onto two spaces of
eight dimensions, and each projection is decoded to the nearest point of the E8
lattice; both points together are its home cell. It also enters the neighbouring
cells that one projection reaches through the other half of the lattice. Vectors
that share a cell are compared with the cell's leaders, and those still apart with
each other, which gives components.
Every link joins two vectors of one component, so exact link counts come from
blocks of vectors within it; a large component is spread over many block pairs.

Vectors are compared only if their labels are equal and not null. Null and zero
vectors, and those with null or non-finite parts or without an id, are linked with
nothing. Equal vectors are compared once and counted by number. Rows that share an id
are vectors of their own, each with its own links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.common import load, map_batches
from tickcast.llm.components import components_by_leaders
from tickcast.llm.word_hashes import RUN_FACTORS, mixed
from tickcast.session import materialize

SIMILARITY = 0.93
TABLES = 24
#: Projections a table combines, and their scale: larger cells find more and compare more.
PROJECTIONS = 2
SCALE = 5.0
BLOCK_VECTORS = 1_000


def nearest_in_half(points: np.ndarray, shift: float) -> np.ndarray:
    """The nearest points with whole (or half) coordinates whose sum is even."""
    moved = points - shift
    nearest = np.round(moved)
    error = moved - nearest
    odd = np.flatnonzero(nearest.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    nearest[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return nearest + shift


def lattice_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, and the nearest of the lattice's other half."""
    halves = [nearest_in_half(points, shift) for shift in (0.0, 0.5)]
    first = np.less_equal(*[((points - h) ** 2).sum(axis=1) for h in halves])[:, None]
    return np.where(first, *halves), np.where(first, *halves[::-1])


def cell_keys(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Per vector (rows), the keys of its home and neighbouring cells in all tables."""
    size = vectors.shape[1]
    projections = np.random.default_rng(size).normal(size=(TABLES, PROJECTIONS, size, 8))
    projections *= SCALE / np.sqrt(size)
    label = mixed(labels.astype(np.uint64) + np.uint64(size << 32))
    factors = RUN_FACTORS[:8 * PROJECTIONS].reshape(PROJECTIONS, 8)
    keys = []
    for table, spaces in enumerate(projections):
        sums = np.array([[((2 * p).astype(np.int64).astype(np.uint64) * factors[k]).sum(axis=1)
                          for p in lattice_points(vectors @ space)] for k, space in enumerate(spaces)])
        home = sums[:, 0].sum(axis=0)
        cells = [home, *[home - sums[k, 0] + sums[k, 1] for k in range(PROJECTIONS)]]
        keys += [mixed(cell + label + np.uint64(table)) for cell in cells]
    return np.stack(keys, axis=1).astype(np.int64)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1. A power of two brings them near 1 first, so no square overflows."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    vectors = np.ldexp(vectors, -exponent)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def stacked(column: pa.Array) -> np.ndarray:
    """Vectors of one size, stored as the bytes of doubles, as unit rows."""
    return unit(np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1))


def comparable_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` of all rows; the vector is bytes, or null if it can have no links."""

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoded = []
        for values in batch["embedding"]:
            found = None
            if values.is_valid and not values.values.null_count:
                vector = values.values.to_numpy().astype(float) + 0.0
                found = vector.tobytes() if vector.any() and np.isfinite(vector).all() else None
            encoded.append(found)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(encoded, pa.binary())],
                                         ["vec_id", "label", "vector"])

    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.when(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.col("embedding")).alias("embedding"))
    return map_batches(rows, encode, "vec_id bigint, label bigint, vector binary")


def lattice_cells(vectors: DataFrame) -> DataFrame:
    """``(band, id)``: the cells each vector enters."""

    def cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(v.as_buffer()) for v in batch["vector"]])
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            keys = cell_keys(stacked(rows["vector"]), rows["label"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(rows["id"].to_numpy(), keys.shape[1]))],
                ["band", "id"])

    return map_batches(vectors.select("id", "label", "vector"), cells,
                       "band bigint, id bigint").distinct()


def similar_pairs(pairs: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose cosine reaches the similarity."""

    def similar(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keep = [unit(np.frombuffer(a.as_buffer())) @ unit(np.frombuffer(b.as_buffer())) >= similarity
                for a, b in zip(batch["vector_a"], batch["vector_b"])]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(vectors.select(F.col("id").alias(side),
                                          F.col("vector").alias(f"vector_{side}")), side)
    return map_batches(pairs, similar, "a bigint, b bigint")


def link_counts(vectors: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """``(id, others)``: for vectors in components, the rows behind the vectors linked with them."""
    sizes = components.groupBy("component_id").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = (components.join(sizes, "component_id").join(vectors.select("id", "vector", "copies"), "id")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component_id", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"), "block", "id", "vector", "copies"))

    def count(rows: pa.Table) -> pa.Table:
        left, right = (rows.filter(pa.array(rows["block"].to_numpy() == rows[side][0].as_py()))
                       for side in ("low", "high"))
        if not len(left) or not len(right):
            return pa.table({"id": pa.array([], pa.int64()), "others": pa.array([], pa.int64())})
        linked = stacked(left["vector"].combine_chunks()) @ stacked(right["vector"].combine_chunks()).T
        linked = linked >= similarity
        same = rows["low"][0] == rows["high"][0]
        if same:
            np.fill_diagonal(linked, False)
        ids, others = [left["id"].to_numpy()], [linked @ right["copies"].to_numpy()]
        if not same:
            ids.append(right["id"].to_numpy())
            others.append(left["copies"].to_numpy() @ linked)
        return pa.table({"id": np.concatenate(ids), "others": np.concatenate(others)})

    counts = placed.groupBy("component_id", "low", "high").applyInArrow(count, "id bigint, others bigint")
    return counts.groupBy("id").agg(F.sum("others").alias("others"))


def similar_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    ``component_id`` is the smallest id that links reach; ``kept`` marks its vector.
    """
    rows = materialize(comparable_vectors(embeddings))
    vectors = materialize(rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()))
    components = materialize(components_by_leaders(
        lattice_cells(vectors), lambda pairs: similar_pairs(pairs, vectors, similarity),
        lambda ids: vectors.join(ids, "id").select("id", F.col("vector").alias("item")),
        lambda left, right: stacked(left) @ stacked(right).T >= similarity))
    smallest = (components.join(vectors.select("id", "first_id"), "id").groupBy("component_id")
                .agg(F.min("first_id").alias("smallest")))
    classes = (vectors.join(components.join(smallest, "component_id"), "id", "left")
               .join(link_counts(vectors, components, similarity), "id", "left")
               .select("label", "vector", F.coalesce("smallest", "first_id").alias("component_id"),
                       (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
               .where("n_links > 0"))
    named = rows.join(classes, ["label", "vector"], "left")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def similar_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(load(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))
