"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Every row has a leaf digest over its columns. The leaves of a tree, in order, are
hashed eight at a time until one digest is left; the trees' digests, in the order of
their names, are hashed the same way to the root.

A level is kept as one string of hex digests of fixed width. An aligned block of 512
digests hashes three levels by taking substrings, and what flanks a digest in its
run of eight is its part of the proof. The blocks' own digests are the next, 512 times
smaller table, which is treated alike until every tree is one digest. So no task holds
more than a block, whatever the size of a tree.

Null values have a leaf value of their own. Repeated rows are leaves like any others.
Rows without a tree name form the first tree. An empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.session import materialize

#: Digests hashed into one, characters of a digest, and levels hashed within a block.
FANOUT, DIGEST, LEVELS = 8, 64, 3
BLOCK = FANOUT ** LEVELS
#: Places of a partition's rows in ``monotonically_increasing_id``.
PARTITION_ROWS = 1 << 33

#: The columns of a document's leaf, in order.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values: each its length in bytes, a colon and itself; nulls are ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def tree_name(value: Column) -> Column:
    """A name that sorts like the value, with nulls first and apart from empty values."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are range-partitioned by ``order``, which starts with the tree, so a large
    tree spreads over many tasks; only counts per tree and partition are summed up.
    """
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_at", F.monotonically_increasing_id()))
    part = F.floor(F.col("_at") / PARTITION_ROWS)
    counts = placed.groupBy("tree", part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    counts = counts.select(
        "tree", "_part", F.sum("_n").over(tree).alias("size"),
        (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return (placed.withColumn("_part", part).join(materialize(counts), ["tree", "_part"])
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def _parents(level: Column) -> Column:
    """The next level: a digest of every run of eight digests, the last run being shorter."""
    width = FANOUT * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda k: F.sha2(F.substring(level, k * width + 1, F.lit(width)), 256)), "")


def _siblings(level: Column, at: Column) -> Column:
    """What stands before and after digest ``at`` in its run of eight."""
    within = at % FANOUT
    return F.struct(
        F.substring(level, (at - within) * DIGEST + 1, within * DIGEST).alias("before"),
        F.substring(level, (at + 1) * DIGEST + 1, (FANOUT - 1 - within) * DIGEST).alias("after"))


def _hashed_blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes (tree, place, size, digest, row)`` with their levels and top digest.

    A tree of several blocks goes up three levels in each; the last block of a tree
    goes up until one digest is left.
    """
    block = F.floor(F.col("place") / BLOCK)
    blocks = nodes.groupBy("tree", "size", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
    height = F.when(F.col("size") > BLOCK, LEVELS)
    for levels in reversed(range(LEVELS + 1)):
        height = height.when(F.col("size") > FANOUT ** (levels - 1) if levels else F.lit(True), levels)
    blocks = blocks.withColumn("height", height).withColumn("level0", F.array_join("nodes.digest", ""))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("height") > k, _parents(F.col(f"level{k}"))))
    return blocks.withColumn("digest", F.coalesce(*[f"level{k}" for k in reversed(range(LEVELS + 1))]))


def hash_trees(nodes: DataFrame) -> DataFrame:
    """The blocks of all ``nodes (tree, place, size, digest, row)``, each with its way up.

    ``top`` is the last digest of the block's tree, and ``above`` the siblings on the
    way from the block to it. ``row`` is any column, which ``node_paths`` gives back.
    """
    blocks = materialize(_hashed_blocks(nodes))
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        nothing = F.expr("CAST(array() AS array<struct<before:string,after:string>>)")
        return blocks.withColumns({"top": F.col("digest"), "above": nothing})
    upper = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                          "digest", F.col("block").alias("row"))
    upper = node_paths(hash_trees(upper)).select("tree", F.col("row").alias("block"), "top",
                                                 F.col("path").alias("above"))
    return blocks.join(upper, ["tree", "block"])


def node_paths(blocks: DataFrame, *columns: str) -> DataFrame:
    """``(tree, top, row, path)`` for every node of the blocks, and these columns of its block."""
    def with_path(node: Column, at: Column) -> Column:
        steps = F.array(*[_siblings(F.col(f"level{k}"), F.floor(at / FANOUT ** k).cast("int"))
                          for k in range(LEVELS)])
        return F.struct(node["row"].alias("row"), F.slice(steps, F.lit(1), F.col("height")).alias("within"))

    return (blocks.select("tree", "top", "above", *columns, F.inline(F.transform("nodes", with_path)))
            .select("tree", "top", "row", *columns, F.concat("within", "above").alias("path")))


def build_manifest(leaves: DataFrame, tree: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with a ``leaf`` digest.

    ``tree`` names the column that parts the rows into trees, and ``order`` the one
    that sorts a tree; ties are sorted by leaf. All columns of ``leaves`` travel
    along, so they should be small; those named like a result are replaced. Rows
    are stored before they are sorted, so texts are read and hashed once.
    """
    rows = materialize(leaves.select(tree_name(F.col(tree)).alias("tree"), F.col(order).alias("order"),
                                     F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("row")))
    blocks = hash_trees(numbered(rows, ["tree", "order", "digest"]))
    tops = blocks.groupBy("tree").agg(F.first("top").alias("digest"))
    tops = tops.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest")
    roots = node_paths(hash_trees(numbered(tops, ["tree", "row"]))).select(
        F.col("row").alias("tree"), F.col("top").alias("root"), F.col("path").alias("to_root"))
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c not in ("subroot", "root", "path")]
    return node_paths(blocks.join(roots, "tree"), "root", "to_root").select(
        *kept, F.col("top").alias("subroot"), "root", F.concat("path", "to_root").alias("path"))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to when hashed with the siblings of its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a path, lowest level first, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def document_leaf(text: Column | str = "text") -> Column:
    """The leaf of a document, or of what it would be with another text."""
    return leaf_digest(*[F.col(c) for c in DOCUMENT_FIELDS if c != "text"],
                       F.col(text) if isinstance(text, str) else text)


def verified_documents(leaves: DataFrame) -> DataFrame:
    """Hold received documents against the manifest of the original ones.

    ``leaves`` has ``doc_id``, ``lang``, the original ``leaf`` and the ``received``
    one. The result has a row per document with its digests, the root that the
    received leaf leads to, and whether that is the dataset's root.
    """
    manifest = build_manifest(leaves, "lang", "doc_id")
    folded = folded_root(F.col("received"), F.col("path"))
    return manifest.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                           folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
