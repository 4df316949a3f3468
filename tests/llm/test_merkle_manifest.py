"""The Merkle manifest, held against a plain tree built level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import DOCUMENTS
from tickcast.llm.merkle_manifest import build_manifest, document_leaf, folded_root, verified_documents


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(level: list[str]) -> str:
    while len(level) > 1:
        level = [digest(*level[k:k + 8]) for k in range(0, len(level), 8)]
    return level[0]


def plain_leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def made_up_rows(sizes: dict) -> list[tuple]:
    return [(1000 * k + i, f"Text {i} é" if i % 7 else None, lang, "s" if i % 3 else None, i)
            for k, (lang, size) in enumerate(sizes.items()) for i in range(size)]


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 8, "b": 9, None: 1, "": 2, "ß": 65}, {"a": 513, "b": 512}, {f"t{k}": 1 for k in range(600)}])
def test_roots_and_proofs(spark, sizes):
    rows = made_up_rows(sizes)
    leaves = spark.createDataFrame(rows, DOCUMENTS).repartition(3).select("doc_id", "lang", document_leaf().alias("leaf"))
    manifest = build_manifest(leaves, "lang", "doc_id").withColumn("folded", folded_root(F.col("leaf"), F.col("path")))
    found = manifest.collect()
    subroots = {lang: plain_root([plain_leaf(r) for r in rows if r[2] == lang]) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    root = plain_root([subroots[lang] for lang in order])
    assert {r.doc_id: r.leaf for r in found} == {r[0]: plain_leaf(r) for r in rows}
    assert all(r.subroot == subroots[r.lang] and r.root == r.folded == root for r in found)


def test_altered_document_is_found(spark):
    rows = made_up_rows({"a": 20, "b": 3})
    received = F.when(F.col("doc_id") == 5, "text 5 é").otherwise(F.col("text"))
    leaves = spark.createDataFrame(rows, DOCUMENTS).select(
        "doc_id", "lang", document_leaf().alias("leaf"), document_leaf(received).alias("received"))
    assert [r.doc_id for r in verified_documents(leaves).where("NOT verified").collect()] == [5]


def test_repeated_rows_without_ids_and_empty_table(spark):
    """Also with columns that are named like results."""
    frame = spark.createDataFrame([(None, None, "x", "y")] * 700, "doc_id long, lang string, root string, tree string")
    leaves = frame.withColumn("leaf", F.sha2("root", 256))
    found = build_manifest(leaves, "lang", "doc_id").select("root", "tree").distinct().collect()
    assert [tuple(r) for r in found] == [(plain_root([digest("x")] * 700), "y")]
    assert build_manifest(leaves.limit(0), "lang", "doc_id").count() == 0
