"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.helpers import documents
from tickcast.llm.minhash_dedup import band_registers


def test_copies_at_the_lowest_similarity_go(spark):
    """The texts share 82 of their 100 word runs; the third is another text."""
    texts = {1: " ".join(f"w{k}" for k in range(95)), 2: " ".join(f"w{k}" for k in range(9, 104)),
             3: " ".join(f"v{k}" for k in range(95))}
    left = corpus_pipeline.drop_copies(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
    assert (band_registers(0.85), band_registers(0.8)) == (8, 6)


def test_stages_filter_and_pack(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    left = packed.select("doc_id").distinct()
    assert 0.5 * docs.count() < left.count() < docs.count()
    assert left.join(docs, "doc_id", "left_anti").isEmpty()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").isEmpty()


def test_stages_take_an_empty_table(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs, folder).count() == 0
