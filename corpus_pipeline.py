"""Prepare a table of documents for training.

``STAGES`` run in order on what the stage before kept: reject poor documents, keep
one of each group of near duplicates, cut benchmark passages, mask personal data,
and pack the tokens into sequences. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.common import load
from tickcast.llm.decontamination import remove_benchmark_text
from tickcast.llm.minhash_dedup import drop_near_duplicates
from tickcast.llm.packing import TOKENIZER_FILE, pack_pieces, tokenized_pieces
from tickcast.llm.personal_data import mask_personal_data
from tickcast.llm.quality import accepted_documents, fit_quality
from tickcast.session import new_work_dir
from tickcast.sources.tables import table_path

#: Documents that share this part of their word runs count as copies.
COPY_SIMILARITY = 0.8


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return accepted_documents(docs, fit_quality(docs, load(spark, sf_dir, "labels", "doc_id", "quality")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, similarity=COPY_SIMILARITY)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    clean = remove_benchmark_text(docs, load(spark, sf_dir, "benchmark", "item_id", "text"))
    return _measured(clean)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(tokenized_pieces(docs.select("doc_id", "text"), tokenizer))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [("quality classifier", reject_poor), ("near duplicates", drop_copies),
          ("benchmark decontamination", cut_benchmarks), ("personal data", mask_people),
          ("best-fit packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a Parquet table."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
