"""Toxicity scores that do not move when a text names another group of people.

A logistic model over words and word beginnings learns from labelled documents.
Identity terms in their texts are swapped for terms of another group; how much
the swap changes a document's score is squared and added to the loss, so a
neutral mention of a group does not count as toxic.

Null and empty texts get the score of a text without known features. Repeated
labels of one document count once. Without any labels every score is 0.5.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.llm.common import in_fold, load, map_batches, prepare_workers, small_or_shuffled
from tickcast.llm.linear_text import (Logistic, fit_logistic, labelled_sample, presence,
                                      probability, telling_features, word_features)

#: Labelled documents per class that the model is fitted on.
FIT_PER_CLASS = 5_000
FEATURES = 1_000
SWAP_PENALTY = 10.0
FOLDS, HELD_OUT = 5, 0

#: Terms that name groups of people, by kind; a term is swapped within its kind.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["frauen", "männer"], ["femmes", "hommes"], ["mujeres", "hombres"],
]
NEXT_TERM = {term: kind[(k + 1) % len(kind)] for kind in IDENTITY_TERMS for k, term in enumerate(kind)}
TERM = re.compile(r"\b(" + "|".join(NEXT_TERM) + r")\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """The text with each identity term replaced by the next of its kind."""
    return TERM.sub(lambda m: NEXT_TERM[m[0].lower()], text)


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 per_class: int = FIT_PER_CLASS) -> tuple[np.ndarray, Logistic]:
    """Features and model from up to ``per_class`` labelled documents of each class."""
    sample = small_or_shuffled(labelled_sample(labels, "toxic", per_class))

    def features(batch: pa.RecordBatch):
        texts = batch["text"].fill_null("")
        swapped = [swap_identities(t) if TERM.search(t) else t for t in texts.to_pylist()]
        columns = [pa.array([f.tobytes() for f in word_features(column)], pa.binary())
                   for column in (texts, pa.array(swapped, pa.string()))]
        changed = [b if a != b else None for a, b in zip(*(c.to_pylist() for c in columns))]
        yield pa.RecordBatch.from_arrays(
            [batch["label"], batch["weight"], columns[0], pa.array(changed, pa.binary())],
            ["label", "weight", "features", "swapped"])

    rows = map_batches(
        documents.select("doc_id", "text").join(sample, "doc_id").select("text", "label", "weight"),
        features, "label int, weight double, features binary, swapped binary").toArrow()
    found = [np.frombuffer(f, np.uint32) for f in rows["features"].to_pylist()]
    labels = rows["label"].to_numpy().astype(int)
    chosen = telling_features(found, labels, FEATURES) if found else np.empty(0, np.uint32)
    if not len(chosen):
        share = np.average(labels, weights=rows["weight"].to_numpy()) if found else 0.5
        share = float(np.clip(share, 1e-6, 1 - 1e-6))
        return np.zeros(1, np.uint32), Logistic(np.zeros(1), float(np.log(share / (1 - share))))
    matrix = presence(found, chosen)
    swaps = [(k, np.frombuffer(s, np.uint32)) for k, s in enumerate(rows["swapped"].to_pylist())
             if s is not None]
    changes = presence([s for _, s in swaps], chosen) - matrix[[k for k, _ in swaps]] if swaps else None
    return chosen, fit_logistic(matrix, labels, rows["weight"].to_numpy(), changes=changes,
                                change_penalty=SWAP_PENALTY)


def score_toxicity(documents: DataFrame, features: np.ndarray, model: Logistic) -> DataFrame:
    """Add ``score``, the probability that the text is toxic."""
    prepare_workers(documents.sparkSession)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        sums = [model.weights[np.searchsorted(features, found)].sum()
                for found in word_features(texts, keep=features)]
        return pa.array(probability(np.array(sums) + model.intercept))

    return documents.withColumn("score", score("text"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; labels of the held-out fold are not learned from."""
    documents = load(spark, tables_dir, "documents", "doc_id", "text")
    labels = load(spark, tables_dir, "labels", "doc_id", "toxic")
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    features, model = fit_toxicity(documents, labels.where(~held_out))
    scored = score_toxicity(documents, features, model).select("doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
