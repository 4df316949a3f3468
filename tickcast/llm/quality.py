"""Document quality by co-training two views: the text's content and the page's metadata.

The content view sees words; the metadata view sees a document's shape and origin:
length, lines, share of letters, capitals, signs and distinct words, language and
source. Both classifiers start from the labelled documents. In each round, either
one labels the documents of an unlabelled pool that it is sure of, and these join
the other's examples. At the end, each view's scores are calibrated on labelled
documents that it was not fitted on, and the calibrated views are combined.

Null texts count as empty; null languages and sources are a value of their own.
Without labels of both classes every score is 0.5. Repeated labels of one
document count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.llm.common import load, map_batches, prepare_workers, small_or_shuffled
from tickcast.llm.linear_text import (Logistic, fit_logistic, labelled_sample, presence,
                                      telling_features, word_features)
from tickcast.llm.minhash_dedup import WORD_BREAKS
from tickcast.llm.word_hashes import hash_words, letter_table, mixed, text_bytes

#: Labelled documents per class, and unlabelled documents, that the views learn from.
FIT_PER_CLASS = 2_000
POOL = 2_000
ROUNDS = 3
#: A pseudo-label needs this probability.
CONFIDENT = 0.95
FEATURES = 300
#: Documents below this score are rejected.
ACCEPTED = 0.5
ORIGIN_SLOTS = 32


def shape(texts: pa.Array) -> np.ndarray:
    """Per text: log length, words a line, shares of letters, capitals, signs and
    spaces, bytes a word, and how often a word repeats the one before or any other."""
    table = letter_table(WORD_BREAKS)
    kinds = np.zeros((256, 4), bool)
    for k, test in enumerate([str.isalpha, str.isupper, lambda c: c.isprintable() and not c.isalnum()
                              and c not in " .,", str.isspace]):
        kinds[:128, k] = [test(chr(b)) for b in range(128)]
    kinds[128:, 0] = True
    rows = []
    for _, data, ends in text_bytes(texts):
        words, stops, sizes = hash_words(data, ends, table)
        begin, first = 0, 0
        for end, last in zip(ends, stops):
            part, own = data[begin:end], words[first:last]
            length, count = max(len(part), 1), max(len(own), 1)
            tally = np.bincount(part, minlength=256)
            rows.append([np.log1p(len(part)), np.log1p(count / (tally[10] + 1)), *(tally @ kinds / length),
                         np.log1p(sizes[first:last].sum() / count),
                         (own[1:] == own[:-1]).sum() / count,
                         1 - len(np.unique(own)) / count])
            begin, first = end, last
    return np.array(rows).reshape(-1, 9)


def metadata_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Shape columns with their squares, then hashed slots for language and source."""
    numbers = shape(batch["text"])
    slots = np.zeros((len(numbers), 2 * ORIGIN_SLOTS))
    for k, column in enumerate(("lang", "source")):
        values = batch[column].fill_null("").to_pylist()
        hashed = [int.from_bytes(blake2b(v.encode(), digest_size=8).digest(), "big") for v in values]
        slots[np.arange(len(values)), k * ORIGIN_SLOTS
              + (mixed(np.array(hashed, np.uint64)) % np.uint64(ORIGIN_SLOTS)).astype(int)] = 1
    return np.hstack([numbers, numbers ** 2, slots])


@dataclass
class QualityModel:
    """Both views' models, what they look at, and the model that combines their logits."""

    features: np.ndarray
    content: Logistic
    centre: np.ndarray
    scale: np.ndarray
    metadata: Logistic
    combined: Logistic

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        words = [self.content.weights[np.searchsorted(self.features, found)].sum()
                 for found in word_features(batch["text"], keep=self.features)]
        shapes = (metadata_matrix(batch) - self.centre) / self.scale
        return self.combined.score(clipped(np.array(words) + self.content.intercept,
                                           shapes @ self.metadata.weights + self.metadata.intercept))


def clipped(*logits: np.ndarray) -> np.ndarray:
    return np.clip(np.column_stack(logits), -8, 8)


def co_train(views: list[np.ndarray], labels: np.ndarray, rounds: int = ROUNDS,
             weights: np.ndarray | None = None) -> list[Logistic]:
    """Fit one model per view; ``labels`` are -1 for the unlabelled rows of the pool."""
    weights = np.ones(len(labels)) if weights is None else weights
    known = [labels.copy() for _ in views]
    for turn in range(rounds + 1):
        models = [fit_logistic(view[own >= 0], own[own >= 0], weights[own >= 0])
                  for view, own in zip(views, known)]
        if turn == rounds:
            return models
        for k, model in enumerate(models):
            scores = model.score(views[k])
            other = known[1 - k]
            other[(labels < 0) & (scores >= CONFIDENT)] = 1
            other[(labels < 0) & (scores <= 1 - CONFIDENT)] = 0


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = FIT_PER_CLASS,
                pool: int = POOL) -> QualityModel | None:
    """Co-train on up to ``per_class`` labelled documents of each class and ``pool`` others."""
    sample = labelled_sample(labels, "quality", per_class)
    others = (documents.select("doc_id").where("doc_id IS NOT NULL")
              .join(labels.select("doc_id"), "doc_id", "left_anti")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(pool)
              .select("doc_id", F.lit(-1).alias("label"), F.lit(1.0).alias("weight")))
    chosen = small_or_shuffled(sample.unionByName(others))

    def features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [batch["label"], batch["weight"],
             pa.array([f.tobytes() for f in word_features(batch["text"])], pa.binary()),
             pa.array([row.tobytes() for row in metadata_matrix(batch)], pa.binary())],
            ["label", "weight", "words", "metadata"])

    rows = map_batches(documents.join(chosen, "doc_id").select("text", "lang", "source", "label", "weight"),
                       features, "label int, weight double, words binary, metadata binary").toArrow()
    labels = rows["label"].to_numpy().astype(int)
    if not {0, 1} <= set(labels):
        return None
    weights = rows["weight"].to_numpy()
    words = [np.frombuffer(f, np.uint32) for f in rows["words"].to_pylist()]
    known = labels >= 0
    chosen = telling_features([w for w, k in zip(words, known) if k], labels[known], FEATURES)
    chosen = chosen if len(chosen) else np.zeros(1, np.uint32)
    shapes = np.array([np.frombuffer(m) for m in rows["metadata"].to_pylist()])
    centre, scale = shapes.mean(axis=0), shapes.std(axis=0) + 1e-3
    views = [presence(words, chosen), (shapes - centre) / scale]
    # A third of the labelled rows is kept from the models that calibrate.
    kept = known & (np.arange(len(labels)) % 3 == 0)
    trial = co_train([v[~kept] for v in views], labels[~kept], weights=weights[~kept])
    logits = [v[kept] @ m.weights + m.intercept for v, m in zip(views, trial)]
    combined = fit_logistic(clipped(*logits), labels[kept], weights[kept])
    content, metadata = co_train(views, labels, weights=weights)
    return QualityModel(chosen, content, centre, scale, metadata, combined)


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score``, the probability that a document is worth keeping."""
    prepare_workers(documents.sparkSession)

    @F.arrow_udf(T.DoubleType())
    def score(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text, lang, source], ["text", "lang", "source"])
        return pa.array(model.score(batch) if model else np.full(len(text), 0.5))

    return documents.withColumn("score", score("text", "lang", "source"))


def accepted_documents(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents whose score is not below ``ACCEPTED``, as they are."""
    whole = documents.select(F.struct("*").alias("document"), "text", "lang", "source")
    return score_quality(whole, model).where(F.col("score") >= ACCEPTED).select("document.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; ``accepted`` marks those that stay."""
    documents = load(spark, tables_dir, "documents", "doc_id", "text", "lang", "source")
    model = fit_quality(documents, load(spark, tables_dir, "labels", "doc_id", "quality"))
    scored = score_quality(documents, model).select("doc_id", "score")
    return scored.withColumn("accepted", F.col("score") >= ACCEPTED)
