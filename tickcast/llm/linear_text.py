"""Logistic models over hashed word features, shared by the text classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.word_hashes import (MASK64, UNPLACE, letter_table, mixed, power_table, prefix_sums,
                                      text_bytes, word_bounds)

#: Every ASCII byte that is no letter parts words here.
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Word beginnings of so many bytes are features besides whole words.
BEGINNINGS = (5, 6, 7, 8)


def labelled_sample(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, label, weight)`` of up to ``per_class`` rows of each class.

    Rows are taken in the order of a hash of their id. ``weight`` is the number
    of labelled rows that a sampled row stands for.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        "label IN (0, 1) AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    totals = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    parts = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for k in (0, 1)]
    weight: Column = F.when(F.col("label") == 1, max(1.0, totals.get(1, 0) / per_class)).otherwise(
        max(1.0, totals.get(0, 0) / per_class))
    return parts[0].unionByName(parts[1]).withColumn("weight", weight)


def word_features(texts: pa.Array, keep: np.ndarray | None = None) -> list[np.ndarray]:
    """Per text, its distinct 32-bit features: hashed words and word beginnings.

    With ``keep``, a sorted array, only the features in it.
    """
    table = letter_table(NON_LETTERS)
    likely = None
    if keep is not None:
        likely = np.zeros(1 << 16, bool)
        likely[keep & np.uint32(0xFFFF)] = True
    found = []
    for _, data, ends in text_bytes(texts):
        values = table[data]
        starts, stops = word_bounds(values != 0, ends)
        sums, unplace = prefix_sums(values), power_table(UNPLACE, len(data))
        features, owners = [], []
        for size in (0, *BEGINNINGS):
            long = stops - starts > size
            begin = starts[long]
            end = begin + size if size else stops[long]
            salt = np.uint64(size * 0x632BE59BD9B4E019 & MASK64)
            hashes = mixed((sums[end] - sums[begin]) * unplace[begin] + salt).astype(np.uint32)
            if likely is not None:
                near = likely[hashes & np.uint32(0xFFFF)]
                hashes, begin = hashes[near], begin[near]
            features.append(hashes)
            owners.append(np.searchsorted(ends, begin, "right"))
        features, owners = np.concatenate(features), np.concatenate(owners)
        if keep is not None:
            exact = keep[np.minimum(np.searchsorted(keep, features), len(keep) - 1)] == features
            features, owners = features[exact], owners[exact]
        pairs = np.unique((owners.astype(np.uint64) << np.uint64(32)) | features)
        cuts = np.searchsorted(pairs >> np.uint64(32), np.arange(1, len(ends), dtype=np.uint64))
        found += np.split(pairs.astype(np.uint32), cuts)
    return found


def telling_features(documents: list[np.ndarray], labels: np.ndarray, count: int,
                     least: float = 4.0) -> np.ndarray:
    """The features whose share of documents differs most between the classes, sorted.

    ``least`` is the smallest difference in standard errors.
    """
    named = [np.unique(np.concatenate([d for d, y in zip(documents, labels) if y == k] or
                                      [np.empty(0, np.uint32)]), return_counts=True) for k in (0, 1)]
    every = np.union1d(named[0][0], named[1][0])
    seen = np.zeros((2, len(every)))
    for k, (features, counts) in enumerate(named):
        seen[k, np.searchsorted(every, features)] = counts
    sizes = np.maximum(np.bincount(labels, minlength=2), 1)[:, None]
    share = seen.sum(axis=0) / sizes.sum()
    error = np.sqrt(share * (1 - share) * (1 / sizes).sum()) + 1e-9
    strength = np.abs(np.diff(seen / sizes, axis=0)[0]) / error
    strength[seen.sum(axis=0) < 4] = 0
    best = np.argsort(-strength, kind="stable")[:count]
    return np.sort(every[best[strength[best] >= least]])


def presence(documents: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    """0/1 matrix: which of the sorted ``features`` each document has."""
    matrix = np.zeros((len(documents), len(features)))
    for row, found in enumerate(documents):
        matrix[row, np.searchsorted(features, np.intersect1d(found, features))] = 1
    return matrix


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


@dataclass
class Logistic:
    """Weights per column and an intercept; scores are probabilities of label 1."""

    weights: np.ndarray
    intercept: float

    def score(self, matrix: np.ndarray) -> np.ndarray:
        return probability(matrix @ self.weights + self.intercept)


def fit_logistic(matrix: np.ndarray, labels: np.ndarray, row_weights: np.ndarray, ridge: float = 1.0,
                 changes: np.ndarray | None = None, change_penalty: float = 0.0) -> Logistic:
    """Newton steps on the log loss with a ridge penalty.

    ``changes`` holds rows of feature differences that should not move the score;
    the squares of their effects are penalised too.
    """
    columns = np.column_stack([matrix, np.ones(len(matrix))])
    penalty = np.eye(columns.shape[1]) * ridge
    penalty[-1, -1] = 1e-3
    if changes is not None and len(changes):
        penalty[:-1, :-1] += change_penalty * changes.T @ changes
    weights = np.zeros(columns.shape[1])
    for _ in range(25):
        scores = probability(columns @ weights)
        slope = columns.T @ (row_weights * (scores - labels)) + penalty @ weights
        bend = (columns * (row_weights * scores * (1 - scores))[:, None]).T @ columns + penalty
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    return Logistic(weights[:-1], float(weights[-1]))
