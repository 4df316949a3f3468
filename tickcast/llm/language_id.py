"""Language identification for texts that mix languages.

Counts of hashed three-byte grams give each language a likelihood for every
word. Per document, expectation-maximisation estimates the shares of languages
that explain its words best. All languages are tried one by one, the largest share
first, and join the set if the gain in log-likelihood exceeds a penalty per language.

A text that is null or has no letters is ``und`` with score 0. Without any
training text every document is ``und``. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.llm.common import in_fold, load, map_batches, prepare_workers, small_or_shuffled
from tickcast.llm.linear_text import NON_LETTERS
from tickcast.llm.word_hashes import text_bytes, word_bounds

#: About how many documents of each language the counts are taken from.
FIT_PER_LANGUAGE = 5_000
GRAM_BITS = 16
SMOOTHING = 0.5
ROUNDS = 6
UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2

RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType()),
                       T.StructField("languages", T.ArrayType(T.StringType()))])

#: Lower-cased ASCII letters, other alphabets' bytes as they are, zero between words.
CODES = np.arange(256, dtype=np.int64)
CODES[ord("A"):ord("Z") + 1] += 32
CODES[list(NON_LETTERS)] = 0


def grams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gram that ends at each byte, and where words begin and end.

    The first gram of a word starts with the space before it.
    """
    codes = CODES[data]
    starts, stops = word_bounds(codes > 0, ends)
    one, two = np.append(0, codes[:-1]), np.append([0, 0], codes[:-2])[:len(codes)]
    one[starts] = two[starts] = 0
    second = starts[stops - starts > 1] + 1
    two[second] = 0
    found = (codes * 0x9E3779B1 + one * 0x85EBCA77 + two * 0xC2B2AE3D) & 0xFFFFFFFF
    return found >> (32 - GRAM_BITS), starts, stops


@dataclass
class GramModel:
    """Log-likelihood of each gram (rows) in each language (columns)."""

    languages: list[str]
    scores: np.ndarray


def fit_languages(documents: DataFrame, per_language: int = FIT_PER_LANGUAGE) -> GramModel:
    """Count the grams of about ``per_language`` documents of each ``lang``, by hash of id."""
    documents = documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    sizes = small_or_shuffled(documents.groupBy("lang").count())
    steps = 1 << 20
    chosen = documents.join(sizes, "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(steps)) * F.col("count") < per_language * steps)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names = np.array(batch["lang"].to_pylist(), dtype=object)
        for name in sorted(set(names)):
            total = np.zeros(1 << GRAM_BITS, np.int64)
            for _, data, ends in text_bytes(batch["text"].filter(pa.array(names == name))):
                found, _, _ = grams(data, ends)
                total += np.bincount(found[CODES[data] > 0], minlength=len(total))
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(some)), pa.array(some), pa.array(total[some])],
                ["lang", "gram", "n"])

    counted = (map_batches(chosen.select("lang", "text"), count, "lang string, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counted["lang"].to_pylist()))
    columns = np.array([languages.index(name) for name in counted["lang"].to_pylist()], dtype=int)
    table = np.full((1 << GRAM_BITS, len(languages)), SMOOTHING)
    table[counted["gram"].to_numpy(), columns] += counted["n"].to_numpy()
    return GramModel(languages, np.log(table / table.sum(axis=0)))


def word_scores(model: GramModel, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each word per language, and each text's end among the words."""
    found, starts, stops = grams(data, ends)
    scores = np.empty((len(starts), len(model.languages)))
    for k in range(len(model.languages)):
        sums = np.append(0, np.cumsum(model.scores[:, k][found]))
        scores[:, k] = sums[stops] - sums[starts]
    return scores, np.searchsorted(starts, ends)


def mixture(scores: np.ndarray, firsts: np.ndarray, sizes: np.ndarray,
            allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares per document of the ``allowed`` languages, and the log-likelihood they reach."""
    top = scores.max(axis=1, keepdims=True)
    likelihood = np.exp(scores - top)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for _ in range(ROUNDS):
        joint = likelihood * shares[owner] + 1e-300
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, firsts) / sizes[:, None] * allowed
        shares /= shares.sum(axis=1, keepdims=True)
    reached = np.log((likelihood * shares[owner]).sum(axis=1) + 1e-300) + top[:, 0]
    return shares, np.add.reduceat(reached, firsts)


def language_shares(scores: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Shares per document, zero for languages that are not worth their penalty."""
    rows, every = np.arange(len(sizes)), np.ones((len(sizes), scores.shape[1]))
    order = np.argsort(-mixture(scores, firsts, sizes, every)[0], axis=1, kind="stable")
    alone = np.add.reduceat(scores, firsts)
    best = alone.max(axis=1)
    allowed = np.zeros_like(every)
    allowed[rows, alone.argmax(axis=1)] = 1
    shares, penalty = allowed.copy(), 2 * np.log(sizes + 1) + 4
    for k in range(scores.shape[1]):
        wider = allowed.copy()
        wider[rows, order[:, k]] = 1
        tried, reached = mixture(scores, firsts, sizes, wider)
        better = (reached > best + penalty) & (wider.sum(axis=1) > allowed.sum(axis=1))
        allowed[better], shares[better], best[better] = wider[better], tried[better], reached[better]
    return shares


def identify_languages(documents: DataFrame, model: GramModel) -> DataFrame:
    """Add ``language``: the main ``lang``, its ``share`` and all ``languages`` found."""
    prepare_workers(documents.sparkSession)
    nothing = {"lang": UNKNOWN, "share": 0.0, "languages": []}

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        results = [nothing] * len(texts)
        for row, data, ends in text_bytes(texts):
            if not model.languages:
                break
            scores, stops = word_scores(model, data, ends)
            sizes = np.diff(np.append(0, stops))
            some = np.flatnonzero(sizes)
            if not len(some):
                continue
            shares = language_shares(scores, (stops - sizes)[some], sizes[some])
            for k, share in zip(some + row, shares):
                found = [model.languages[j] for j in np.argsort(-share, kind="stable") if share[j] > 0]
                results[k] = {"lang": found[0], "share": float(share.max()), "languages": found}
        for k, text in enumerate(texts.to_pylist()):
            if results[k] is not nothing and not any(map(str.isalpha, text)):
                results[k] = nothing
        return pa.array(results, pa.struct([("lang", pa.string()), ("share", pa.float64()),
                                            ("languages", pa.list_(pa.string()))]))

    return documents.withColumn("language", identify("text"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of all documents; the held-out fold is not learned from."""
    documents = load(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    model = fit_languages(documents.where(~held_out))
    found = identify_languages(documents.select("doc_id", "text"), model).select("doc_id", "language")
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.share").alias("score"), F.col("language.languages").alias("languages"))
