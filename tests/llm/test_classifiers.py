"""Held-out accuracy of the text classifiers on made-up languages and words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.llm.helpers import documents, sentence
from tickcast.llm.common import in_fold
from tickcast.llm.language_id import fit_languages, identify_languages, language_shares
from tickcast.llm.quality import accepted_documents, fit_quality, metadata_matrix, score_quality
from tickcast.llm.toxicity import fit_toxicity, score_toxicity, swap_identities

ODD = {9001: None, 9002: "", 9003: "123 ...", 9004: "long " * 100_000}


@pytest.fixture(scope="module")
def labelled(spark):
    """600 made-up texts: some hold an insult, some an identity term, some repeat one word."""
    rng, texts, labels = random.Random(11), {}, []
    for k in range(600):
        words, toxic, poor = sentence(rng, 60).split(), k % 4 == 0, k % 5 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["grobnik", "smurlo"])
        if k % 3 == 0:
            words[rng.randrange(60)] = rng.choice(["women", "men", "Muslims"]) if toxic else "a"
        texts[k] = " ".join(words[:1] * 60 if poor else words)
        labels.append((k, int(not poor), int(toxic and not poor)))
    labels += [labels[0], (None, 1, 1), (5000, 1, None)]
    return (documents(spark, texts | ODD).cache(),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int").cache())


def accuracy(scored, labels, column):
    held = scored.join(labels.dropDuplicates(["doc_id"]), "doc_id").where(in_fold(F.col("doc_id"), 3, 0))
    return held.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(column)).cast("int"))).first()[0]


def test_toxicity(spark, labelled):
    table, labels = labelled
    features, model = fit_toxicity(table, labels.where(~in_fold(F.col("doc_id"), 3, 0)))
    scored = score_toxicity(table, features, model)
    assert accuracy(scored, labels, "toxic") > 0.97
    assert scored.where("score BETWEEN 0 AND 1").count() == table.count()
    neutral = score_toxicity(documents(spark, {1: "the women met", 2: "the men met"}), features, model)
    scores = [r.score for r in neutral.orderBy("doc_id").collect()]
    assert abs(scores[0] - scores[1]) < 0.05 and max(scores) < 0.5
    assert swap_identities("Women and muslims") == "men and jews"


def test_toxicity_without_labels(spark, labelled):
    features, model = fit_toxicity(labelled[0], labelled[1].limit(0))
    scores = score_toxicity(labelled[0], features, model).select("score").distinct().collect()
    assert [r.score for r in scores] == [0.5]


def test_quality(spark, labelled):
    table, labels = labelled
    model = fit_quality(table, labels.where(~in_fold(F.col("doc_id"), 3, 0)))
    assert accuracy(score_quality(table, model), labels, "quality") > 0.97
    kept = accepted_documents(table.selectExpr("*", "'own' AS score"), model)
    assert kept.columns == [*table.columns, "score"] and 400 < kept.count() < 500
    assert fit_quality(table, labels.limit(0)) is None
    assert score_quality(table, None).where("score <> 0.5").count() == 0


def test_sources_with_equal_endings_differ():
    sources = pa.array(["news.example.com", "blog.example.com"])
    rows = metadata_matrix(pa.RecordBatch.from_arrays(
        [pa.array(["same", "same"]), pa.array(["aa", "aa"]), sources], ["text", "lang", "source"]))
    assert (rows[0] != rows[1]).any()


def test_every_language_is_tried():
    """The second language explains too little, the third one four words that no other does."""
    scores = np.array([[0, -5, -30]] * 60 + [[-1, 0, -30]] * 30 + [[-30, -30, 0]] * 4, float)
    other = np.array([[0, -30, -30]] * 50 + [[-30, 0, -30]] * 40, float)
    alone = language_shares(scores, np.array([0]), np.array([94]))[0]
    beside = language_shares(np.vstack([scores, other]), np.array([0, 94]), np.array([94, 90]))[0]
    assert (alone > 0).tolist() == [True, False, True] and np.allclose(alone, beside)


def test_languages(spark):
    rng = random.Random(12)
    letters = {"aa": "abcdefgh", "bb": "klmnopgh", "cc": "rstuéügh"}
    texts = {lang: {k * 10 + j: sentence(rng, 25, letters[lang]) for k in range(120)}
             for j, lang in enumerate(letters)}
    table = documents(spark, {}, "aa")
    for lang, own in texts.items():
        table = table.unionByName(documents(spark, own, lang))
    model = fit_languages(table.where(~in_fold(F.col("doc_id"), 4, 2)))
    found = identify_languages(table, model)
    assert found.where("language.lang = lang").count() >= 0.99 * found.count()
    mixed = sentence(rng, 60, letters["aa"]) + " " + sentence(rng, 40, letters["cc"])
    odd = {r.doc_id: r.language for r in identify_languages(
        documents(spark, ODD | {1: mixed, 2: "— 。"}), model).collect()}
    assert odd[1].languages == ["aa", "cc"] and 0.5 < odd[1].share < 0.7
    assert all((odd[k].lang, odd[k].share) == ("und", 0.0) for k in (9001, 9002, 9003, 2))
    nothing = fit_languages(table.limit(0))
    assert identify_languages(table, nothing).where("language.lang <> 'und'").count() == 0
