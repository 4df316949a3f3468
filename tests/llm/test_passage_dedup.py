"""Repeated passages, held against a plain search through all windows."""

from __future__ import annotations

import random

import pytest

from tests.llm.helpers import DOCUMENTS, sentence
from tickcast.llm import passage_dedup
from tickcast.llm.passage_dedup import WINDOW, cut_repeated_passages


def plain_cut(texts: list[str | None]) -> list[tuple[int, str]]:
    """Words in all and the words that stay, for the texts of documents in order."""
    seen, cut = set(), []
    for text in texts:
        words = (text or "").encode().split()
        stays = [True] * len(words)
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at:at + WINDOW])
            if window in seen:
                stays[at:at + WINDOW] = [False] * WINDOW
            seen.add(window)
        cut.append((len(words), b" ".join(w for w, s in zip(words, stays) if s).decode()))
    return cut


def made_up_texts() -> list[str | None]:
    """Texts that share passages of 19 to 60 words at many places, and odd ones."""
    rng = random.Random(5)
    passages = [sentence(rng, size) for size in (19, 20, 21, 35, 60)]
    mixed = ["\n".join([sentence(rng, rng.randint(0, 30)), *rng.choices(passages, k=2), sentence(rng, 5)])
             for _ in range(60)]
    return [*mixed, mixed[3], None, "", " \t", "one", "so " * 100, "so " * 500, "a b c d e f g " * 40,
            passages[4].upper(), passages[4].replace(" ", "\v "), "é\x1cü ñ " * 30, mixed[0] * 40]


@pytest.mark.parametrize("settings", [
    {}, {"FREQUENT": 2, "BUCKET_STRINGS": 7}, {"BROADCAST_MARKS": 0}])
def test_equals_plain_search(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(passage_dedup, name, value)
    texts = made_up_texts()
    rows = [(k, text, None, "s", 0) for k, text in enumerate(texts)]
    random.Random(1).shuffle(rows)
    cut = cut_repeated_passages(spark.createDataFrame(rows, DOCUMENTS).repartition(5))
    assert cut.columns == ["doc_id", "lang", "source", "n_chars", "n_words", "n_removed", "text"]
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in cut.collect()}
    expected = {k: (n, n - len(text.encode().split()), text) for k, (n, text) in enumerate(plain_cut(texts))}
    assert found == expected


def test_repeated_rows_and_ids(spark):
    """Equal rows are one document; an id with two texts is two, and no id comes last."""
    rng = random.Random(2)
    passage, other = sentence(rng, 40), sentence(rng, 40)
    rows = [(1, passage), (1, passage), (2, other), (2, other + " more"), (None, passage), (None, None)]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id int, text string, row string, version int")
    found = sorted((r.doc_id or 9, r.n_removed) for r in cut_repeated_passages(frame).collect())
    assert found[:2] == [(1, 0), (1, 0)]
    assert sorted(n for k, n in found if k == 2) == [0, 40]
    assert sorted(n for k, n in found if k == 9) == [0, 40]


def test_empty_table(spark):
    assert cut_repeated_passages(spark.createDataFrame([], DOCUMENTS)).count() == 0
