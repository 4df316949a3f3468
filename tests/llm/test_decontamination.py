"""Benchmark hits against a plain scan of all windows."""

from __future__ import annotations

import random

from tests.llm.helpers import documents, sentence, words_of
from tickcast.llm.decontamination import mark_benchmark_text, remove_benchmark_text

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_hits(text, items):
    words, hit, found = words_of(text, WORD), set(), set()
    for item, item_text in items:
        item_words = words_of(item_text, WORD)
        size = min(10, len(item_words))
        windows = {tuple(item_words[k:k + size]) for k in range(len(item_words) - size + 1)} if size else ()
        for k in range(len(words) - size + 1):
            if tuple(words[k:k + size]) in windows:
                hit.update(range(k + 1, k + size + 1))
                found.add(str(item))
    return len(words), sorted(hit), sorted(found - {"None"})


def test_hits_match_a_plain_scan(spark):
    rng = random.Random(1)
    long, short = sentence(rng, 25), "Éa, b2 c!"
    items = [(1, long), (2, long), (3, short), (10, sentence(rng, 12)), (4, None), (5, ""), (None, long)]
    texts = {1: f"{sentence(rng, 30)} {long.upper()}. {sentence(rng, 5)}", 2: "Éa b2 (c) x éa b2 c",
             3: None, 4: "", 5: " ".join(long.split()[3:13]), 6: " ".join(long.split()[:9]),
             7: sentence(rng, 20000) + " " + long, 8: long + "|" + long, 9: "Éa b2 c"}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = mark_benchmark_text(documents(spark, texts), benchmark)
    got = {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in marked.collect()}
    assert got == {key: plain_hits(text, items) for key, text in texts.items()}


def test_empty_benchmark_marks_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    row = mark_benchmark_text(documents(spark, {1: "a b"}), benchmark).first()
    assert (row.n_words, row.hit_words, row.hit_items) == (2, [], [])


def test_removal_keeps_clean_documents_and_columns(spark):
    rng = random.Random(2)
    item, before, after = sentence(rng, 12), sentence(rng, 20), sentence(rng, 20)
    texts = {1: f"({before}, {item}! {after}.", 2: item, 3: f" {before}\n", 4: None, 5: ""}
    table = documents(spark, texts).selectExpr("*", "'own' AS n_words", "1 AS hit_words")
    left = remove_benchmark_text(table, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == table.columns
    rows = {r.doc_id: r for r in left.collect()}
    assert {key: r.text for key, r in rows.items()} == {
        1: f"({before}, {after}.", 3: f" {before}\n", 4: None, 5: ""}
    assert rows[1]["n_words"] == "own"
