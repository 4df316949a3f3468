"""Near-duplicate documents and vectors against all-pairs comparisons."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import documents, sentence, words_of
from tickcast.llm import components, minhash_dedup
from tickcast.llm.components import components_by_leaders, connected_components
from tickcast.llm.embedding_dedup import lattice_points, similar_vectors
from tickcast.llm.minhash_dedup import (drop_near_duplicates, estimated_similarity, near_duplicates,
                                        registers, similar_sets)

WORD = r"[^\x20\x09-\x0D]+"


def plain_components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text):
    words = words_of(text, WORD)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def edited_copies():
    rng = random.Random(6)
    base = sentence(rng, 300).split()
    texts = {100: " ".join(base), 1: None, 2: "", 3: " \t", 4: "one two", 5: "ONE  two", 6: "one two three",
             7: sentence(rng, 20000), 8: sentence(rng, 40)}
    for k in range(40):
        words = base.copy()
        for at in rng.sample(range(300), rng.randint(0, 12)):
            words[at] = f"w{k}x{at}"
        texts[10 + k] = " ".join(words)
    texts[200] = texts[8] + " more"
    return texts


def test_documents_match_all_pairs(spark):
    texts = edited_copies()
    sets = {key: shingles(text) for key, text in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = plain_components(texts, links)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {key: (len(sets[key]), root[key], root[key] == key) for key in texts}


def test_half_equal_documents_are_not_compared_by_sketch(spark, monkeypatch):
    rng = random.Random(3)
    shared, compared = sentence(rng, 600), []
    verify = minhash_dedup.verified_links

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(minhash_dedup, "verified_links", counted)
    texts = {k: f"{shared} " + " ".join(f"w{k}x{i}" for i in range(300)) for k in range(80)}
    assert all(r.kept for r in near_duplicates(documents(spark, texts)).collect())
    assert sum(compared) < 20


def test_one_document_of_each_group_stays(spark):
    texts = edited_copies()
    table = documents(spark, texts)
    table = table.unionByName(table.where("doc_id = 8")).unionByName(
        table.where("doc_id = 8").selectExpr("CAST(NULL AS long) AS doc_id", "text", "lang", "source", "n_chars"))
    left = drop_near_duplicates(table.selectExpr("*", "1 AS kept"))
    assert left.columns == [*table.columns, "kept"]
    kept = {r.doc_id for r in near_duplicates(table).where("kept").collect()}
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(map(str, kept | {None}))
    assert near_duplicates(table.limit(0)).count() == 0


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(9)
    copied, other, third = (sentence(rng, 40) for _ in range(3))
    table = documents(spark, {3: copied, 4: third}).unionByName(documents(spark, {5: copied})).unionByName(
        documents(spark, {5: other})).unionByName(documents(spark, {5: other}))
    left = drop_near_duplicates(table.withColumn("_key", F.lit("own"))).collect()
    assert sorted(r.text for r in left) == sorted([copied, other, third])
    assert {r._key for r in left} == {"own"}


def test_estimates_follow_the_similarity():
    rng = np.random.default_rng(7)
    for share in (0.5, 0.85, 1.0):
        errors = []
        for _ in range(50):
            pool = np.unique(rng.integers(0, 2 ** 64 - 1, 4000, np.uint64))
            extra = round(len(pool) * (1 - share) / 2)
            left, right = pool[extra:], np.sort(np.delete(pool, np.s_[-extra:] if extra else []))
            sizes = np.array([[len(left)], [len(right)]], float)
            true = len(np.intersect1d(left, right)) / len(pool)
            errors.append(estimated_similarity(registers(left)[None], registers(right)[None], sizes)[0] - true)
        assert abs(np.mean(errors)) < 0.02


def test_components_of_chains_and_stars(spark):
    rng = random.Random(8)
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(300, 200), (200, 300)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    root = plain_components({i for link in links for i in link}, links)
    assert {r.id: r.component_id for r in found} == root and len(found) == len(root)


@pytest.mark.parametrize("size", [3, 1300])
def test_members_with_dissimilar_leaders_are_linked(spark, size):
    """One group in which only the last two are similar, and so are 7 and 9 of large groups."""
    links = {(size - 2, size - 1)} | ({(7, 9)} if size > 9 else set())
    members = spark.range(size).selectExpr("1L AS band", "id")

    def alike(left, right):
        pairs = [[(min(a, b), max(a, b)) in links for b in right.to_pylist()] for a in left.to_pylist()]
        return np.array(pairs)

    found = components_by_leaders(
        members, lambda pairs: pairs.join(spark.createDataFrame(sorted(links), "a long, b long"), ["a", "b"]),
        lambda ids: ids.selectExpr("id", "id AS item"), alike)
    assert {tuple(r) for r in found.collect()} == {(i, min(link)) for link in links for i in link}


def test_groups_whose_members_all_met_are_not_carried_on(spark, monkeypatch):
    """Groups of two unlike members are done after one round."""
    carried, spread_groups = [], components._spread_groups
    monkeypatch.setattr(components, "_spread_groups", lambda *args: carried.append(spread_groups(*args)) or carried[-1])
    pairs = spark.range(2, 42).selectExpr("id div 2 AS band", "id")
    members = pairs.unionByName(spark.createDataFrame([(0, i) for i in (0, 1, 100, 101)], "band long, id long"))
    alike = F.col("a").isin(0, 100) & F.col("b").isin(1, 101)
    found = components_by_leaders(members, lambda rows: rows.where(alike), None, None, (
        lambda ids: ids.withColumn("item", F.col("id")), lambda left, right: np.ones((len(left), len(right)), bool)))
    assert {tuple(r) for r in found.collect()} == {(0, 0), (1, 0), (100, 0), (101, 0)}
    assert [{r.id for r in groups.collect()} - {0, 1, 100, 101} for groups in carried] == [set()] * len(carried) != []


def test_rows_carried_on_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    """Each leader of a chain is similar to the next member only, so a round joins just one."""
    carried, spread_groups = [], components._spread_groups
    monkeypatch.setattr(components, "_spread_groups", lambda *args: carried.append(spread_groups(*args)) or carried[-1])
    found = components_by_leaders(
        spark.range(20).selectExpr("1L AS band", "id"),
        lambda pairs: pairs.mapInPandas(lambda parts: (p[p.b - p.a == 1] for p in parts), "a long, b long"),
        lambda ids: ids.selectExpr("id", "id AS item"),
        lambda left, right: np.abs(np.subtract.outer(left.to_numpy(), right.to_numpy())) == 1)
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(20)}
    assert 0 < sum(groups.count() for groups in carried) <= 2 * 20


def test_blocks_of_sets_match_single_comparisons():
    rng = np.random.default_rng(13)
    pool = np.unique(rng.integers(0, 2 ** 64 - 1, 9000, np.uint64))
    sets = [pool[rng.random(len(pool)) < share] for share in (0.9, 0.93, 0.97, 1, 0.5, 0.001)]
    left, right = (pa.array([s.tobytes() for s in side], pa.binary()) for side in (sets, sets[::-1]))
    wanted = [[len(np.intersect1d(a, b)) >= 0.9 * len(np.union1d(a, b)) for b in sets[::-1]] for a in sets]
    assert similar_sets(left, right, 0.9).tolist() == wanted


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(30, 16))
    rows = [(k, (base[k % 30] + rng.normal(size=16) * 0.04 * (k % 4)).tolist(), k % 30 % 3) for k in range(240)]
    rows += [(900, rows[0][1], 0), (901, rows[0][1], None), (902, None, 0), (903, [0.0] * 16, 0),
             (904, [None, *rows[0][1][1:]], 0), (905, [float("nan")] * 16, 0), (906, rows[0][1], 1),
             (907, [], 0), (908, [3 * x for x in rows[0][1]], 0), (909, rows[0][1][:8], 0)]
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1]
              and 0 < np.linalg.norm(r[1]) < np.inf]
    links = [(a[0], b[0]) for a, b in combinations(usable, 2) if a[2] == b[2] and len(a[1]) == len(b[1])
             and np.dot(a[1], b[1]) >= 0.93 * np.linalg.norm(a[1]) * np.linalg.norm(b[1])]
    root = plain_components([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: tuple(r)[1:] for r in similar_vectors(table.selectExpr("*", "1 AS id")).collect()}
    counts = {r[0]: sum(r[0] in link for link in links) for r in rows}
    assert got == {key: (counts[key], root[key], root[key] == key) for key in counts}
    assert similar_vectors(table.limit(0)).count() == 0


def test_vectors_that_share_an_id_or_are_huge(spark):
    """Two unlike vectors named 5 link with their own neighbours only; norms beyond doubles still count."""
    left, right = [1.0, 0.01, 0.0, 0.0], [0.0, 0.0, 1.0, 0.01]
    rows = [(5, left), (5, right), (6, [2.0, 0.0, 0.0, 0.0]), (7, [0.0, 0.0, 3.0, 0.0]),
            (8, [1e200, 1e198, 0.0, 0.0]), (9, [0.0, 0.0, 1e-320, 0.0]), (None, left)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int")
    got = sorted((tuple(r) for r in similar_vectors(table).collect()), key=str)
    assert got == [(5, 2, 5, True), (5, 2, 5, True), (6, 2, 5, False), (7, 2, 5, False), (8, 2, 5, False),
                   (9, 2, 5, False), (None, 0, None, True)]
    apart = table.withColumn("vec_id", F.when(F.col("embedding")[2] > 0, F.col("vec_id") + 10).otherwise(F.col("vec_id")))
    assert {r.vec_id: r.component_id for r in similar_vectors(apart).collect()} == {
        5: 5, 6: 5, 8: 5, 15: 15, 17: 15, 19: 15, None: None}


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(10)
    points = rng.normal(size=(200, 8)) * 2
    home, other = lattice_points(points)
    for half in (home, other):
        assert ((2 * half) % 1 == 0).all() and (half.sum(axis=1) % 2 == 0).all()
    grid = np.array(np.meshgrid(*[[-1, 0, 1]] * 8)).reshape(8, -1).T
    grid = np.vstack([grid, grid[(grid != 0).all(axis=1)] / 2])
    grid = grid[grid.sum(axis=1) % 2 == 0]
    for point, nearest in zip(points, home):
        assert ((point - nearest) ** 2).sum() <= ((nearest + grid - point) ** 2).sum(axis=1).min() + 1e-9
