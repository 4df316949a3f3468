"""Remove passages that repeat: runs of 20 words that also start earlier.

A window is 20 consecutive words of one document. Its minimiser is the smallest hash of
any four words in a row within it. Consecutive windows mostly share a minimiser, and
travel as one packed string, from the first word to the last, to the bucket of the
minimiser; equal windows so meet there. A bucket sorts its windows: of equal ones,
the first occurrence, by document and place, stays, and the others are repeats. Every
word that a repeat covers is removed.

A window can only repeat if its minimiser does. All minimisers are counted first, and
strings travel only if theirs is marked in a table of bits; marks of others that fall on
the same bit cost some traffic, not correctness, and the table has at most 32 MB.

Common passages would fill single buckets. Windows whose minimiser is frequent
therefore travel alone, to the bucket of their own hash, and a task sends a string that
it has already sent for an earlier place only as a mark that all of it is repeated.

Documents are ordered by id. Rows equal in id and text are one document, so repeated
rows do not remove each other; rows that share an id but no text are told apart and
ordered by a hash of their texts. Rows without an id come last. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.common import load, map_batches, prepare_workers
from tickcast.llm.word_hashes import PLACE, hash_runs, letter_table, mixed, placed_words, text_bytes
from tickcast.session import materialize

WINDOW, MINIMISER = 20, 4
WORDS = letter_table(bytes([0x20, *range(0x09, 0x0E)]), lower=False)
#: Packed strings that a bucket holds on average.
BUCKET_STRINGS = 50_000
#: A minimiser is frequent if this many strings have it, and one in a million of all.
FREQUENT, FREQUENT_SHARE = 10_000, 1e-6
#: Strings whose first places a task remembers.
REMEMBERED = 1 << 18
#: Repeats and documents with repeats up to which they are broadcast, at some 8 bytes each.
BROADCAST_MARKS = 4_000_000
#: Bits of the table per repeated minimiser, most bits of the table, and bits of a part of it.
BITS_EACH, MOST_BITS, PART_BITS = 16, 1 << 28, 1 << 20
LAST = (1 << 63) - 1

PACKED = "bucket bigint, document bigint, version bigint, start bigint, windows bigint, words string"
REPEATS = "document bigint, version bigint, start bigint, windows bigint"


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


class Windows:
    """All windows of some texts: places, hashes and minimisers."""

    def __init__(self, data: np.ndarray, ends: np.ndarray) -> None:
        words, self.starts, self.stops = placed_words(data, ends, WORDS)
        firsts = np.append(0, np.searchsorted(self.starts, ends))
        owner = np.repeat(np.arange(len(ends)), np.diff(firsts))
        self.at = np.flatnonzero(owner[:1 - WINDOW] == owner[WINDOW - 1:])
        self.text = owner[self.at]
        self.place = self.at - firsts[self.text]
        self.hash = hash_runs(words, WINDOW)[self.at] if len(self.at) else words[:0]
        self.words = words

    def minimisers(self) -> tuple[np.ndarray, np.ndarray]:
        """The minimisers of all windows, and hashes that come again within a window or just behind it.

        A string may repeat a window of its own only if its minimiser is one of the latter.
        """
        if not len(self.at):
            return self.hash, self.hash
        hashes, reach = hash_runs(self.words, MINIMISER), WINDOW - MINIMISER + 1
        again = [hashes[k:][hashes[k:] == hashes[:-k]] for k in range(1, reach + 1)]
        return sliding_minimum(hashes, reach)[self.at], np.unique(np.concatenate(again))

    def runs(self, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last windows of runs that end with their text or at a change."""
        new = np.append(True, changes | (self.text[1:] != self.text[:-1]))[:len(self.at)]
        firsts = np.flatnonzero(new)
        return firsts, np.append(firsts[1:], len(self.at)) - 1 if len(firsts) else firsts


class FirstPlaces:
    """The earliest place that a task has sent each of some strings for."""

    def __init__(self) -> None:
        self.keys = np.zeros(REMEMBERED, np.uint64)
        self.places = np.zeros((3, REMEMBERED), np.int64)

    def known(self, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Which strings were sent for an earlier place; the others are remembered."""
        slots = (keys % np.uint64(REMEMBERED)).astype(np.int64)
        before = self.places[:, slots]
        known = (self.keys[slots] == keys) & earlier(before, places)
        self.keys[slots[~known]] = keys[~known]
        self.places[:, slots[~known]] = places[:, ~known]
        return known


def earlier(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether places (document, version, word) on the left come before those on the right."""
    before = left[2] < right[2]
    for a, b in ((left[1], right[1]), (left[0], right[0])):
        before = (a < b) | ((a == b) & before)
    return before


def count_minimisers(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """How many packed strings each minimiser has, and one more if it comes again in a string."""
    found = [np.empty(0, np.uint64)]
    for _, data, ends in text_bytes(batch["text"]):
        windows = Windows(data, ends)
        keys, again = windows.minimisers()
        found += [keys[windows.runs(keys[1:] != keys[:-1])[0]], again]
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["minimiser", "strings"])


def bit_table(minimisers: DataFrame) -> np.ndarray:
    """A power of two of bits, eight a byte, with those set that the minimisers fall on."""
    bits = PART_BITS
    while bits < min(MOST_BITS, BITS_EACH * minimisers.count()):
        bits *= 2

    def part(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        marked = np.zeros(PART_BITS, bool)
        marked[rows["bit"].to_numpy() % PART_BITS] = True
        return pa.table({"part": [key[0].as_py()], "bits": [np.packbits(marked, bitorder="little").tobytes()]})

    places = minimisers.select(F.pmod("minimiser", F.lit(bits)).alias("bit")).distinct()
    parts = places.groupBy(F.floor(F.col("bit") / PART_BITS)).applyInArrow(part, "part bigint, bits binary")
    table = np.zeros((bits // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts.collect():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def marked(table: np.ndarray, minimisers: np.ndarray) -> np.ndarray:
    """Whether the minimisers' bits are set."""
    bit = (minimisers % np.uint64(8 * len(table))).astype(np.int64)
    return (table[bit >> 3] >> (bit & 7)) & 1 > 0


def packed_strings(buckets: int, repeated: np.ndarray, frequent: np.ndarray) -> Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that packs windows with repeated minimisers and tells each string's bucket."""
    names = [field.split()[0] for field in PACKED.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = FirstPlaces()
        for batch in batches:
            documents = np.stack([batch[c].to_numpy() for c in ("document", "version")])
            for row, data, ends in text_bytes(batch["text"]):
                windows = Windows(data, ends)
                keys, _ = windows.minimisers()
                travels = marked(repeated, keys)
                alone = np.isin(keys, frequent)
                keys = np.where(alone, windows.hash, keys)
                firsts, lasts = windows.runs((keys[1:] != keys[:-1]) | alone[1:])
                if not travels.any():
                    continue
                counts = lasts - firsts + 1
                within = np.arange(len(keys)) - np.repeat(firsts, counts)
                content = mixed(windows.hash + within.astype(np.uint64) * np.uint64(PLACE))
                content = np.add.reduceat(content, firsts)
                firsts, lasts, counts, content = (a[travels[firsts]] for a in (firsts, lasts, counts, content))
                places = np.vstack([documents[:, row + windows.text[firsts]], windows.place[firsts]])
                known = sent.known(content, places)
                begin = windows.starts[windows.at[firsts]]
                stop = windows.stops[windows.at[lasts] + WINDOW - 1]
                text = data.tobytes()
                words = [None if k else text[a:b] for k, a, b in zip(known.tolist(), begin.tolist(), stop.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys[firsts] % np.uint64(buckets)).astype(np.int64)), *map(pa.array, places),
                     pa.array(counts), pa.array(words, pa.string())], names)
            pa.default_memory_pool().release_unused()

    return pack


def repeated_windows(rows: pa.Table) -> pa.Table:
    """The repeats among a bucket's packed strings, as runs of windows."""
    rows = rows.combine_chunks()
    known = rows["words"].is_null()
    rows, known = rows.filter(rows["words"].is_valid()), rows.filter(known)
    hashes, owners, offsets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for row, data, ends in text_bytes(pa.concat_arrays(rows["words"].chunks) if len(rows) else pa.array([], pa.string())):
        windows = Windows(data, ends)
        hashes.append(windows.hash)
        owners.append(row + windows.text)
        offsets.append(windows.place)
    hashes, owners, offsets = map(np.concatenate, (hashes, owners, offsets))
    places = np.stack([rows[c].to_numpy() for c in ("document", "version", "start")])[:, owners]
    places[2] += offsets
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    shared = shared[np.lexsort((*places[::-1, shared], hashes[shared]))]
    new = np.append(True, hashes[shared[1:]] != hashes[shared[:-1]])[:len(shared)]
    first = shared[np.maximum.accumulate(np.where(new, np.arange(len(shared)), 0))]
    repeats = np.sort(shared[(places[:, shared] != places[:, first]).any(axis=0)])
    new = np.append(True, (np.diff(repeats) > 1) | (np.diff(owners[repeats]) > 0))[:len(repeats)]
    begin = np.flatnonzero(new)
    counts = np.diff(np.append(begin, len(repeats)))
    found = pa.table([*places[:, repeats[begin]], counts], ["document", "version", "start", "windows"])
    return pa.concat_tables([found, known.select(found.column_names)])


def find_repeats(texts: DataFrame) -> DataFrame:
    """Runs of windows that also start earlier, for texts with ``document`` and ``version``."""
    counts = map_batches(texts.select("text"), count_minimisers, "minimiser bigint, strings bigint")
    repeated = materialize(counts.groupBy("minimiser").agg(F.sum("strings").alias("strings")).where("strings > 1"))
    total = repeated.agg(F.sum("strings")).first()[0] or 0
    frequent = repeated.where(F.col("strings") >= max(FREQUENT, total * FREQUENT_SHARE)).select("minimiser").toPandas()
    pack = packed_strings(1 + total // BUCKET_STRINGS, bit_table(repeated),
                          frequent["minimiser"].to_numpy(np.int64).astype(np.uint64))
    return texts.mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(repeated_windows, REPEATS)


KEPT = "struct<n_words:bigint,n_removed:bigint,text:string>"


def kept_words(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """The words outside all repeats, joined by spaces. A repeat is its start shifted by 32 bits, and its windows."""
    found = []
    for text, runs in zip(texts.cast(pa.binary()), repeats):
        words = (text.as_py() or b"").split()
        kept = words
        if runs.is_valid:
            stays = np.ones(len(words), bool)
            for run in runs.as_py():
                start, windows = run >> 32, run & 0xFFFFFFFF
                stays[start:start + windows + WINDOW - 1] = False
            kept = list(compress(words, stays.tolist()))
        found.append((len(words), len(words) - len(kept), b" ".join(kept)))
    counts, removed, texts = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
        ["n_words", "n_removed", "text"])


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents without the words of repeated passages, which ``n_removed`` counts of ``n_words``.

    The words that stay are joined by single spaces. Columns named ``n_words`` and
    ``n_removed`` are replaced; all others are kept.
    """
    prepare_workers(documents.sparkSession)
    unique = documents.groupBy("doc_id").count().where("count > 1").isEmpty()
    version: Column = F.lit(0).cast("long") if unique else F.coalesce(F.xxhash64("text"), F.lit(0))
    texts = documents.select(F.struct("*").alias("row"), "text", version.alias("version"),
                             F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("document"))
    mark = F.shiftleft("start", 32).bitwiseOR(F.col("windows"))
    marks = materialize(find_repeats(texts.select("document", "version", "text"))
                        .groupBy("document", "version").agg(F.collect_list(mark).alias("repeats")))
    size = marks.agg(F.sum(1 + F.size("repeats"))).first()[0] or 0
    marked = texts.join(F.broadcast(marks) if size <= BROADCAST_MARKS else marks, ["document", "version"], "left")
    others = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    return marked.select(*others, F.arrow_udf(kept_words, KEPT)("text", "repeats").alias("kept")).select(
        *[c for c in documents.columns if c not in ("text", "n_words", "n_removed")], "kept.*")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, how many of them were removed, and a digest of the others."""
    kept = cut_repeated_passages(load(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
