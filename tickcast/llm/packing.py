"""Best-fit packing: place tokenised documents into as few sequences as possible.

A document's ids end with id 1. One longer than a sequence is cut into full
sequences and a last piece. Pieces and gaps are range-sorted by size, and equal
sizes are handled in bulk: in each sweep the largest unplaced size meets its
successor, the smallest gap that holds it; competing pieces are settled by rank;
the gaps shrink, and the next sweep begins. As sizes are whole numbers up to the
sequence length, the sweeps need one count per size and no single piece. Spark
counts and ranks the pieces and joins each to the run of gaps its rank falls in.

Null and empty texts become the single id 1. Repeated documents are packed like
any others. An empty table gives no pieces.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickcast.llm.common import load, prepare_workers
from tickcast.llm.word_hashes import hash_strings
from tickcast.session import materialize

SEQUENCE_LENGTH = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters tokenised at once; a longer text goes alone.
CHUNK_CHARS = 1 << 20
#: Words given to the tokenizer at once; its results take much memory.
ENCODED_WORDS = 5_000
#: Memory for the ids of words that a worker keeps.
REMEMBERED_BYTES = 48 << 20

PIECES = T.ArrayType(T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]))


def stem_and_mark(word: str) -> tuple[str, str]:
    """Two parts whose ids in a row are the word's, many words having the same parts.

    A letter and the mark after it never share a token, and case does not matter.
    """
    stem = word.rstrip(".,;:!?")
    if not stem[-1:].lower().isalpha() or "<|" in word:
        return word, ""
    return stem.lower() if stem.isascii() else stem, word[len(stem):]


class WordIds:
    """Ids of words, found by the words' hashes until the memory for them is full."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        """Sorted hashes with each word's place in ``ends``; its ids lie between that end and the next."""
        self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """The places of the words."""
        if self.hashes.nbytes + self.places.nbytes + self.ids.nbytes + self.ends.nbytes > REMEMBERED_BYTES:
            self.forget()
        hashes = hash_strings(words)
        new = ~self.known(hashes)
        if new.any():
            self.learn(words.filter(pa.array(new)).to_pylist(), hashes[new])
        return self.find(hashes)

    def learn(self, words: list[str], hashes: np.ndarray) -> None:
        parts = [stem_and_mark(word) for word in words]
        cut = np.array([part != (word, "") for part, word in zip(parts, words)])
        whole = pa.array({part for pair in parts for part in pair}, pa.string())
        whole = whole.filter(pa.array(~self.known(hash_strings(whole))))
        for k in range(0, len(whole), ENCODED_WORDS):
            part = whole[k:k + ENCODED_WORDS]
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(part.to_pylist(), add_special_tokens=False)]
            sizes = np.fromiter(map(len, encoded), np.int64, len(part))
            self.add(hash_strings(part), np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum()),
                     np.cumsum(sizes))
        fresh = cut & ~self.known(hashes)
        if fresh.any():
            pairs = chain.from_iterable(compress(parts, fresh.tolist()))
            ids, ends = self.gather(self.find(hash_strings(pa.array(pairs, pa.string()))))
            self.add(hashes[fresh], ids, ends[2::2])

    def add(self, hashes: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        places = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(hashes), dtype=np.int32)
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.places = np.insert(self.places, at, places[order])
        self.ids = np.append(self.ids, ids)
        self.ends = np.append(self.ends, self.ends[-1] + ends)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.searchsorted(self.hashes, hashes) % len(self.hashes)] == hashes

    def find(self, hashes: np.ndarray) -> np.ndarray:
        return self.places[np.searchsorted(self.hashes, hashes)]

    def gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids at the places in a row, and where each place's ids begin and end."""
        lengths = self.ends[places + 1] - self.ends[places]
        ends = np.append(0, np.cumsum(lengths))
        return self.ids[np.repeat(self.ends[places] - ends[:-1], lengths) + np.arange(ends[-1])], ends


word_ids = lru_cache(maxsize=1)(WordIds)


def token_ids(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in a row, and each text's end in them.

    No token spans white space, so each distinct word is tokenised once.
    """
    known = word_ids(definition)
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    places = known.look_up(coded.dictionary)
    ids, ends = known.gather(places[coded.indices.to_numpy()])
    return ids, ends[np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))]


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of the texts with about ``CHUNK_CHARS`` bytes each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + CHUNK_CHARS, "right")))
        yield texts.slice(at, stop - at)
        at = stop


def tokenized_pieces(documents: DataFrame, tokenizer_path: str,
                     length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The other columns of the documents with ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds unsigned little-endian 32-bit numbers. The tokenizer's file is
    read here and travels to the workers with the function.
    """
    prepare_workers(documents.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        cut_texts = []
        for chunk in chunks(texts.fill_null("")):
            ids, ends = token_ids(chunk, definition)
            for start, end in zip(np.append(0, ends[:-1]), ends):
                whole = np.append(ids[start:end], np.uint32(END_ID)).astype("<u4")
                cut_texts.append([(k, at, len(part := whole[at:at + length]), part.tobytes())
                                  for k, at in enumerate(range(0, len(whole), length))])
            pa.default_memory_pool().release_unused()
        return pa.array(cut_texts, pa.list_(pa.struct([
            ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])))

    others = [c for c in documents.columns if c not in ("text", "piece", "start", "length", "ids")]
    return documents.select(*others, F.explode(cut("text")).alias("p")).select(*others, "p.*")


def best_fit_runs(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Sweep all sizes, largest first, over the gaps.

    ``counts`` has the pieces of each size. A run ``(size, first_rank, pieces,
    first_sequence, per_sequence, offset)`` places pieces of one size by rank:
    ``per_sequence`` in each of consecutive sequences, from ``offset`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    runs, opened = [], 0

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, number))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            k = bisect_left(sizes, size)
            if k < len(sizes):
                gap = sizes[k]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del sizes[k]
            else:
                gap, first, number = length, opened, -(-left // (length // size))
                opened += number
            each = gap // size
            used = min(number, -(-left // each))
            placed = min(left, used * each)
            runs.append((size, rank, placed, first, each, length - gap))
            over = used * each - placed
            leave(gap - each * size, first, used - (over > 0))
            leave(gap - (each - over) * size, first + used - 1, int(over > 0))
            leave(gap, first + used, number - used)
            rank, left = rank + placed, left - placed
    return runs


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``length`` ids.

    A size's pieces are ranked by partition and place in it, so a frequent size
    is ranked by many tasks. There are about as many runs as sizes, and they are
    broadcast.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.withColumns({
        "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    counts = materialize(pieces.groupBy("length", "_part").agg(F.count("*").alias("_n")))
    sizes = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(
        best_fit_runs(sizes, length),
        "_size long, _first_rank long, _pieces long, _first long, _each long, _gap_at long")
    before = counts.select("length", "_part", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before"))
    local = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = (pieces.withColumn("_local", local).join(before, ["length", "_part"])
              .withColumn("_rank", F.col("_before") + F.col("_local")))
    placed = ranked.join(F.broadcast(runs), (F.col("length") == F.col("_size"))
                         & F.col("_rank").between(F.col("_first_rank"),
                                                  F.col("_first_rank") + F.col("_pieces") - 1))
    nth = F.col("_rank") - F.col("_first_rank")
    return placed.select(
        *[c for c in pieces.columns if c not in ("_part", "_row")],
        (F.col("_first") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_gap_at") + nth % F.col("_each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; per piece its place, and a CRC-32 of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenized_pieces(load(spark, tables_dir, "documents", "doc_id", "text"), path)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces)
