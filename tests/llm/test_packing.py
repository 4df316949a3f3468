"""Packing: ids equal the tokenizer's, places never overlap, few sequences."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.helpers import documents, sentence
from tickcast.llm.packing import TOKENIZER_FILE, best_fit_runs, pack_pieces, tokenized_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.mark.parametrize("length", [10, 64, 4096])
def test_runs_place_every_piece_without_gaps(length):
    rng = random.Random(length)
    for _ in range(40):
        counts = Counter(min(length, int(rng.expovariate(3 / length)) + 1) for _ in range(rng.randint(1, 2000)))
        placed, sequences = Counter(), defaultdict(list)
        for size, rank, pieces, first, each, offset in best_fit_runs(dict(counts), length):
            assert rank == placed[size]
            placed[size] += pieces
            for k in range(pieces):
                sequences[first + k // each].append((offset + k % each * size, size))
        assert placed == counts
        for parts in sequences.values():
            end = 0
            for offset, size in sorted(parts):
                assert offset == end
                end += size
            assert end <= length
        total = sum(size * n for size, n in counts.items())
        assert len(sequences) <= 1.05 * total / length + 2


def test_pieces_equal_the_tokenizers_ids(spark):
    rng = random.Random(5)
    texts = {1: None, 2: "", 3: "a.. b.,c D.! e-. f́. 9, A<|endoftext|>. <|ENDOFTEXT|>", 4: "É. İ. ΣΑΣ",
             5: "it's  A b\x85c d \t", 6: sentence(rng, 9000, "aeiounst"), 7: "same same", 8: "same same"}
    plain = Tokenizer.from_file(PATH)
    pieces = pack_pieces(tokenized_pieces(documents(spark, texts), PATH)).collect()
    whole = defaultdict(list)
    for row in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(whole[row.doc_id]) and row.length == len(ids) <= 4096
        whole[row.doc_id] += ids
    for key, text in texts.items():
        assert whole[key] == plain.encode(text or "", add_special_tokens=False).ids + [1]
    assert pieces[0].__fields__[:3] == ["doc_id", "lang", "source"]


def test_no_documents(spark):
    assert pack_pieces(tokenized_pieces(documents(spark, {1: "a"}).limit(0), PATH)).count() == 0
