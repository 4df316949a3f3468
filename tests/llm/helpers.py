"""Small made-up texts and plain versions of the word rules for the tests."""

from __future__ import annotations

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(words))


def words_of(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER))


def documents(spark, texts: dict, lang: str = "aa"):
    rows = [(key, text, lang, "s", len(text or "")) for key, text in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS)
