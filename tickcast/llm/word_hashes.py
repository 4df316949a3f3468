"""Hashes of words and word runs, computed on the bytes of an Arrow text column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text scanned at once; a longer text goes alone.
SCAN_BYTES = 1 << 18
MASK64 = (1 << 64) - 1


def _random_words(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, MASK64, count, np.uint64, endpoint=True)


#: A random value per byte; the multiplier that sets places apart, and its inverse.
BYTE_VALUES = _random_words(256, 1)
PLACE = 0x9E3779B97F4A7C15
UNPLACE = pow(PLACE, -1, 1 << 64)
RUN_FACTORS = _random_words(64, 2) | np.uint64(1)

_powers = {PLACE: np.ones(1, np.uint64), UNPLACE: np.ones(1, np.uint64)}


def power_table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        table = np.full(size, base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit spread over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(row, data, ends)``: the bytes of the texts from ``row`` on, and where each ends.

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + SCAN_BYTES, "right")) - 1
        stop = max(stop, row + 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row + 1:stop + 1] - offsets[row]
        row = stop


def letter_table(breaks: bytes, lower: bool = True) -> np.ndarray:
    """Per byte its value in a word's hash; zero for the bytes that part words."""
    table = BYTE_VALUES.copy()
    if lower:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[list(breaks)] = 0
    return table


def word_bounds(inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and stop: runs of ``inside`` bytes, parted at the texts' ends."""
    parted = np.zeros(len(inside) + 1, bool)
    parted[0] = parted[ends] = True
    starts = np.flatnonzero(inside & (parted[:-1] | ~np.append(False, inside[:-1])))
    stops = np.flatnonzero(inside & (parted[1:] | ~np.append(inside[1:], False))) + 1
    return starts, stops


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the bytes' values by place; their differences give the hashes of words."""
    return np.append(np.uint64(0), np.cumsum(values * power_table(PLACE, len(values)), dtype=np.uint64))


def placed_words(data: np.ndarray, ends: np.ndarray,
                 table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, and the bytes where each starts and stops."""
    values = table[data]
    starts, stops = word_bounds(values != 0, ends)
    sums = prefix_sums(values)
    return mixed((sums[stops] - sums[starts]) * power_table(UNPLACE, len(data))[starts]), starts, stops


def hash_words(data: np.ndarray, ends: np.ndarray,
               table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, each text's end among them, and each word's bytes."""
    hashes, starts, stops = placed_words(data, ends, table)
    return hashes, np.searchsorted(starts, ends), stops - starts


def hash_strings(texts: pa.Array) -> np.ndarray:
    """A hash of each whole text; the texts must not be null."""
    hashes = [np.empty(0, np.uint64)]
    for _, data, ends in text_bytes(texts):
        sums, starts = prefix_sums(BYTE_VALUES[data]), np.append(0, ends[:-1])
        hashes.append(mixed((sums[ends] - sums[starts]) * power_table(UNPLACE, len(data) + 1)[starts]))
    return np.concatenate(hashes)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; of all words if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs += words[k:len(words) - size + 1 + k] * RUN_FACTORS[k]
    return mixed(runs)
