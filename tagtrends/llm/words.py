"""Word and shingle hashes of many texts at once, as numpy arrays.

A word is a run of ASCII letters, digits and bytes of non-ASCII characters;
ASCII case and punctuation don't matter.  A shingle is five words in a row; a
text of one to four words has one shingle of all its words.  Hashes have 64
bits and depend on the words alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagtrends.llm.arrow import text_bytes

SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    hashes: np.ndarray  # one per word
    start: np.ndarray   # byte positions of the words in their slice
    end: np.ndarray
    first: np.ndarray   # n + 1 offsets: which words belong to which text
    offsets: np.ndarray  # n + 1 byte offsets of the texts


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives another order."""
    x = x ^ np.uint64((seed * 0xD1B54A32D192ED03 + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random value per byte, equal for both ASCII cases, 0 between words."""
    values = mix(np.arange(256, dtype=np.uint64), 7)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    inside = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
    return np.where(inside, values, np.uint64(0))


_VALUES = _byte_values()


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers of a fixed odd number modulo 2^64, or of its inverse, from 1 on."""
    steps = np.full(n, pow(_BASE, -1, 2**64) if inverse else _BASE, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def split_words(texts: pa.Array, letters: np.ndarray = _VALUES) -> Words:
    """The words of all texts; ``letters`` has a value per byte, 0 for those between words."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), offsets)
    values = letters[data]
    inside = values != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < n)]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    # a polynomial over the bytes, shifted back to the word's own start
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(n), out=total[1:])
    back = powers(n, inverse=True)
    hashes = mix((total[end] - total[start]) * back[start])
    return Words(hashes, start, end, np.searchsorted(start, offsets), offsets)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, and the n + 1 offsets that part them."""
    h, first = words.hashes, words.first
    count = np.diff(first)
    rolled = np.zeros(len(h), np.uint64)
    for k in range(min(SHINGLE, len(h))):
        rolled[:len(h) - k] = rolled[:len(h) - k] * np.uint64(_BASE) + h[k:]
    whole = np.arange(len(h)) + SHINGLE <= np.repeat(first[1:], count)
    for i in np.flatnonzero((count > 0) & (count < SHINGLE)):
        value = 0
        for x in h[first[i]:first[i + 1]].tolist():
            value = (value * _BASE + x + 1) % 2**64
        rolled[first[i]], whole[first[i]] = value, True
    made = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    return mix(rolled[whole]), np.concatenate(([0], np.cumsum(made)))
