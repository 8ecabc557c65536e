"""Hashes of words and word runs for whole slices of texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.llm.batches import offsets

#: Bytes of text that are hashed at once.
SLICE_BYTES = 4_000_000

_RANDOM = np.random.default_rng(20240501)
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_PLACE = _RANDOM.integers(0, 2**64, 4096, np.uint64) | np.uint64(1)
#: Letters, digits and all characters beyond ASCII make words.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """64-bit values scattered over the whole range."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_bytes(text: Column) -> Column:
    """The form of a text that ``hashed_words`` takes: lower case, null as empty."""
    return F.lower(F.coalesce(text, F.lit(""))).cast("binary")


@dataclass
class HashedWords:
    """Hashes of all words, and where each text's words start."""
    words: np.ndarray
    bounds: np.ndarray


def hashed_words(texts: pa.Array) -> HashedWords:
    """Hash the words of lower-case texts given as binary cells."""
    at = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = at[:-1][at[:-1] < len(data)]
    begins[edge] = inside[edge]  # a word ends with its text
    begin = np.flatnonzero(begins)
    counts = np.searchsorted(begin, at)
    if not len(begin):
        return HashedWords(np.zeros(0, np.uint64), counts)
    letters = data[inside]
    first = np.flatnonzero(begins[inside])
    place = np.arange(len(letters)) - np.repeat(first, np.diff(np.r_[first, len(letters)]))
    return HashedWords(mixed(np.add.reduceat(_BYTE[letters] * _PLACE[place & 4095], first)), counts)


def runs(hashed: HashedWords, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs start.
    A text with fewer words has one run of all its words; one without, none."""
    words, bounds = hashed.words, hashed.bounds
    n = np.diff(bounds)
    total = np.zeros(len(words), np.uint64)
    place = np.arange(len(words))
    last = np.repeat(bounds[1:], n)
    for i in range(size):
        own = place + i < last
        total[own] += words[place[own] + i] * _PLACE[i]
    whole = (place + size <= last) | (place == np.repeat(bounds[:-1], n))
    return mixed(total[whole]), offsets(np.where(n > 0, np.maximum(n - size + 1, 1), 0))
