"""Words and their hashes for whole batches of texts, computed on the bytes of Arrow arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Letters A-Z are lower-cased first; all other characters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
"""Texts are worked on in groups of about this many bytes; a longer text is a group of its own."""

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C13
_RNG = np.random.default_rng(20240607)
_BYTE_VALUE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = _RNG.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """Words of texts first..first+len(offsets)-2 of a batch, in order."""

    first: int
    data: np.ndarray
    """bytes of the texts, A-Z lower-cased"""
    texts: np.ndarray
    """text i is data[texts[i]:texts[i + 1]]"""
    start: np.ndarray
    end: np.ndarray
    """word w is data[start[w]:end[w]]"""
    offsets: np.ndarray
    """text i has the words offsets[i]:offsets[i + 1]"""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_groups(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, text offsets) for groups of texts; null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def split_words(texts: pa.Array, lower: bool = True, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    for first, data, bounds in text_groups(texts, chunk_bytes):
        data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~IS_SPACE[data]
        change = inside[1:] != inside[:-1]
        start, end = inside[1:] & change, inside[:-1] & change
        # A word also ends where its text ends and the next text goes on without a space.
        joined = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        joined = joined[inside[joined] & inside[joined + 1]]
        start[joined] = True
        end[joined] = True
        start, end = np.flatnonzero(start), np.flatnonzero(end)
        yield Words(first, data, bounds, start, end, np.searchsorted(start, bounds))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each span; equal bytes give equal hashes."""
    powers, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def word_hashes(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.start, words.end)


def window_hashes(hashes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of `width` neighbouring words, by the run's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n] * _STEP[0]
    for k in range(1, width):
        total = total + hashes[k : k + n] * _STEP[k]
    return mix(total)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, shingles, offsets): the sorted distinct five-word shingles of each text.

    A text with one to four words has its whole word sequence as its only shingle; a text
    without words has none.
    """
    for words in split_words(texts):
        hashes, n = word_hashes(words), np.diff(words.offsets)
        windows = window_hashes(hashes)
        owner = np.repeat(np.arange(len(n)), n)[: len(windows)]
        last = words.offsets[1:][owner] - SHINGLE_WORDS
        whole = np.arange(len(windows)) <= last
        shingles, owner = windows[whole], owner[whole]
        short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
        if len(short):
            extra = np.zeros(len(short), dtype=np.uint64)
            for k in range(SHINGLE_WORDS - 1):
                has = n[short] > k
                extra[has] += hashes[words.offsets[short[has]] + k] * _STEP[k]
            shingles = np.concatenate([shingles, mix(extra + n[short].astype(np.uint64))])
            owner = np.concatenate([owner, short])
        order = np.lexsort((shingles, owner))
        shingles, owner = shingles[order], owner[order]
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        shingles, owner = shingles[new], owner[new]
        yield words.first, shingles, np.searchsorted(owner, np.arange(len(n) + 1))
