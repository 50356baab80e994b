"""Finds stretches of a text that repeat one sequence of words over and over, and writes them once.

A run is a stretch of neighbouring words with smallest period q (words q apart are identical) that is
at least `MIN_WORDS` and two periods long and that no neighbouring word extends. The last two periods of
each run are a square: the suffixes of the text at its two halves agree in exactly q words. In the
enhanced suffix array they lie in one interval of lcp q, in different children. So of each interval the
suffixes of the smaller child are held against the ranks of the suffixes q words before and after them;
the squares found are then turned to the left as far as they go, which gives the run.

All texts of about a megabyte share one suffix array of their words, in which no two texts have a word in
common. Memory grows with the longest text: some 200 bytes for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from platewise.llm.words import mix, split_words, window_hashes, word_hashes

MIN_WORDS = 12
RUN_TYPE = "struct<start: long, length: long, period: long>"


def block_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """The order of the blocks of 1, 2, 4, ... words at every place, up to the width where all differ.

    Equal blocks have equal ranks. Each level ends with -1 for the place after the last word.
    """
    levels, width = [], 1
    rank = np.unique(codes, return_inverse=True)[1]
    while True:
        levels.append(np.append(rank, -1).astype(np.int32))
        if rank.max() + 1 == len(rank):
            return levels
        after = np.zeros(len(rank), dtype=np.int64)
        after[:-width] = rank[width:] + 1
        rank = np.unique(rank * np.int64(len(rank) + 1) + after, return_inverse=True)[1]
        width *= 2


def common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at places a and b (never the same) have in common."""
    first = a
    for k in reversed(range(len(levels) - 1)):
        same = (levels[k][a] == levels[k][b]).astype(np.int64) << k
        a, b = a + same, b + same
    return a - first


def turned_left(levels: list[np.ndarray], a: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The first place from which on all words up to a equal those one period later."""
    for k in reversed(range(len(levels) - 1)):
        width = 1 << k
        a = a - np.where((a >= width) & (levels[k][a - width] == levels[k][a + period - width]), width, 0)
    return a


def children(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place r between two suffixes, the ranks lo and hi of the interval that it parts.

    lcp[r] belongs to the suffixes of ranks r - 1 and r; lcp[0] and the last value are below all others.
    The suffixes lo..r-1 and r..hi-1 agree in exactly lcp[r] words.
    """
    least = [lcp]
    while (step := 1 << (len(least) - 1)) < len(least[-1]):
        least.append(np.minimum(least[-1][:-step], least[-1][step:]))
    lo = np.arange(len(lcp))
    hi = lo + 1
    for k in reversed(range(len(least))):
        width, last = 1 << k, len(least[k]) - 1
        lo = lo - np.where((lo >= width) & (least[k][np.clip(lo - width, 0, last)] > lcp), width, 0)
        hi = hi + np.where((hi <= last) & (least[k][np.minimum(hi, last)] >= lcp), width, 0)
    return lo - 1, hi


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of each square whose next word breaks the repetition."""
    rank = levels[-1][:-1].astype(np.int64)
    n = len(rank)
    suffix = np.empty(n, dtype=np.int64)
    suffix[rank] = np.arange(n)
    lcp = np.full(n + 1, -1, dtype=np.int32)
    lcp[1:n] = common_words(levels, suffix[:-1], suffix[1:])
    lo, hi = children(lcp)
    parted = np.flatnonzero(lcp > 0)
    lo, hi, depth = lo[parted], hi[parted], lcp[parted].astype(np.int64)
    left = parted - lo <= hi - parted
    first, size = np.where(left, lo, parted), np.where(left, parted - lo, hi - parted)
    other, others_end = np.where(left, parted, lo), np.where(left, hi, parted)
    node = np.repeat(np.arange(len(parted)), size)
    at = suffix[np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size) + first[node]]
    starts, halves = [], []
    for sign in (1, -1):
        partner = at + sign * depth[node]
        inside = (partner >= 0) & (partner < n)
        found = rank[np.where(inside, partner, 0)]
        hit = np.flatnonzero(inside & (found >= other[node]) & (found < others_end[node]))
        starts.append(np.minimum(at[hit], partner[hit]))
        halves.append(depth[node[hit]])
    return np.concatenate(starts), np.concatenate(halves)


def find_runs(codes: np.ndarray) -> np.ndarray:
    """One row (start, length, period) for each run of a sequence of word codes, by start and period."""
    if not len(codes):
        return np.zeros((0, 3), dtype=np.int64)
    levels = block_ranks(codes)
    at, period = branching_squares(levels)
    start, end = turned_left(levels, at, period), at + 2 * period
    long = end - start >= MIN_WORDS
    start, end, period = start[long], end[long], period[long]
    # Two or more periods taken together give the same stretch; the smallest one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end - start, period], axis=1)[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repetitive(words) -> np.ndarray:
    """The texts in which five neighbouring words come twice; a run has no fewer."""
    n = np.diff(words.offsets)
    windows = window_hashes(word_hashes(words))
    owner = np.repeat(np.arange(len(n)), n)[: len(windows)]
    whole = np.arange(len(windows)) + 5 <= words.offsets[1:][owner]
    keys, owner = mix(windows[whole] + owner[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), owner[whole]
    order = np.argsort(keys)
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    return np.unique(owner[order[again]])


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that a run repeats."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def text_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text and its words without the repetitions."""
    for words in split_words(texts, lower=False):
        data = words.data.tobytes()
        split = [data[a:b].split() for a, b in zip(words.texts[:-1].tolist(), words.texts[1:].tolist())]
        chosen = _repetitive(words).tolist()
        codes: list[int] = []
        for text in chosen:
            known = {word: code for code, word in enumerate(dict.fromkeys(split[text]), len(codes))}
            codes += map(known.__getitem__, split[text])
        runs = find_runs(np.array(codes, dtype=np.int64))
        sizes = np.cumsum([0] + [len(split[text]) for text in chosen])
        cuts = np.searchsorted(runs[:, 0], sizes)
        found = {text: runs[a:b] - [first, 0, 0] for text, first, a, b in zip(chosen, sizes, cuts, cuts[1:])}
        none = runs[:0]
        for text, its_words in enumerate(split):
            its_runs = found.get(text, none)
            yield its_runs, _collapse(its_words, its_runs)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """All columns of the documents plus `runs` and `collapsed` (replacing columns so named).

    `runs` has the runs of the text by start and period. `collapsed` is the text with the first period of
    each run only; its words are joined by one space. A null text, an empty one or one of white space only
    has no runs and collapses to an empty text. Rows are worked on one by one, so repeated rows and ids stay
    as they are; an empty table stays empty.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [np.zeros((0, 3), dtype=np.int64)], []
            for its_runs, rest in text_runs(batch["text"]):
                runs.append(its_runs)
                collapsed.append(rest)
            ends = pa.array(np.cumsum([len(its_runs) for its_runs in runs]), pa.int32())
            rows = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], ["start", "length", "period"])
            batch = batch.append_column("runs", pa.ListArray.from_arrays(ends, rows))
            yield batch.append_column("collapsed", pa.array(collapsed, pa.binary()).cast(pa.string()))

    kept = documents.drop("runs", "collapsed")
    added = StructType.fromDDL(f"runs array<{RUN_TYPE}>, collapsed string")
    return kept.mapInArrow(describe, StructType(kept.schema.fields + added.fields))
