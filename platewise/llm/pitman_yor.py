"""A hierarchical Pitman-Yor model of words and of how they are spelled.

Words are dishes of one restaurant, to which the restaurants of the words that follow a given word
back off. A new table draws its word from a spelling model: restaurants
for the next byte after the two bytes before it, whose new tables are customers of the restaurant
for one byte before, and so on down to all bytes being alike. Contexts with the same ending
therefore share a parent. Seating arrangements are sampled dish by dish: all customers of a dish
leave and take their seats again, given everybody else. Predictions average over the samples.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from platewise.llm.words import mix

STRENGTH = 1.0
END = 0x20
"""Byte that ends a word, and pads what comes before it; it can't be inside one."""


class Spelling(NamedTuple):
    """Predictive probabilities of the next byte; at most 256 ** 3 entries, whatever the corpus."""

    seen: np.ndarray
    """sorted trigrams of bytes that have customers"""
    own: np.ndarray
    """probability of their own tables"""
    left: np.ndarray
    """by context of two bytes: what is left for the parent"""
    parent: np.ndarray
    """by bigram: probability of its second byte"""


class Sample(NamedTuple):
    """What a sampled arrangement says of words: the tables of all words, and the spelling model."""

    tables: float
    spelling: Spelling


def seat(customers: np.ndarray, new_weight: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Tables of each dish after its customers sat down one by one.

    With n customers at t tables, the next one opens a table with odds new_weight : n - discount * t.
    Between two new tables that is a product over n, which is inverted to jump to the next one.
    """
    tables = (customers > 0).astype(np.float64)
    active = np.flatnonzero(customers > 1)
    seated = np.ones(len(active))
    step = 0
    while len(active):
        step += 1
        weight, held = np.maximum(new_weight[active], 1e-12), discount * tables[active]
        draw = (mix(seeds[active] + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(11)) * 2.0**-53
        with np.errstate(over="ignore", divide="ignore"):
            seated = np.ceil((seated - held + weight) * draw ** (-1 / weight) + held - weight)
        more = seated < customers[active]
        active, seated = active[more], seated[more] + 1
        tables[active] += 1
    return tables


def _restaurants(customers: np.ndarray, tables: np.ndarray, context: np.ndarray, contexts: int, discount: float):
    """Probability of each dish's own tables, and by context what is left for the parent."""
    total = STRENGTH + np.bincount(context, customers, contexts)
    own = (customers - discount * tables) / total[context]
    return own, (STRENGTH + discount * np.bincount(context, tables, contexts)) / total


def sample_spelling(grams: np.ndarray, customers: np.ndarray, before: Spelling | None, sweep: int) -> Spelling:
    """Seat the bytes of all words' tables: trigrams (sorted, distinct) with their customers."""
    discount = 0.5
    seeds = mix(grams.astype(np.uint64) + np.uint64(sweep << 32))
    parent = before.parent if before else np.full(1 << 16, 1 / 256)
    kinds = np.bincount(grams >> 8, minlength=1 << 16)
    tables = seat(customers, (STRENGTH + discount * kinds[grams >> 8]) * parent[grams & 0xFFFF], discount, seeds)
    own, left = _restaurants(customers, tables, grams >> 8, 1 << 16, discount)

    every = np.arange(1 << 16)
    pairs = np.bincount(grams & 0xFFFF, tables, 1 << 16)
    kinds = np.bincount(every >> 8, pairs > 0, 256)
    pair_tables = seat(pairs, (STRENGTH + discount * kinds[every >> 8]) / 256, discount, mix(every.astype(np.uint64) + seeds[:1].sum()))
    singles = np.bincount(every & 255, pair_tables, 256)
    single_tables = np.minimum(singles, 1.0)
    single_own, single_left = _restaurants(singles, single_tables, np.zeros(256, dtype=int), 1, discount)
    by_byte = single_own + single_left[0] / 256
    pair_own, pair_left = _restaurants(pairs, pair_tables, every >> 8, 256, discount)
    return Spelling(grams, own, left, pair_own + pair_left[every >> 8] * by_byte[every & 255])


def spell(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(trigrams, offsets): every byte of each word and its end, with the two bytes before it."""
    length = end - start + 1
    offsets = np.concatenate([[0], np.cumsum(length)])
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], length)
    at = np.repeat(start, length) + within
    data = np.append(data, END).astype(np.int64)
    byte = np.where(within == np.repeat(length - 1, length), END, data[np.minimum(at, len(data) - 1)])
    one = np.where(within > 0, data[np.maximum(at - 1, 0)], END)
    two = np.where(within > 1, data[np.maximum(at - 2, 0)], END)
    return two << 16 | one << 8 | byte, offsets


def spelling_probability(spelling: Spelling | None, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of each word under the spelling model; before any sample, all bytes are alike."""
    if spelling is None:
        return 256.0 ** -np.diff(offsets)
    at = np.minimum(np.searchsorted(spelling.seen, grams), len(spelling.seen) - 1)
    own = np.where(spelling.seen[at] == grams, spelling.own[at], 0)
    chance = own + spelling.left[grams >> 8] * spelling.parent[grams & 0xFFFF]
    return np.exp(np.maximum(np.add.reduceat(np.log(chance), offsets[:-1]), -690.0)) if len(grams) else np.zeros(0)
