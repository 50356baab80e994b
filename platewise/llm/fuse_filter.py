"""Static three-way binary fuse filters over 64-bit keys.

A filter stores one byte for about 1.13 slots per key. Each key belongs to one slot in each of
three neighbouring segments, and the three bytes xor to the key's fingerprint. A key that was
built in is always found; another key is found by chance about once in 256.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from platewise.llm.words import mix


class FuseFilter(NamedTuple):
    seed: int
    segment: int
    """slots of a segment, a power of two"""
    slots: bytes


def _places(keys: np.ndarray, seed: int, segment: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots (one row each) and the fingerprint of every key."""
    hashes = mix(keys.astype(np.uint64) + np.uint64(seed))
    first = (hashes >> np.uint64(32)) * np.uint64(length - 2 * segment) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ (hashes >> np.uint64(18) & mask)
    third = (first + np.uint64(2 * segment)) ^ (hashes & mask)
    return np.stack([first, second, third]).astype(np.int64), (mix(hashes) & np.uint64(255)).astype(np.uint8)


def _peel(places: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slots): each key is alone in its slot once earlier rounds are taken out."""
    count = np.bincount(places.ravel(), minlength=length)
    keys = np.zeros(length, dtype=np.int64)
    for row in places:
        np.bitwise_xor.at(keys, row, np.arange(places.shape[1]))
    rounds, left, touched = [], places.shape[1], np.arange(length)
    while len(alone := touched[count[touched] == 1]):
        found, at = np.unique(keys[alone], return_index=True)
        rounds.append((found, alone[at]))
        left -= len(found)
        for row in places[:, found]:
            np.subtract.at(count, row, 1)
            np.bitwise_xor.at(keys, row, found)
        touched = np.unique(places[:, found])
    return rounds if left == 0 else None


def build(keys: np.ndarray) -> FuseFilter:
    """A filter over the given keys; repeated keys count once."""
    keys = np.unique(keys)
    n = max(2, len(keys))
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    length = max(3, math.ceil(wanted / segment) + 1) * segment
    for seed in range(1, 1000):
        places, fingerprints = _places(keys, seed, segment, length)
        if (rounds := _peel(places, length)) is not None:
            break
    else:
        raise RuntimeError("no seed separates these keys")
    slots = np.zeros(length, dtype=np.uint8)
    for found, at in reversed(rounds):
        rest = np.bitwise_xor.reduce(slots[places[:, found]], axis=0)  # slots[at] itself is still 0
        slots[at] = rest ^ fingerprints[found]
    return FuseFilter(seed, segment, slots.tobytes())


def contains(filter: FuseFilter, keys: np.ndarray) -> np.ndarray:
    slots = np.frombuffer(filter.slots, dtype=np.uint8)
    places, fingerprints = _places(keys, filter.seed, filter.segment, len(slots))
    return np.bitwise_xor.reduce(slots[places], axis=0) == fingerprints
