"""A linear-chain conditional random field that gives every word of a text a label.

A word's own score for a label sums weights of its byte trigrams (with its borders), its first and
last two and three bytes, and of the word itself if it is in the lexicon. Learned transition
weights tie neighbouring words together. Forward-backward gives each word's label probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from platewise.llm.words import Words, hash_spans

BUCKETS = 1 << 15
RUN_WORDS = 12
LEAST_RUNS = 64
LEXICON_USES = 5


class WordFeatures(NamedTuple):
    trigrams: np.ndarray
    """hashed trigrams of all words, one after the other"""
    offsets: np.ndarray
    """where each word's trigrams begin"""
    whole: np.ndarray
    """five features per word: affixes and lexicon entry"""


class Tagger(NamedTuple):
    labels: list[str]
    lexicon: np.ndarray
    """sorted hashes of its words"""
    weights: np.ndarray
    """one row per feature, one column per label"""
    transitions: np.ndarray
    """score of a label (column) after another (row)"""


def _bucket(code: np.ndarray, kind: int) -> np.ndarray:
    return ((code * 5 + kind) * 0x9E3779B1 >> 12 & BUCKETS - 1).astype(np.int32)


def word_features(words: Words, lexicon: np.ndarray) -> WordFeatures:
    start, end = words.start, words.end
    length = end - start
    offsets = np.cumsum(length) - length
    at = np.arange(length.sum()) + np.repeat(start - offsets, length)
    data = np.concatenate([words.data, [32, 32, 32]]).astype(np.int64)  # words have white space or a text's end around them
    before = data[at - 1]
    before[offsets] = 32
    after = data[at + 1]
    after[offsets + length - 1] = 32
    byte = lambda position: np.where((position >= start) & (position < end), data[np.clip(position, 0, len(data) - 1)], 32)
    first2, last2 = byte(start) << 8 | byte(start + 1), byte(end - 2) << 8 | byte(end - 1)
    hashes = hash_spans(words.data, start, end)
    entry = np.searchsorted(lexicon, hashes)
    known = lexicon[np.minimum(entry, len(lexicon) - 1)] == hashes if len(lexicon) else np.zeros(len(hashes), dtype=bool)
    whole = np.stack([
        _bucket(first2, 1), _bucket(first2 << 8 | byte(start + 2), 2),
        _bucket(last2, 3), _bucket(byte(end - 3) << 16 | last2, 4),
        np.where(known, entry, len(lexicon)) + BUCKETS,
    ], axis=1)
    return WordFeatures(_bucket(before << 16 | data[at] << 8 | after, 0), offsets, whole)


def word_scores(features: WordFeatures, weights: np.ndarray) -> np.ndarray:
    """Score of each word (row) for each label."""
    if not len(features.offsets):
        return np.zeros((0, weights.shape[1]), dtype=np.float32)
    scores = np.add.reduceat(weights[features.trigrams], features.offsets, axis=0)
    for column in features.whole.T:
        scores += weights[column]
    return scores


def label_chances(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Label probabilities of each word, given all words of its text.

    Text i has the words first[i]:first[i] + length[i]. All texts advance together, word by word.
    """
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    steps = int(length[0]) if len(length) else 0
    going = np.searchsorted(-length, -np.arange(steps), side="left")  # texts with a word at each step
    move = np.exp(transitions - transitions.max()).astype(np.float32)
    own = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    forward = np.empty_like(own)
    state = np.ones((len(first), own.shape[1]), dtype=np.float32)
    for t in range(steps):
        at = first[: going[t]] + t
        state = own[at] * (state[: going[t]] @ move if t else 1)
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    chances = forward
    back = np.ones((len(first), own.shape[1]), dtype=np.float32)
    for t in range(steps - 2, -1, -1):
        n = going[t + 1]
        at = first[:n] + t
        new = (own[at + 1] * back[:n]) @ move.T
        back[:n] = new / new.sum(axis=1, keepdims=True)
        chances[at] *= back[:n]
    return chances / chances.sum(axis=1, keepdims=True) if len(chances) else chances


def fit(words: Words, text_labels: np.ndarray, labels: list[str], epochs: int = 6, seed: int = 1) -> Tagger:
    """Learn from texts that are each in one language.

    Runs of neighbouring words are dealt out to training sequences at random, so that most
    sequences change the language somewhere, as code-switched text does.
    """
    hashes, uses = np.unique(hash_spans(words.data, words.start, words.end), return_counts=True)
    lexicon = hashes[uses >= LEXICON_USES]
    features = word_features(words, lexicon)
    label = np.repeat(text_labels, np.diff(words.offsets))
    random = np.random.default_rng(seed)
    # A language's texts follow one another in its runs, so short texts teach as well; its last run is
    # filled up with its first words, and a few runs are repeated until there is a batch.
    own_words = [np.flatnonzero(label == k) for k in range(len(labels))]
    runs_of = [np.resize(own, (-(-len(own) // RUN_WORDS), RUN_WORDS)) for own in own_words if len(own)]
    run_words = np.concatenate(runs_of) if runs_of else np.zeros((0, RUN_WORDS), dtype=np.int64)
    if 0 < len(run_words) < LEAST_RUNS:
        run_words = np.resize(run_words, (LEAST_RUNS // len(run_words) * len(run_words), RUN_WORDS))
    size = len(labels)
    weights = np.zeros((BUCKETS + len(lexicon) + 1, size), dtype=np.float32)
    transitions = np.zeros((size, size), dtype=np.float32)
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    lengths = np.diff(np.append(features.offsets, len(features.trigrams)))
    runs, batch = 4, 256
    for _ in range(epochs):
        dealt = random.permutation(run_words)
        for at in range(0, len(dealt) - runs + 1, runs * batch):
            chosen = dealt[at : at + runs * batch]
            chosen = chosen[: len(chosen) // runs * runs]
            word = chosen.ravel()
            n = lengths[word]
            offsets = np.cumsum(n) - n
            trigrams = features.trigrams[np.arange(n.sum()) + np.repeat(features.offsets[word] - offsets, n)]
            own = WordFeatures(trigrams, offsets, features.whole[word])
            scores = word_scores(own, weights)
            length = np.full(len(chosen) // runs, runs * RUN_WORDS)
            chances = label_chances(scores, transitions, np.arange(len(length)) * runs * RUN_WORDS, length)
            wanted = np.eye(size, dtype=np.float32)[label[word]]
            error = wanted - chances
            # Expected label pairs, from the words' own chances and the transition weights.
            inner = np.arange(len(word)).reshape(len(length), -1)[:, :-1].ravel()
            pair = chances[inner][:, :, None] * np.exp(transitions)[None] * chances[inner + 1][:, None, :]
            pair /= np.maximum(pair.sum(axis=(1, 2), keepdims=True), 1e-30)
            move_step = (wanted[inner].T @ wanted[inner + 1] - pair.sum(axis=0)) / len(length)
            step = np.zeros_like(weights)
            for k in range(size):
                step[:, k] = np.bincount(own.trigrams, np.repeat(error[:, k], n), len(weights))
                for column in own.whole.T:
                    step[:, k] += np.bincount(column, error[:, k], len(weights))
            step = step / len(length) - 1e-5 * weights
            step[-1] = 0  # words outside the lexicon have no entry
            squares += step**2
            weights += 0.2 * step / np.sqrt(squares)
            move_squares += move_step**2
            transitions += 0.2 * move_step / np.sqrt(move_squares)
    return Tagger(labels, lexicon, weights, transitions)
