"""Spelling variants, held against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from platewise.llm import spelling_variants as variants

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_variants(texts):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    found = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: count for word, count in found.items() if len(word) >= 6 and count >= 5}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    rows = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return rows


def misspelt_texts(rng):
    """Made-up words with made-up misspellings of each, from rare to frequent, some in chains."""
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abeéÀß") for _ in range(rng.randint(5, 9)))
        times = rng.choice([5, 40, 300])
        for _ in range(rng.randint(1, 6)):
            words += [word] * times
            i, letter = rng.randrange(len(word)), rng.choice("abeé")
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])
            times = max(4, times // rng.choice([1, 5, 7]))
    rng.shuffle(words)
    return [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]


@pytest.mark.parametrize("branch, leaf", [(20_000, 24), (10, 2), (1, 1)])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, branch, leaf):
    monkeypatch.setattr(variants, "BRANCH_WORDS", branch)
    monkeypatch.setattr(variants, "LEAF_WORDS", leaf)
    rng = random.Random(7)
    long = "ab" * 300
    texts = misspelt_texts(rng) + [None, "", "  ", "Àbeabe ÀBEABE ábeabe", "one-two_three4five"]
    texts += [f"{long} {long}a {long[1:]} b{long}c"] * 5 + ["melted MELTED mElted melted\n" * 30_000, "smelted,melter " * 9]
    rows = [(i // 2, text, "x", 1) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = variants.spelling_variants(documents)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, all_variants(texts)))


def test_texts_without_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert variants.spelling_variants(spark.createDataFrame([(1, "a few short ones", "", 0)], SCHEMA)).count() == 0
