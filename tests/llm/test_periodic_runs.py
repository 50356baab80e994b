"""Periodic runs of words, held against a search that tries every period."""

import random

import pyarrow as pa

from platewise.llm.periodic_runs import collapse_runs, text_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(12, 2 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repetitions(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def looping_text(rng):
    """A made-up text of repeated passages with breaks, some of them inside others."""
    known = [rng.choice("abcdefg") * rng.randint(1, 3) for _ in range(rng.choice([1, 2, 4, 9]))]
    words = []
    for _ in range(rng.randint(0, 6)):
        passage = [rng.choice(known) for _ in range(rng.randint(1, 9))] * rng.randint(1, 8)
        words += passage[: rng.randint(1, 50)]
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_match_a_search_of_every_period():
    rng = random.Random(11)
    for _ in range(300):
        texts = [looping_text(rng) for _ in range(rng.randint(1, 5))]
        for text, (runs, rest) in zip(texts, text_runs(pa.array(texts))):
            want = all_runs(text.split())
            assert [tuple(run) for run in runs.tolist()] == want
            assert rest.decode() == without_repetitions(text.split(), want)


def test_odd_documents(spark):
    schema = "doc_id long, text string, runs string, struct string"
    loop = "one two three " * 5
    texts = [None, "", " \n\t ", "word", "same " * 12, "same " * 11, loop, loop, f"{loop} é " * 3, "go on " * 60_000]
    rows = [(i // 2, text, "old", "kept") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, schema).repartition(3)
    found = collapse_runs(documents)
    assert found.columns == ["doc_id", "text", "struct", "runs", "collapsed"]
    got = {(row.doc_id, row.text): ([tuple(run) for run in row.runs], row.collapsed) for row in found.collect()}
    for doc_id, text, _, _ in rows:
        words = (text or "").encode().split()
        want = all_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        runs, rest = got[doc_id, text]
        assert runs == want
        assert rest.encode().split() == without_repetitions([w.decode() for w in words], want).encode().split()
    assert found.count() == len(rows)
    assert collapse_runs(spark.createDataFrame([], schema)).count() == 0
