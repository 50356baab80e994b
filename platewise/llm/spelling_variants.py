"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Words stand in a trie by how often they hold the letters of each of twelve groups, one group after
another. One edit adds a letter to one group, takes one from another, or both. So a search that goes down
the trie may meet one letter too many and one too few in all; branches that need more are left out. The
words of the leaves it reaches are compared letter by letter.

The search begins as Spark jobs, which go down level by level until no branch has more than
`BRANCH_WORDS` words; then each branch is searched to its end, depth first, in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.groups import whole_runs
from platewise.storage import fresh_dir

MIN_LETTERS = 6
MIN_COUNT = 5
MORE_FREQUENT = 5
"""A word's form is a near word that occurs this many times as often, or more."""

LETTERS = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(0xC0, 0x100))]
"""A-Z, a-z and U+00C0-U+00FF; a word is an unbroken run of them."""

GROUPS = [8, 5, 2, 9, 6, 1, 3, 7, 4, 0, 10, 11]
"""Letters belong to the group of their code point modulo 12; groups with frequent letters come first."""

BRANCH_WORDS = 20_000
LEAF_WORDS = 24
"""Branches with no more words are compared word by word."""
COUNTED_WORDS = 300_000
"""Different words that a task counts before it passes them on."""

COMPARED_PAIRS = 1 << 18
LONG_WORD = 40


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): the words of all texts that have MIN_LETTERS letters and occur MIN_COUNT times, or more.

    Only A-Z are lower-cased.
    """
    word = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # Lower-casing bytes changes no letters but A-Z.
                counts.update(word.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(counts.values(), pa.int64())})
                    counts = Counter()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(counts.values(), pa.int64())})

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def deal_branches(words: DataFrame) -> DataFrame:
    """Words at the branches of the trie that they belong to or may have near words in.

    `branch` names a branch at depth `level`, `over` and `under` tell that the way there used the letter
    too many or too few, and `own` marks the branch where a word stands itself. A branch that is still too
    large at full depth is cut: its own words are dealt out, and all others come to every part.
    """
    spark = words.sparkSession
    root = fresh_dir(spark, "spelling")
    start = {"branch": F.lit(0).cast("long"), "over": F.lit(False), "under": F.lit(False), "own": F.lit(True)}
    large = words.select("word", "n").withColumns(start)
    done = []
    for level, group in enumerate(GROUPS, 1):
        letters = "".join(c for c in LETTERS if ord(c) % 12 == group)
        held = F.length("word") - F.length(F.translate("word", letters, ""))
        more = F.when(~F.col("over"), F.lit(1))
        fewer = F.when(~F.col("under"), F.lit(-1))
        steps = F.explode(F.array_compact(F.array(F.lit(0), more, fewer))).alias("step")
        met = large.select("word", "n", "branch", "over", "under", "own", held.alias("held"), steps).select(
            "word",
            "n",
            F.xxhash64("branch", F.col("held") + F.col("step")).alias("branch"),
            (F.col("over") | (F.col("step") == 1)).alias("over"),
            (F.col("under") | (F.col("step") == -1)).alias("under"),
            (F.col("own") & (F.col("step") == 0)).alias("own"),
        )
        sizes = met.filter("own").groupBy("branch").agg(F.count("*").alias("size"))
        sized = met.join(sizes, "branch").withColumns({"level": F.lit(level), "large": F.col("size") > BRANCH_WORDS})
        sized.write.partitionBy("large").parquet(f"{root}/{level}")
        sized = spark.read.schema(sized.schema).parquet(f"{root}/{level}")
        done.append(sized.filter("not large"))
        large = sized.filter("large")
        if large.isEmpty():
            break
    parts = F.ceil(F.col("size") / BRANCH_WORDS).cast("int")
    cut = large.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    done.append(
        cut.withColumn("own", F.col("own") & (F.pmod(F.xxhash64("word"), parts) == F.col("part")))
        .withColumn("branch", F.xxhash64("branch", "part"))
        .drop("part")
    )
    columns = ["branch", "level", "word", "n", "over", "under", "own"]
    dealt = done[0].select(columns)
    for branches in done[1:]:
        dealt = dealt.unionByName(branches.select(columns))
    return dealt


class Words:
    """Words of a branch: their letters, one byte each, and how many they have of each group."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        letters = "".join(words).encode("latin-1")
        self.size = np.array([len(word) for word in words])
        first = np.cumsum(self.size) - self.size
        data = np.frombuffer(letters, dtype=np.uint8)
        owner = np.repeat(np.arange(len(words)), self.size)
        self.groups = np.bincount(owner * 12 + data % 12, minlength=12 * len(words)).reshape(-1, 12)[:, GROUPS].T.copy()
        # One edit adds and removes one letter of this set at most.
        self.letters = np.bitwise_or.reduceat(np.uint64(1) << (data % 64).astype(np.uint64), first) if len(words) else first
        at = np.arange(len(data)) - first[owner]
        width = min(LONG_WORD, int(self.size.max(initial=0)))
        # The same letters from the left and from the right end.
        self.left = np.zeros((len(words), width), dtype=np.uint8)
        self.right = np.zeros((len(words), width), dtype=np.uint8)
        short = (self.size <= width)[owner]
        self.left[owner[short], at[short]] = data[short]
        self.right[owner[short], self.size[owner[short]] - 1 - at[short]] = data[short]

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether one edit turns word a into word b: all letters but one belong to a common beginning or end."""
        likely = np.flatnonzero(np.bitwise_count(self.letters[a] ^ self.letters[b]) <= 2)
        near = np.zeros(len(a), dtype=bool)
        near[likely] = self._one_edit(a[likely], b[likely])
        return near

    def _one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        longer = np.maximum(self.size[a], self.size[b])
        near = (a != b) & (np.abs(self.size[a] - self.size[b]) <= 1)
        short = np.flatnonzero(near & (longer <= self.left.shape[1]))
        long = np.flatnonzero(near & (longer > self.left.shape[1]))
        common = np.zeros(len(short), dtype=np.int64)
        for letters in (self.left, self.right):
            differ = letters[a[short]] != letters[b[short]]
            common += np.where(differ.any(axis=1), differ.argmax(axis=1), longer[short])
        near[short] = common >= longer[short] - 1
        near[long] = [one_edit(self.words[i], self.words[j]) for i, j in zip(a[long].tolist(), b[long].tolist())]
        return near


def one_edit(a: str, b: str) -> bool:
    """Whether two different words differ by one inserted, deleted or replaced letter."""
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def search_branch(words: Words, own: np.ndarray, seeking: np.ndarray, over: np.ndarray, under: np.ndarray, level: int) -> Iterator:
    """Pairs (seeking word, own word of the branch) that the letter counts from this level on allow."""
    if len(own) <= LEAF_WORDS or level == len(GROUPS):
        rows = max(1, COMPARED_PAIRS // max(1, len(own)))
        for first in range(0, len(seeking), rows):
            some = seeking[first : first + rows]
            yield np.repeat(some, len(own)), np.tile(own, len(some))
        return
    held, sought = words.groups[level][own], words.groups[level][seeking]
    for count in np.unique(held):
        step = count - sought
        ways = np.flatnonzero((step == 0) | ((step == 1) & ~over) | ((step == -1) & ~under))
        if len(ways):
            step = step[ways]
            yield from search_branch(
                words, own[held == count], seeking[ways], over[ways] | (step == 1), under[ways] | (step == -1), level + 1
            )


def _near_words(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, Words]]:
    words = Words(rows["word"].to_pylist())
    over, under, own = (rows[name].to_numpy() for name in ("over", "under", "own"))
    found = search_branch(words, np.flatnonzero(own), np.arange(len(own)), over, under, rows["level"][0].as_py())
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for a, b in found:
        held.append((a, b))
        if sum(len(a) for a, _ in held) >= COMPARED_PAIRS:
            a, b = (np.concatenate(side) for side in zip(*held))
            near = words.near(a, b)
            yield a[near], b[near], words
            held = []
    if held:
        a, b = (np.concatenate(side) for side in zip(*held))
        near = words.near(a, b)
        yield a[near], b[near], words


def _best_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each word in each branch: how many near words it has there and the most frequent of them."""
    for runs in whole_runs(batches, "branch"):
        branches = runs["branch"].to_numpy()
        cuts = [0, *(np.flatnonzero(branches[1:] != branches[:-1]) + 1).tolist(), len(branches)]
        for first, end in zip(cuts, cuts[1:]):
            rows = runs.slice(first, end - first).combine_chunks()
            n = rows["n"].to_numpy()
            for a, b, words in _near_words(rows):
                if not len(a):
                    continue
                # The order of latin-1 bytes is that of code points.
                names = np.array([word.encode("latin-1") for word in rows["word"].take(pa.array(b)).to_pylist()])
                order = np.lexsort((names, -n[b], a))
                a, b = a[order], b[order]
                new = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
                yield pa.RecordBatch.from_pydict({
                    "word": rows["word"].take(pa.array(a[new])).combine_chunks(),
                    "n_near": np.diff(np.append(new, len(a))),
                    "less": -n[b[new]],
                    "near": rows["word"].take(pa.array(b[new])).combine_chunks(),
                })


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): how many near words each word has, and the most frequent one.

    Of equally frequent ones, the smallest by code points counts. Words without near words are left out.
    """
    dealt = deal_branches(words).repartition("branch").sortWithinPartitions("branch")
    found = dealt.mapInArrow(_best_near, "word string, n_near long, less long, near string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    return best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of forms end. Each round doubles the steps taken.

    A form is more frequent than its word, so no way leads back, and a few rounds are enough.
    """
    spark = forms.sparkSession
    root = fresh_dir(spark, "spelling-roots")
    ways, number = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), 0
    while True:
        ways.write.parquet(f"{root}/{number}")
        ways, number = spark.read.parquet(f"{root}/{number}"), number + 1
        if ways.filter("open").isEmpty():
            return ways.select("word", "root")
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")
        )


def spelling_variants(documents: DataFrame) -> DataFrame:
    """One row for each word that occurs often enough: word, form, root, n, n_near, form_n.

    `form` is the most frequent near word if it occurs MORE_FREQUENT times as often as the word, or more,
    and else null, as `form_n`; `root` is reached from the word by following forms. Null and empty texts have
    no words, repeated rows count as often as they stand there, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    root = fresh_dir(spark, "words")
    count_words(documents).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    near_words(words).write.parquet(f"{root}/near")
    found = words.join(spark.read.parquet(f"{root}/near"), "word", "left")
    better = F.col("form_n") >= MORE_FREQUENT * F.col("n")
    found = found.select(
        "word",
        F.when(better, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("form_n")).alias("form_n"),
    )
    roots = follow_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
