"""Removes lines that repeat, exactly or nearly, within and across documents.

Lines are normalised (A-Z lower-cased, white space collapsed, digits alike from eight words on) and
equal ones form one class. Each class of lines with eight words or more has a MinHash sketch of its
pairs of neighbouring words; classes that agree in one of its sixteen blocks are compared by the whole
sketch, and all members of the groups that likely ones form by the edit similarity of their words. Of
each connected group the occurrence in the smallest doc_id, and there the first line, stays.

If a tenth of the words is edited, the most that counts as similar, two thirds of all word pairs are
still common to both lines or more. A block of three hashes then agrees in 0.3 of the cases, and one
of sixteen in 0.996.

Lines of fewer than eight words go only if they are equal, as one word is more than a tenth of them.
Their digits count, which are often all that tells them apart. Lines without a word and null texts stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.groups import alike_links, meet_in_blocks, whole_runs
from platewise.llm.words import Words, hash_spans, mix, split_words
from platewise.storage import fresh_dir

MIN_WORDS = 8
"""Lines with fewer words are compared as a whole only."""

BLOCKS, BLOCK_HASHES = 16, 3
SKETCH_BYTES = BLOCKS * BLOCK_HASHES
CHECK_BYTES = 2
"""Bytes per block behind the sketch. They depend on all bits of its hashes, so different blocks of many lines don't meet."""

LIKELY_BYTES = 20
"""Sketches of 48 bytes that agree in fewer are taken for different lines; similar ones agree in 32 on average, or more."""

SIMILARITY = 0.9
BUCKET_LINES = 2000
GROUP_LINES = 500

_FACTORS = np.random.default_rng(192).integers(1, 1 << 63, SKETCH_BYTES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def text_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each line with a word: text, line number, first word and end word."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.texts[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    owner = np.searchsorted(words.texts, start, side="right") - 1
    number = np.searchsorted(breaks, start) - np.searchsorted(breaks, words.texts[owner])
    first = np.searchsorted(words.start, start)
    end = np.append(first[1:], len(words.start))
    some = end > first
    return owner[some], number[some], first[some], end[some]


def _line_words(words: Words, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of all words; digits are alike in lines (first, end) of MIN_WORDS words or more."""
    long = np.repeat(end - first >= MIN_WORDS, end - first)
    data = words.data.copy()
    at = np.flatnonzero((data >= 48) & (data < 58))
    word = np.searchsorted(words.start, at, side="right") - 1
    data[at[long[word]]] = 48
    return hash_spans(data, words.start, words.end)


def sketch_lines(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One row per line, with a byte of the least hash of its word pairs for each of 48 hash functions, then the check bytes.

    The line's borders count as words. A pair that comes again is told from its earlier occurrences,
    so that a repetitive line does not hang on a few pairs.
    """
    n = end - first + 1
    begins = np.cumsum(n) - n
    line = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - begins[line] + first[line]
    padded, none = np.append(hashes, np.uint64(0)), np.uint64(0)
    pairs = mix(np.where(at > first[line], padded[at - 1], none) * _NEXT + np.where(at < end[line], padded[at], none))
    keys = mix(pairs + line.astype(np.uint64) * _NEXT)
    order = np.argsort(keys)
    place, keys = np.arange(len(keys)), keys[order]
    run = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), place, 0))
    earlier = np.empty(len(keys), dtype=np.uint64)
    earlier[order] = place - run
    pairs = mix(pairs + earlier * _NEXT)
    least = np.stack([np.minimum.reduceat(pairs * factor, begins) for factor in _FACTORS], axis=1)
    checks = mix(least.reshape(-1, BLOCKS, BLOCK_HASHES) @ _FACTORS[:BLOCK_HASHES]).astype(np.uint16)
    return np.concatenate([(least >> np.uint64(24)).astype(np.uint8), checks.view(np.uint8)], axis=1)


def describe_lines(documents: DataFrame) -> DataFrame:
    """doc_id, line (its number from 0), line_hash of the normalised line and sketch (null for short lines)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                owner, number, first, end = text_lines(words)
                if not len(owner):
                    continue
                hashes = _line_words(words, first, end)
                # The hash of a line is that of its words in order.
                order, zero = np.arange(len(hashes), dtype=np.uint64), np.zeros(1, np.uint64)
                sums = np.concatenate([zero, np.cumsum(hashes * (order * np.uint64(2) + np.uint64(1)))])
                plain = np.concatenate([zero, np.cumsum(hashes)])
                whole = (sums[end] - sums[first]) - np.uint64(2) * first.astype(np.uint64) * (plain[end] - plain[first])
                long = end - first >= MIN_WORDS
                similar = np.zeros((len(owner), SKETCH_BYTES + CHECK_BYTES * BLOCKS), dtype=np.uint8)
                if long.any():
                    similar[long] = sketch_lines(hashes, first[long], end[long])
                data, width = similar.tobytes(), similar.shape[1]
                sketches = [data[i * width : (i + 1) * width] if has else None for i, has in enumerate(long.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(owner + words.first)),
                    "line": pa.array(number, pa.int32()),
                    "line_hash": mix(whole).view(np.int64),
                    "sketch": pa.array(sketches, pa.binary()),
                })

    schema = "doc_id long, line int, line_hash long, sketch binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def _similar_sketches(lines: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    sketches = np.frombuffer(b"".join(lines["sketch"].to_pylist()), dtype=np.uint8).reshape(len(lines), -1)
    return lambda a, b: np.count_nonzero(sketches[a] == sketches[b], axis=1) >= LIKELY_BYTES


def _links(lines: pa.Table, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.RecordBatch:
    ids = lines["id"].to_numpy()
    a, b = alike_links(lines["task"].to_numpy(), lines["second"].to_numpy(), alike)
    return pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b]})


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lines in whole_runs(batches, "task"):
        yield _links(lines, _similar_sketches(lines))


def shared_blocks(classes: DataFrame) -> DataFrame:
    """id, block_value and n for the blocks of sketches that n classes have in common, two or more."""
    # The hash of a block takes in its number, so that only the same blocks meet.
    parts = [
        F.xxhash64(
            F.lit(k),
            F.substring("sketch", k * BLOCK_HASHES + 1, BLOCK_HASHES),
            F.substring("sketch", SKETCH_BYTES + k * CHECK_BYTES + 1, CHECK_BYTES),
        )
        for k in range(BLOCKS)
    ]
    blocked = classes.select("id", F.explode(F.array(*parts)).alias("block_value"))
    # Counted where the rows were dealt out to, so that they are shuffled once.
    return blocked.withColumn("n", F.count("*").over(W.partitionBy("block_value"))).filter("n > 1")


def likely_groups(classes: DataFrame) -> DataFrame:
    """(node, component): classes of lines that may be linked, directly or through others."""
    sketches = classes.select("id", F.substring("sketch", 1, SKETCH_BYTES).alias("sketch"))
    met = meet_in_blocks(shared_blocks(classes).join(sketches, "id"), "block_value", "n", BUCKET_LINES)
    return connected_components(met.mapInArrow(_likely_links, "a long, b long"))


def allowed_edits(words: int) -> int:
    return int((1 - SIMILARITY) * words + 1e-9)


def similar_enough(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether at most a tenth of the longer word sequence has to be changed to get the other.

    Follows the furthest point that each number of edits reaches on each diagonal.
    """
    n, m = len(one), len(other)
    most = allowed_edits(max(n, m))
    if abs(n - m) > most:
        return False
    if n == m and np.count_nonzero(one != other) <= most:
        return True
    one, other = one.tolist(), other.tolist()
    reached: dict[int, int] = {}
    for edits in range(most + 1):
        new = {}
        for diagonal in range(-edits, edits + 1):
            if edits == 0:
                x = 0
            else:
                x = max(reached.get(diagonal, -2) + 1, reached.get(diagonal - 1, -2) + 1, reached.get(diagonal + 1, -2))
            x = min(x, n, m + diagonal)
            if x < 0 or x < diagonal:
                continue
            while x < n and x - diagonal < m and one[x] == other[x - diagonal]:
                x += 1
            if x == n and x - diagonal == m:
                return True
            new[diagonal] = x
        reached = new
    return False


def word_counts(lines: list[np.ndarray]) -> np.ndarray:
    """How many words of each line fall into each of 256 bins (modulo 256)."""
    owner = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
    bins = (np.concatenate(lines) & np.uint64(255)).astype(np.int64)
    return np.bincount(owner * 256 + bins, minlength=256 * len(lines)).astype(np.uint8).reshape(-1, 256)


def least_edits(one: np.ndarray, other: np.ndarray, longer: np.ndarray | int = 0) -> np.ndarray:
    """A lower bound of the edits between lines with these word counts.

    An edit takes one word away at most, and adds one at most. `longer` tells by how many words the
    lines differ in length; without it, all words may have been replaced.
    """
    changed = np.abs((one - other).view(np.int8)).view(np.uint8)
    return (changed.sum(axis=1, dtype=np.int64) + longer + 1) // 2


def _confirmed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lines in whole_runs(batches, "task"):
        words = [np.frombuffer(line, dtype=np.uint64) for line in lines["words"].to_pylist()]
        counts = word_counts(words)
        length = np.array([len(line) for line in words])
        most = np.array([allowed_edits(len(line)) for line in words])

        def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            found = least_edits(counts[a], counts[b], np.abs(length[a] - length[b])) <= np.maximum(most[a], most[b])
            found[found] = [similar_enough(words[i], words[j]) for i, j in zip(a[found].tolist(), b[found].tolist())]
            return found

        yield _links(lines, alike)


def confirm_groups(documents: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) between classes of likely groups whose words are alike enough."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    members = groups.withColumnRenamed("node", "id").join(sizes, "component").join(classes.select("id", "first"), "id")
    line = F.struct(F.col("first.line").alias("line"), "id", "component", "n")
    wanted = members.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(line).alias("lines"))

    def line_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                owner, number, first, end = text_lines(words)
                hashes = _line_words(words, first, end)
                at = {key: span for key, span in zip(zip(owner.tolist(), number.tolist()), zip(first, end))}
                rows = [
                    {**line, "words": hashes[slice(*at[i, line["line"]])].tobytes()}
                    for i, lines in enumerate(batch["lines"].slice(words.first, len(words.texts) - 1).to_pylist())
                    for line in lines
                    if (i, line["line"]) in at
                ]
                names = {"id": pa.int64(), "component": pa.int64(), "n": pa.int64(), "words": pa.binary()}
                yield pa.RecordBatch.from_pylist([{k: row[k] for k in names} for row in rows], pa.schema(names.items()))

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id").select("text", "lines")
    lines = texts.mapInArrow(line_words, "id long, component long, n long, words binary")
    met = meet_in_blocks(lines, "component", "n", GROUP_LINES)
    return met.mapInArrow(_confirmed_links, "a long, b long")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id and the sorted numbers of its lines that repeat a line which stays."""
    spark = documents.sparkSession
    root = fresh_dir(spark, "lines")
    describe_lines(documents).write.parquet(f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    place = F.struct("doc_id", "line")
    classes = lines.groupBy(F.col("line_hash").alias("id")).agg(F.min(place).alias("first"), F.first("sketch").alias("sketch"))
    classes.write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    long = classes.filter("sketch is not null")
    links = confirm_groups(documents, long, likely_groups(long))
    named = classes.select("id", "first").join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("component", F.coalesce("component", "id"))
    stays = named.groupBy("component").agg(F.min("first").alias("stays"))
    found = lines.select("doc_id", "line", F.col("line_hash").alias("id")).join(named.join(stays, "component").select("id", "stays"), "id")
    repeated = found.filter(F.col("stays") != place)
    return repeated.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("repeated"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines; `repeated` has the numbers of the lines taken out."""
    found = documents.drop("repeated").join(repeated_lines(documents), "doc_id", "left")

    def rest(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated"))
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    # As a lambda's variable, the lines are split once and not for each number.
    stays = F.transform(F.array(F.split("text", "\n", -1)), rest)[0]
    text = F.when(F.col("repeated").isNotNull(), stays).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*documents.drop("repeated").columns, "repeated")
