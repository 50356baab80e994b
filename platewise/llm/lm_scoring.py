"""Scores documents with a hierarchical Pitman-Yor language model learned from part of them.

Texts are lower-cased (A-Z) and split into words at ASCII white space; each text ends with one end
token. A word's probability depends on the word before it, or the start of the text: the words that
followed it sit in a restaurant of its own, which backs off to the one restaurant of all words.

Documents are first packed into chunks: the distinct words of a chunk in the order of their hashes,
and the texts as numbers of those words. A chunk asks for the counts of its distinct words and word
pairs. Questions are dealt out by ranges of hashes, one row for each chunk and range, and answers come
back in the order of the questions, so that they carry no keys. The texts are read once.

A null or empty text consists of its end token. With no document to learn from, all words are
unknown and get their probability from their spelling alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm import pitman_yor as py
from platewise.llm.words import hash_spans, mix, split_words, text_groups, word_hashes
from platewise.storage import fresh_dir

CHUNK_BYTES = 16 << 20
SWEEPS = 4
BURN_IN = 1

COMMON = 1e-6
"""Words of this probability or more, at most a million, are known to all tasks. The others count as
equally likely when the followers of a word are seated, but not when texts are scored."""

ROOM_CUSTOMERS = 2_000_000
"""The followers of a word that occurs more often sit in several rooms, by the follower's hash."""

DISH_BYTES = 5
"""Bytes of a hash that tell the followers in one room apart."""

PAIR_DISCOUNT = 0.8

CHUNK_SCHEMA = "chunk long, words binary, doc_ids array<long>, learn array<boolean>, by_count binary, tokens binary"
VOCABULARY_SCHEMA = "words array<string>, counts array<long>, chunks array<long>, places array<binary>, part int"


class Common(NamedTuple):
    """The most frequent words, by hash."""

    hashes: np.ndarray
    counts: np.ndarray
    chances: np.ndarray
    rest: float
    """mean probability of all other learned words"""

    def find(self, hashes: np.ndarray, cut: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(places, found) of hashes that lack their last `cut` bits."""
        own = self.hashes >> np.uint64(cut)
        at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
        return at, own[at] == hashes


class Pairs(NamedTuple):
    """Distinct pairs of neighbouring words in a chunk, by room and second word."""

    first: np.ndarray
    second: np.ndarray
    of_token: np.ndarray
    """number of the pair that ends with each token"""
    rooms: np.ndarray
    """sorted distinct hashes of rooms"""
    offsets: np.ndarray
    """room r has the pairs offsets[r]:offsets[r + 1]"""
    shares: np.ndarray
    """by room: how many rooms its word has"""


def spans_to_array(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts data[start:end] as an Arrow array."""
    length = end - start
    offsets = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])]
    return pa.Array.from_buffers(pa.string(), len(start), buffers)


def _lists(values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed with all their first bytes first, then all second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _expand(packed: pa.Scalar) -> bytes:
    return pa.input_stream(packed.as_buffer(), compression="zstd").read()


def _unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(_expand(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), kind)


def _pack_rows(values: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    return [_pack(values[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]


def _unpack_rows(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([_unpack(packed, kind) for packed in column if packed.is_valid])


def _steps(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Differences of neighbours in sorted numbers; each row of the cuts begins with its first number."""
    steps = np.diff(values, prepend=values[:1])
    begins = cuts[:-1][cuts[1:] > cuts[:-1]]
    steps[begins] = values[begins]
    return steps


def _pack_words(words: pa.Array, cuts: np.ndarray | list[int]) -> list[bytes]:
    """Words have no spaces, so that one stands between them."""
    return [pa.compress(row.as_buffer(), "zstd", asbytes=True) for row in pc.binary_join(_lists(words, cuts), " ")]


def _unpack_words(packed: pa.Scalar) -> pa.Array:
    return pc.split_pattern(pa.array([_expand(packed)], pa.binary()).cast(pa.string()), " ").flatten()


def _pack_chunk(doc_ids: pa.Array, texts: pa.Array, learn: pa.Array) -> dict[str, pa.Array]:
    data, start, end, hashes, lengths, size = [], [], [], [], [], 0
    for words in split_words(texts):
        data.append(words.data)
        start.append(words.start + size)
        end.append(words.end + size)
        hashes.append(word_hashes(words))
        lengths.append(np.diff(words.offsets))
        size += len(words.data)
    data, start, end, hashes, lengths = map(np.concatenate, (data, start, end, hashes, lengths))
    _, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
    # Word 0 is the end token, which no text can contain: the empty string, whose hash is 0.
    words = spans_to_array(data, np.append(0, start[first]), np.append(0, end[first]))
    tokens = np.insert(numbers + 1, np.cumsum(lengths), 0)
    # Frequent words get small numbers, which take less room.
    by_count = np.argsort(-np.bincount(tokens), kind="stable")
    rank = np.empty(len(words), dtype=np.int32)
    rank[by_count] = np.arange(len(words))
    return {
        "words": _pack_words(words, [0, len(words)]),
        "doc_ids": _lists(doc_ids, [0, len(doc_ids)]),
        "learn": _lists(learn, [0, len(learn)]),
        "by_count": [_pack(by_count.astype(np.int32))],
        "tokens": [_pack(rank[tokens])],
    }


def pack_documents(documents: DataFrame) -> DataFrame:
    """Chunks of documents; `documents` has doc_id, text and learn (whether to learn from it)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"]
            for first, _, bounds in text_groups(texts, CHUNK_BYTES):
                n = len(bounds) - 1
                columns = _pack_chunk(*(batch[name].slice(first, n) for name in ("doc_id", "text", "learn")))
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([number], pa.int64()), **columns})
                number += 1

    columns = F.col("doc_id").cast("long"), "text", F.coalesce("learn", F.lit(False)).alias("learn")
    return documents.select(*columns).mapInArrow(pack, CHUNK_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def _hashes(words: pa.Array) -> np.ndarray:
    (_, data, bounds), = text_groups(words, 1 << 62)
    return hash_spans(data, bounds[:-1], bounds[1:])


def _read_chunk(row: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a chunk, its tokens, the places of the end tokens, and which tokens to learn from."""
    tokens = _unpack(row["by_count"][0], np.int32).astype(np.int64)[_unpack(row["tokens"][0], np.int32)]
    ends = np.flatnonzero(tokens == 0)
    learn = row["learn"].flatten().to_numpy(zero_copy_only=False)
    return _unpack_words(row["words"][0]), tokens, ends, np.repeat(learn, np.diff(ends, prepend=-1))


def _cut(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of `parts` equal ranges of hashes in a sorted array."""
    return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))


def _questions(chunk: pa.Array, cuts: np.ndarray, columns: dict[str, list[bytes]]) -> pa.RecordBatch:
    """One row for each range of hashes that has something to ask."""
    parts = np.arange(len(cuts) - 1, dtype=np.int32)
    rows = pa.RecordBatch.from_pydict({"part": parts, "chunk": pa.repeat(chunk[0], len(parts)), **columns})
    return rows.filter(pa.array(cuts[1:] > cuts[:-1]))


def count_words(chunks: DataFrame, parts: int) -> DataFrame:
    """One row for each range of hashes: its distinct words with their counts in the texts learned from.

    Chunk chunks[i] asked for the words in places[i], packed as steps from one to the next.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, tokens, _, learned = _read_chunk(row)
            cuts = _cut(_hashes(words), parts)
            counts = np.bincount(tokens, learned, len(words)).astype(np.int64)
            yield _questions(row["chunk"], cuts, {"words": _pack_words(words, cuts), "counts": _pack_rows(counts, cuts)})

    def merge(asked: pa.Table) -> pa.Table:
        rows = [_unpack_words(packed) for packed in asked["words"]]
        words = pa.concat_arrays(rows).dictionary_encode()
        order = np.argsort(_hashes(words.dictionary))
        rank = np.empty(len(order), dtype=np.int32)
        rank[order] = np.arange(len(order))
        places, cuts = rank[words.indices.to_numpy()], np.cumsum([0, *map(len, rows)])
        columns = {
            "words": words.dictionary.take(pa.array(order)),
            "counts": np.bincount(places, _unpack_rows(asked["counts"], np.int64), len(order)).astype(np.int64),
            "chunks": asked["chunk"].combine_chunks(),
            "places": pa.array(_pack_rows(_steps(places, cuts), cuts), pa.binary()),
        }
        return pa.table({**{name: _lists(column, [0, len(column)]) for name, column in columns.items()}, "part": asked["part"][:1]})

    asked = chunks.mapInArrow(ask, "part int, chunk long, words binary, counts binary")
    return asked.groupBy("part").applyInArrow(merge, VOCABULARY_SCHEMA)


def word_pairs(hashes: np.ndarray, tokens: np.ndarray, common: Common) -> Pairs:
    """Pairs of neighbouring words; a text's first word follows an end token."""
    before = np.append(0, tokens[:-1])
    keys, of_token = np.unique(before * len(hashes) + tokens, return_inverse=True)
    first, second = keys // len(hashes), keys % len(hashes)
    at, found = common.find(hashes)
    shares = np.where(found, 1 + common.counts[at] // ROOM_CUSTOMERS, 1)
    rooms, split = hashes[first], np.flatnonzero(shares[first] > 1)
    own_room = hashes[second[split]] % shares[first[split]].astype(np.uint64) + np.uint64(1)
    rooms[split] = mix(rooms[split] + own_room * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(rooms, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    first, second, rooms = first[order], second[order], rooms[order]
    starts = np.flatnonzero(np.append(True, rooms[1:] != rooms[:-1]))
    return Pairs(first, second, rank[of_token], rooms[starts], np.append(starts, len(rooms)), shares[first[starts]])


def _seat_pairs(asked: pa.Table, common: Common) -> pa.Table:
    sizes, shares, customers = (_unpack_rows(asked[name], np.int32) for name in ("sizes", "shares", "customers"))
    rows = [np.cumsum(_unpack(packed, np.uint64)) for packed in asked["rooms"]]
    rooms, by_row = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
    dishes = np.zeros((len(customers), 8), dtype=np.uint8)
    dishes[:, :DISH_BYTES] = np.frombuffer(b"".join(asked["dishes"].to_pylist()), np.uint8).reshape(-1, DISH_BYTES)
    names, known, room = np.unique(rooms, return_index=True, return_inverse=True)
    shares, bits = shares[known], np.uint64(8 * DISH_BYTES)
    keys = (np.repeat(room, sizes).astype(np.uint64) << bits) + dishes.view(np.uint64)[:, 0]
    keys, dish = np.unique(keys, return_inverse=True)
    total = np.bincount(dish, customers, len(keys))
    owner, dishes = (keys >> bits).astype(np.int64), keys & np.uint64((1 << 8 * DISH_BYTES) - 1)
    at, found = common.find(dishes, 64 - 8 * DISH_BYTES)
    chance = np.where(found, common.chances[at], common.rest)
    seeds = mix(names[owner] + mix(dishes))
    tables, seated = (total > 0).astype(np.float64), np.zeros(len(total))
    for sweep in range(SWEEPS):
        # The rooms of a word are alike, as hashes deal out its followers.
        weight = py.STRENGTH + PAIR_DISCOUNT * shares * np.bincount(owner, tables, len(names))
        tables = py.seat(total, weight[owner] * chance, PAIR_DISCOUNT, seeds + np.uint64(sweep << 40))
        seated += tables if sweep >= BURN_IN else 0
    room_tables = (shares * np.bincount(owner, seated, len(names))).astype(np.int64)
    pairs_by_row = np.append(0, np.cumsum(sizes))[by_row]
    return pa.table({
        "chunk": asked["chunk"],
        "part": asked["part"],
        "customers": pa.array(_pack_rows(total[dish].astype(np.int32), pairs_by_row), pa.binary()),
        "tables": pa.array(_pack_rows(seated[dish].astype(np.int32), pairs_by_row), pa.binary()),
        "room_tables": pa.array(_pack_rows(room_tables[room], by_row), pa.binary()),
    })


def seat_pairs(chunks: DataFrame, parts: int, common: Common) -> DataFrame:
    """For each chunk and range of hashes: customers and tables of its word pairs, and tables of their rooms.

    Tables are summed over the sampled arrangements.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(common)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, tokens, _, learned = _read_chunk(row)
            hashes = _hashes(words)
            pairs = word_pairs(hashes, tokens, shared.value)
            cuts = _cut(pairs.rooms, parts)
            by_pair = pairs.offsets[cuts]
            dishes = (hashes[pairs.second] >> np.uint64(64 - 8 * DISH_BYTES)).view(np.uint8).reshape(-1, 8)[:, :DISH_BYTES]
            customers = np.bincount(pairs.of_token, learned, len(pairs.first)).astype(np.int32)
            yield _questions(row["chunk"], cuts, {
                "rooms": _pack_rows(_steps(pairs.rooms, cuts), cuts),
                "sizes": _pack_rows(np.diff(pairs.offsets).astype(np.int32), cuts),
                "shares": _pack_rows(pairs.shares.astype(np.int32), cuts),
                "dishes": [dishes[a:b].tobytes() for a, b in zip(by_pair.tolist(), by_pair[1:].tolist())],
                "customers": _pack_rows(customers, by_pair),
            })

    schema = "part int, chunk long, rooms binary, sizes binary, shares binary, dishes binary, customers binary"
    return chunks.mapInArrow(ask, schema).groupBy("part").applyInArrow(
        lambda asked: _seat_pairs(asked, shared.value),
        "chunk long, part int, customers binary, tables binary, room_tables binary",
    )


def _spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigrams and offsets of words, and a seed for each word."""
    (_, data, bounds), = text_groups(words, 1 << 62)
    return *py.spell(data, bounds[:-1], bounds[1:]), hash_spans(data, bounds[:-1], bounds[1:])


def _seat_words(
    counts: np.ndarray, chance: np.ndarray, tables: float, discount: float, seeds: np.ndarray, sweep: int
) -> np.ndarray:
    return py.seat(counts, (py.STRENGTH + discount * tables) * chance, discount, seeds + np.uint64(sweep << 40))


def sample_seating(vocabulary: DataFrame, kinds: int, discount: float) -> list[py.Sample | None]:
    """Arrangements of the learned words, sweep by sweep; the first entry is the empty start.

    What comes back to this process are counts of byte trigrams, at most 256 ** 3 whatever the corpus.
    """
    samples: list[py.Sample | None] = [None]
    for sweep in range(SWEEPS):
        last = samples[-1]

        def tables_by_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                grams, offsets, seeds = _spelled(batch["word"])
                chance = py.spelling_probability(last and last.spelling, grams, offsets)
                seated = _seat_words(batch["count"].to_numpy(), chance, last.tables if last else kinds, discount, seeds, sweep)
                found, at = np.unique(grams, return_inverse=True)
                customers = np.bincount(at, np.repeat(seated, np.diff(offsets)))
                found, customers = np.append(found, -1), np.append(customers, seated.sum())
                yield pa.RecordBatch.from_pydict({"gram": found, "customers": customers})

        learned = vocabulary.filter("count > 0").select("word", "count")
        grams = learned.mapInArrow(tables_by_gram, "gram long, customers double").groupBy("gram")
        counted = grams.agg(F.sum("customers").alias("customers")).toArrow().sort_by("gram")
        if counted.num_rows < 2:
            break
        grams, customers = (column.to_numpy() for column in counted.columns)
        spelling = py.sample_spelling(grams[1:], customers[1:], last and last.spelling, sweep)
        samples.append(py.Sample(float(customers[0]), spelling))
    return samples


def word_scores(vocabulary: DataFrame, samples: list[py.Sample | None], total: int, discount: float) -> DataFrame:
    """The vocabulary with log10 of the words' predictive probability, averaged over the samples.

    `mass` is the probability of a row's learned words; `common` has the frequent ones.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast(samples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = shared.value
        for row in _rows(batches):
            grams, offsets, seeds = _spelled(row["words"].flatten())
            counts, chance = row["counts"].flatten().to_numpy(), 0.0
            for sweep, (before, now) in enumerate(zip(samples, samples[1:])):
                if sweep < BURN_IN:
                    continue
                old = py.spelling_probability(before.spelling, grams, offsets)
                tables = _seat_words(counts, old, before.tables, discount, seeds, sweep)
                new = py.spelling_probability(now.spelling, grams, offsets)
                own = np.where(counts > 0, counts - discount * tables, 0)
                chance = chance + (own + (py.STRENGTH + discount * now.tables) * new) / (py.STRENGTH + total)
            if len(samples) == 1:
                chance = py.spelling_probability(None, grams, offsets)
            chance = np.maximum(chance / max(1, len(samples) - 1 - BURN_IN), 1e-300)
            common = np.flatnonzero((counts > 0) & (chance >= COMMON))
            found = {"hash": seeds[common].view(np.int64), "count": counts[common], "chance": chance[common]}
            found = pa.StructArray.from_arrays([pa.array(column) for column in found.values()], list(found))
            yield pa.RecordBatch.from_pydict({
                **{name: row[name] for name in ("part", "chunks", "places", "counts")},
                "scores": _lists(np.log10(chance).astype(np.float32), [0, len(chance)]),
                "mass": [float(chance[counts > 0].sum())],
                "common": _lists(found, [0, len(found)]),
            })

    return vocabulary.mapInArrow(
        score,
        "part int, chunks array<long>, places array<binary>, counts array<long>, scores array<float>, "
        "mass double, common array<struct<hash: long, count: long, chance: double>>",
    )


def common_words(scored: DataFrame, kinds: int, known_mass: float) -> Common:
    found = scored.select(F.inline("common")).toArrow()
    hashes, counts, chances = (found[name].to_numpy() for name in ("hash", "count", "chance"))
    rest = max(known_mass - chances.sum(), 0) / max(1, kinds - len(hashes))
    if not len(hashes):
        return Common(np.zeros(1, np.uint64), np.zeros(1, np.int64), np.full(1, rest), rest)
    order = np.argsort(hashes.view(np.uint64))
    return Common(hashes.view(np.uint64)[order], counts[order], chances[order], rest)


def answer_words(scored: DataFrame) -> DataFrame:
    """For each chunk and range of hashes: counts and scores of the words that it asked for."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            counts, scores, chunks = (row[name].flatten() for name in ("counts", "scores", "chunks"))
            places = [np.cumsum(_unpack(packed, np.int32)) for packed in row["places"].flatten()]
            yield pa.RecordBatch.from_pydict({
                "chunk": chunks,
                "part": pa.repeat(row["part"][0], len(chunks)),
                "counts": pa.array([_pack(counts.to_numpy()[at]) for at in places], pa.binary()),
                "scores": pa.array([_pack(scores.to_numpy()[at]) for at in places], pa.binary()),
            })

    return scored.mapInArrow(answer, "chunk long, part int, counts binary, scores binary")


def _score_chunk(answers: pa.Table, chunk: pa.Table, common: Common, unknown: float) -> pa.Table:
    row = chunk.combine_chunks().to_batches()[0]
    words, tokens, ends, _ = _read_chunk(row)
    answers = answers.take(np.argsort(answers["part"].to_numpy(), kind="stable"))
    kinds = {"counts": np.int64, "scores": np.float32, "customers": np.int32, "tables": np.int32, "room_tables": np.int64}
    counts, scores, customers, tables, room_tables = (_unpack_rows(answers[name], kind) for name, kind in kinds.items())
    pairs, samples = word_pairs(_hashes(words), tokens, common), SWEEPS - BURN_IN
    own = customers - PAIR_DISCOUNT * tables / samples
    left = py.STRENGTH + PAIR_DISCOUNT * np.repeat(room_tables, np.diff(pairs.offsets)) / samples
    known, chance = counts > 0, 10.0 ** scores.astype(np.float64)

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.append(0, ends[:-1] + 1))

    def model_score(chance: np.ndarray) -> np.ndarray:
        return by_text(np.log10((own + left * chance[pairs.second]) / (py.STRENGTH + counts[pairs.first]))[pairs.of_token])

    return pa.table({
        "doc_id": row["doc_ids"].flatten(),
        "n_tokens": np.diff(ends, prepend=-1),
        "n_known": by_text(known[tokens].astype(np.int64)),
        "count_score": by_text(np.log10(counts + 1.0)[tokens]),
        "score": model_score(np.where(known, chance, unknown)),
        "open_score": model_score(chance),
    })


def score_documents(documents: DataFrame) -> DataFrame:
    """log10 probability of each text under the model and under add-one word counts.

    `documents` has doc_id, text and learn. Returns doc_id, n_tokens, n_known (tokens seen in the
    texts learned from), train_tokens, base_score and score. Both scores are over the known words
    and one outcome for all unknown ones. open_score spells unknown words out instead, so that
    gibberish is unlikely; perplexity is taken from it.
    """
    spark = documents.sparkSession
    root = fresh_dir(spark, "language-model")
    pack_documents(documents).write.parquet(f"{root}/chunks", compression="zstd")
    chunks = spark.read.parquet(f"{root}/chunks")
    parts = chunks.count()  # as many ranges of hashes as chunks, so that a range gets about as many questions as a chunk has
    count_words(chunks, parts).write.parquet(f"{root}/vocabulary", compression="zstd")
    vocabulary = spark.read.parquet(f"{root}/vocabulary")
    words = vocabulary.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
        F.col("w.words").alias("word"), F.col("w.counts").alias("count")
    )
    known = words.filter("count > 0").agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    )
    total, kinds, once, twice = known.first()
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    samples = sample_seating(words, kinds, discount)
    word_scores(vocabulary, samples, total, discount).write.parquet(f"{root}/scores", compression="zstd")
    scored = spark.read.parquet(f"{root}/scores")
    known_mass = scored.agg(F.coalesce(F.sum("mass"), F.lit(0.0))).first()[0]
    unknown, common = max(1 - known_mass, 1e-12), common_words(scored, kinds, known_mass)
    shared = spark.sparkContext.broadcast(common)
    answers = answer_words(scored).unionByName(seat_pairs(chunks, parts, common), allowMissingColumns=True)
    result = answers.groupBy("chunk").cogroup(chunks.groupBy("chunk")).applyInArrow(
        lambda answers, chunk: _score_chunk(answers, chunk, shared.value, unknown),
        "doc_id long, n_tokens long, n_known long, count_score double, score double, open_score double",
    )
    base = F.col("count_score") - F.col("n_tokens") * math.log10(total + kinds + 1)
    return result.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        "score", "open_score", F.pow(F.lit(10.0), -F.col("open_score") / F.col("n_tokens")).alias("perplexity"),
    )
