"""Near-duplicate documents by MinHash over five-word shingles.

Texts with the same set of shingles form one class first, so exact copies cost nothing further.
Each class gets a signature of many universal hash minima. Classes that share a band of it are
compared by their whole signatures inside the band's bucket, which gives back a spanning forest of
the likely links, never all pairs. The members of a likely group are then compared on their full
shingle sets in blocks of bounded size, and the confirmed links are joined up to components.

A link needs 100 * intersection >= 85 * union. At that similarity two classes share no band with a
chance below one in a million. Texts without words are linked with nothing. Rows that repeat a
doc_id count as one document each with the same id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.groups import first_partner, forest_links, key_runs, meet_in_blocks
from platewise.llm.words import mix, shingle_sets
from platewise.storage import fresh_dir

BANDS, ROWS = 26, 5
PERCENT = 85
LIKELY = 0.70
"""Share of equal minima from which classes are compared in full; 5 standard deviations below the limit."""

BUCKET_CLASSES = 2000
"""Signatures of a bucket that are one block; see `meet_in_blocks`."""

BLOCK_CLASSES = 500
"""Full shingle sets of a likely group that are one block."""

_random = np.random.default_rng(7)
_FACTOR = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Minima of the universal hash functions over each set (row); sets must not be empty."""
    result = np.empty((len(offsets) - 1, BANDS * ROWS), dtype=np.uint32)
    for k in range(BANDS * ROWS):
        hashes = (shingles * _FACTOR[k] + _SHIFT[k]) >> np.uint64(32)
        result[:, k] = np.minimum.reduceat(hashes, offsets[:-1])
    return result


def describe_sets(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash (null without words), bands and the signature's low bytes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, offsets in shingle_sets(batch["text"]):
                n = np.diff(offsets)
                full = np.flatnonzero(n)
                set_hash = np.zeros(len(n), dtype=np.uint64)
                bands, low = np.zeros((len(n), BANDS), dtype=np.int64), np.zeros((len(n), BANDS * ROWS), dtype=np.uint8)
                if len(full):
                    minima = signatures(shingles, np.append(offsets[full], offsets[-1]))
                    set_hash[full] = np.add.reduceat(mix(shingles), offsets[full])
                    rows = minima.reshape(-1, BANDS, ROWS).astype(np.uint64)
                    key = np.arange(BANDS, dtype=np.uint64)[None]
                    for k in range(ROWS):
                        key = mix(key + rows[:, :, k] * np.uint64(0x9E3779B97F4A7C15))
                    bands[full], low[full] = key.view(np.int64), minima & 255
                signature = low.tobytes()
                width = BANDS * ROWS
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(n)),
                    "n_shingles": pa.array(n, pa.int64()),
                    "set_hash": pa.array(set_hash.view(np.int64), mask=n == 0),
                    "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                    "signature": pa.array([signature[i * width : (i + 1) * width] for i in range(len(n))], pa.binary()),
                })

    schema = "doc_id long, n_shingles long, set_hash long, bands array<long>, signature binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket in key_runs(batches, "task"):
        ids, left = bucket["id"].to_numpy(), bucket.num_rows - pc.sum(bucket["second"]).as_py()
        data = np.frombuffer(b"".join(bucket["signature"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        least = LIKELY * data.shape[1]

        def rows() -> Iterator[tuple[int, np.ndarray]]:
            for i in range(left):
                first = first_partner(i, left, len(ids))
                yield i, first + np.flatnonzero((data[first:] == data[i]).sum(axis=1) >= least)

        if links := forest_links(len(ids), rows()):
            a, b = np.array(links).T
            yield pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b]})


def likely_groups(classes: DataFrame) -> DataFrame:
    """(node, component): classes that may be linked, directly or through others."""
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = banded.join(shared, "band").join(classes.select("id", "signature"), "id")
    met = meet_in_blocks(members, "band", "n", BUCKET_CLASSES)
    return connected_components(met.mapInArrow(_likely_links, "a long, b long"))


def set_links(sets: list[np.ndarray], left: int) -> list[tuple[int, int]]:
    """Confirmed links between the sets; with left < len(sets), only from the first `left` to the others.

    Links that join nothing new are left out.
    """
    size = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(size)])
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(item, kind="stable")
    holders = np.repeat(np.arange(len(sets)), size)[order]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(item))])

    def rows() -> Iterator[tuple[int, np.ndarray]]:
        for i in range(left):
            own = item[offsets[i] : offsets[i + 1]]
            n = bounds[own + 1] - bounds[own]
            at = np.arange(n.sum()) + np.repeat(bounds[own] - (np.cumsum(n) - n), n)
            common = np.bincount(holders[at], minlength=len(sets))
            linked = 100 * common >= PERCENT * (size[i] + size - common)
            linked[: first_partner(i, left, len(sets))] = False
            yield i, np.flatnonzero(linked)

    return forest_links(len(sets), rows())


def _confirmed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in key_runs(batches, "task"):
        ids = block["id"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in block["shingles"].to_pylist()]
        left = block.num_rows - pc.sum(block["second"]).as_py()
        if links := set_links(sets, left):
            a, b = np.array(links).T
            yield pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b]})


def confirm_groups(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) between documents of likely groups whose full shingle sets are alike enough."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    placed = groups.join(sizes, "component")
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(placed.hint("merge"), "node")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, offsets in shingle_sets(batch["text"]):
                rows = batch.slice(first, len(offsets) - 1)
                sets = [shingles[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
                columns = {"id": rows["node"], "component": rows["component"], "n": rows["n"]}
                yield pa.RecordBatch.from_pydict(columns | {"shingles": pa.array(sets, pa.binary())})

    sets = texts.select("node", "component", "n", "text").mapInArrow(
        shingle, "id long, component long, n long, shingles binary"
    ).dropDuplicates(["id"])
    met = meet_in_blocks(sets, "component", "n", BLOCK_CLASSES)
    return met.mapInArrow(_confirmed_links, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest linked doc_id) and kept for every document."""
    spark = documents.sparkSession
    path = fresh_dir(spark, "shingle-sets")
    describe_sets(documents).write.parquet(path)
    described = spark.read.parquet(path)
    classes = described.filter("set_hash is not null").groupBy("set_hash", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
    )
    classes.write.parquet(f"{path}-classes")
    classes = spark.read.parquet(f"{path}-classes")
    links = confirm_groups(documents, likely_groups(classes))
    components = connected_components(links).withColumnRenamed("node", "id")
    named = classes.select("set_hash", "n_shingles", "id").join(components, "id", "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    found = described.select("doc_id", "n_shingles", "set_hash").join(named, ["set_hash", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
