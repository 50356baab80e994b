"""Exact deduplication of new documents against immutable snapshots of older ones.

Texts are equal when they are identical after lower-casing A-Z. A snapshot holds one row per
distinct text, in buckets, and one static filter per bucket. The distinct texts of a new batch are
first screened with the filters: what a filter rules out is new for certain, and only the rest is
joined with the snapshot's rows, where length and all 32 bytes of the SHA-256 digest must agree.
Texts themselves are never shuffled. Copies within the batch are grouped on their own.

Null texts count as empty. Of equal texts, the document with the largest id stays; where a kept id
occurs in several rows, all of them stay. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm import fuse_filter
from platewise.storage import fresh_dir

BUCKET_TEXTS = 200_000
"""Distinct texts that share a bucket and its filter, about."""

IDENTITY = ["text_sha256", "n_bytes"]


class Snapshot(NamedTuple):
    """Paths of a written snapshot, and its number of buckets."""

    texts: str
    filters: str
    buckets: int


def text_identities(documents: DataFrame) -> DataFrame:
    """doc_id, text_sha256 and n_bytes of the normalised text of each document."""

    @F.arrow_udf("string")
    def lower_ascii(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    normalised = documents.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    return normalised.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("n_bytes")
    )


def distinct_texts(identities: DataFrame) -> DataFrame:
    """One row per distinct text: the document that stays and the number of copies."""
    return identities.groupBy(*IDENTITY).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.col("key"), F.lit(buckets)).cast("int")


def write_snapshot(texts: DataFrame) -> Snapshot:
    """Write distinct texts (see `distinct_texts`) with a filter for each bucket of them."""
    root = fresh_dir(texts.sparkSession, "text-snapshot")
    texts.withColumn("key", F.xxhash64(*IDENTITY)).write.parquet(f"{root}/texts")
    written = texts.sparkSession.read.parquet(f"{root}/texts")
    snapshot = Snapshot(f"{root}/texts", f"{root}/filters", written.count() // BUCKET_TEXTS + 1)

    def build(bucket: pa.Table) -> pa.Table:
        built = fuse_filter.build(bucket["key"].to_numpy())
        row = {"bucket": bucket["bucket"][0].as_py(), **built._asdict()}
        return pa.Table.from_pylist([row], schema=pa.schema(
            [("bucket", pa.int32()), ("seed", pa.int64()), ("segment", pa.int64()), ("slots", pa.binary())]
        ))

    keys = written.select("key", _bucket(snapshot.buckets).alias("bucket"))
    filters = keys.groupBy("bucket").applyInArrow(build, "bucket int, seed long, segment long, slots binary")
    filters.write.parquet(snapshot.filters)
    return snapshot


def _screen(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """The keys of one bucket that its filter doesn't rule out."""
    if not (keys.num_rows and filters.num_rows):
        return keys.select(["key"]).slice(0, 0)
    row = filters.to_pylist()[0]
    built = fuse_filter.FuseFilter(row["seed"], row["segment"], row["slots"])
    return keys.select(["key"]).filter(pa.array(fuse_filter.contains(built, keys["key"].to_numpy().astype(np.int64))))


def known_texts(texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The distinct texts that a snapshot holds too, with its keep_id and group_size as `old_...`."""
    read = texts.sparkSession.read.parquet
    keyed = texts.withColumn("key", F.xxhash64(*IDENTITY))
    keys = keyed.select("key", _bucket(snapshot.buckets).alias("bucket"))
    passed = keys.groupBy("bucket").cogroup(read(snapshot.filters).groupBy("bucket")).applyInArrow(_screen, "key long")
    old = read(snapshot.texts).select(
        "key", *IDENTITY, F.col("keep_id").alias("old_keep_id"), F.col("group_size").alias("old_group_size")
    )
    return keyed.join(passed.distinct(), "key", "left_semi").join(old, ["key", *IDENTITY]).drop("key")


def merge_batch(batch: DataFrame, snapshots: list[Snapshot]) -> DataFrame:
    """Distinct texts of a new batch and all snapshots together, one row each.

    Of equal texts the largest doc_id stays, be it old or new; group_size counts all copies.
    """
    read = batch.sparkSession.read.parquet
    old = [read(snapshot.texts).select(*IDENTITY, "keep_id", "group_size") for snapshot in snapshots]
    known = [known_texts(batch, snapshot).select(*IDENTITY) for snapshot in snapshots]
    if not snapshots:
        return batch
    seen = reduce(DataFrame.union, known).distinct().withColumn("seen", F.lit(True))
    batch = batch.join(seen, IDENTITY, "left")
    new = batch.filter(F.col("seen").isNull()).drop("seen")
    both = reduce(DataFrame.unionByName, [*old, batch.filter("seen").drop("seen")])
    met = both.groupBy(*IDENTITY).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return met.unionByName(new)


def mark_copies(identities: DataFrame, texts: DataFrame) -> DataFrame:
    """Each document with the id that stays for its text, the number of copies, and if it stays."""
    return identities.join(texts, IDENTITY).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
