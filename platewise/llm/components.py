"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.groups import join_groups
from platewise.storage import fresh_dir

EDGES_AT_ONCE = 1 << 20
"""Edges that a task holds in memory to shorten the chains among them."""


def _stars(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Edges from every node to the smallest node that these edges alone connect it with."""
    ends = [np.concatenate([batch[side].to_numpy() for batch in edges]) for side in (0, 1)]
    nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
    group = np.arange(len(nodes))
    join_groups(group, *np.split(at, 2))
    linked = group != np.arange(len(nodes))
    return pa.RecordBatch.from_pydict({"a": nodes[linked], "b": nodes[group[linked]]})


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= EDGES_AT_ONCE:
            yield _stars(held)
            held = []
    if held:
        yield _stars(held)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else \
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = both.join(least, "a")
    if large:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    # A node's smaller neighbours and the node itself go to the smallest one.
    kept = joined.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return kept.unionByName(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge; a component is named by its smallest node.

    `edges` has two columns of ids (long). Before each round, tasks replace the edges they hold by
    stars of their own, which leaves little to shuffle. Each round is written to the shared folder,
    so a lost executor costs at most one round; rounds grow with the logarithm of the longest chain.
    """
    spark = edges.sparkSession
    root = fresh_dir(spark, "components")
    edges = edges.toDF("a", "b")
    state, number = None, 0
    while True:
        edges.write.parquet(f"{root}/{number}")
        edges = spark.read.parquet(f"{root}/{number}").mapInArrow(_shorten, "a long, b long")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state, number = new, number + 1
        edges = _star(_star(edges, large=True), large=False)
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
