"""Comparing the members of large groups in tasks of bounded size, without emitting their pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Forest:
    """Groups of numbered things that are joined one link at a time."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y


def forest_links(size: int, rows: Iterable[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Links that join the same groups as all links (i, others) do."""
    forest = Forest(size)
    return [(i, j) for i, others in rows for j in others.tolist() if forest.join(i, j)]


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with the same key, from batches that are sorted by it."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        table = pa.Table.from_batches([batch])
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0][key][0].as_py() != keys[a]:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold many runs of rows with the same key, none of them cut, from batches sorted by it."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, table = batch[key].to_numpy(), pa.Table.from_batches([batch])
        cut = int(np.argmax(keys == keys[-1]))
        if cut or (held and held[0][key][0].as_py() != keys[-1]):
            yield pa.concat_tables([*held, table.slice(0, cut)])
            held, table = [], table.slice(cut)
        held.append(table)
    if held:
        yield pa.concat_tables(held)


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each a and b. `group` has the smallest member of every member's group."""
    x, y = group[a], group[b]
    while (x != y).any():
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group != group[group]).any():
            group[:] = group[group]
        x, y = group[x], group[y]


def alike_links(
    tasks: np.ndarray, second: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of the same task that join the same groups as all alike pairs do.

    Every row is compared with the next one, then with the one after that, and so on, in all tasks
    at once; rows that are in one group by then are left out. If a task has `second` rows, only
    pairs of a first and a second row count. `tasks` are sorted, and `alike` tells of each pair of
    row numbers whether it is a link.
    """
    last = np.searchsorted(tasks, tasks, side="right") - 1
    halves = second[last]
    group = np.arange(len(tasks))
    rows, links = group, [(group[:0], group[:0])]
    for step in count(1):
        rows = rows[rows + step <= last[rows]]
        if not len(rows):
            break
        open_pairs = (group[rows] != group[rows + step]) & (~halves[rows] | (second[rows] != second[rows + step]))
        a = rows[open_pairs]
        a = a[alike(a, a + step)]
        if len(a):
            links.append((a, a + step))
            join_groups(group, a, a + step)
    return tuple(np.concatenate(side) for side in zip(*links))


def meet_in_blocks(members: DataFrame, key: str, size: str, limit: int) -> DataFrame:
    """Deal groups out to tasks so that any two members of a group meet in one.

    `members` has an id, the group's `key` and its `size`. A group of up to `limit` members is one
    task; a larger one is cut into blocks, and every two of its blocks are a task. `second` tells
    the later block's members, which need comparing with the first block's only.
    """
    blocks = F.ceil(F.col(size) / limit).cast("int")
    placed = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    met = met.withColumns({"task": task, "second": F.col("block") > F.col("other")}).drop(key, size, "blocks", "block", "other")
    return met.repartition("task").sortWithinPartitions("task", "second", "id")


def first_partner(i: int, left: int, size: int) -> int:
    """The first of the members that member i is compared with, if `left` belong to the first block."""
    return max(i + 1, left if left < size else 0)
