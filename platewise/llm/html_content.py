"""Extracts the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into text blocks. A classifier gives the cost of calling a block content or
boilerplate, and neighbouring blocks cost extra if they are called differently, the more so the
closer they stand in the document tree. A maximum flow finds the cheapest labelling of the page.

The classifier is a logistic regression, fitted on a bounded sample of pages whose elements tell
articles from menus, footers and the like. Half of its examples hide what the elements tell, so
that it also judges pages without such elements. Null or empty pages have an empty text.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.html_blocks import HEADINGS, Block, page_blocks

SAMPLE_PAGES = 1000
SAMPLE_CHARACTERS = 50_000
"""The classifier is fitted on at most so many pages of at most this length."""

SMOOTHNESS = 1.0
START = np.array([-1.0, 0.7, -3.0, 0.8, 0.3, 0.5, -0.5, 4.0])
"""Weights before fitting: constant, log words, linked share, full sentence, commas, heading, list item, place."""


def block_features(block: Block) -> list[float]:
    text = block.text
    return [
        1.0, math.log1p(text.count(" ") + 1), min(1.0, block.linked / len(text)), float(text[-1] in ".!?…\"'”»。"),
        min(3.0, 100 * text.count(",") / len(text)), float(block.kind in HEADINGS), float(block.kind in ("li", "dt", "dd")),
        float(block.place),
    ]


def fit_classifier(pages: DataFrame, steps: int = 300) -> np.ndarray:
    """Feature weights learned from pages with telling elements."""
    usable = pages.filter(F.length("html") <= SAMPLE_CHARACTERS).select("html", F.xxhash64("html").alias("place"))
    different = usable.agg(F.approx_count_distinct("place")).first()[0]
    # Few more than the sample's pages have a hash below this, so hardly any others are sent to the driver.
    highest = min(2**63 - 1, int(2 * SAMPLE_PAGES / max(1, different) * 2**64) - 2**63)
    drawn = usable.filter(F.col("place") <= highest).groupBy("place").agg(F.first("html").alias("html"))
    sample = drawn.orderBy("place").limit(SAMPLE_PAGES).collect()
    blocks = [block for row in sample for block in page_blocks(row["html"]) if block.place]
    if not blocks:
        return START
    shown = np.array([block_features(block) for block in blocks])
    hidden = shown.copy()
    hidden[:, -1] = 0
    examples = np.concatenate([shown, hidden])
    wanted = np.tile(shown[:, -1] > 0, 2).astype(float)
    weights, squares = START.copy(), np.full(len(START), 1e-6)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-examples @ weights))
        step = examples.T @ (wanted - chance) / len(examples) - 0.001 * (weights - START)
        squares += step**2
        weights += 0.3 * step / np.sqrt(squares)
    return weights


def cheapest_labels(gain: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the cheapest labelling.

    gain[i] is what calling node i content saves; (i, j, w) costs w if i and j differ. Flow runs
    from nodes that gain to nodes that lose until none gets through; what nodes with gain left
    still reach is content.
    """
    rest = list(gain)
    room: list[dict[int, float]] = [{} for _ in gain]
    for i, j, weight in links:
        room[i][j] = room[i].get(j, 0) + weight
        room[j][i] = room[j].get(i, 0) + weight
    content = [False] * len(gain)
    for start in range(len(gain)):
        while rest[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                i = queue.popleft()
                for j, free in room[i].items():
                    if free > 1e-9 and j not in came:
                        came[j] = i
                        if rest[j] < -1e-9:
                            end = j
                            break
                        queue.append(j)
            if end < 0:  # nothing below this node can take more: all it reaches stays with it
                for i in came:
                    content[i] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(rest[start], -rest[end], *(room[i][j] for i, j in steps))
            for i, j in steps:
                room[i][j] -= flow
                room[j][i] = room[j].get(i, 0) + flow
            rest[start] -= flow
            rest[end] += flow
    return content


def _nearness(one: Block, other: Block) -> float:
    shared = 0
    for a, b in zip(one.path, other.path):
        if a != b:
            break
        shared += 1
    return SMOOTHNESS / (1 + max(0, len(one.path) + len(other.path) - 2 * shared - 2))


def main_text(html: str, weights: np.ndarray) -> str:
    """The page's content blocks, one per line."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    gain = np.clip(np.array([block_features(block) for block in blocks]) @ weights, -8, 8).tolist()
    links = [(i, i + 1, _nearness(blocks[i], blocks[i + 1])) for i in range(len(blocks) - 1)]
    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        parent = block.path[:-1]
        if last.get(parent, i) < i - 1:
            links.append((last[parent], i, SMOOTHNESS / 2))
        last[parent] = i
    return "\n".join(block.text for block, content in zip(blocks, cheapest_labels(gain, links)) if content)


def article_text(html: Column | str, weights: np.ndarray) -> Column:
    """Main text of each page; empty if it has none."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py() or "", weights) for page in pages], pa.string())

    return extract(html)
