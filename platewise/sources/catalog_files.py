"""Split delivered catalog files into one row per food definition.

A catalog file is one JSON object from food name to food. Names repeat (within a file and
across files) and the position of each key decides which definition wins, so the file must be
read as an ordered list of key/value pairs. Spark's JSON readers build maps or variants that
reject or merge repeated keys, so this one step runs Python's JSON reader per file inside
``mapInPandas``; every later step (typing, validation, choosing the latest definition) is
native Spark. Files are independent, so the work spreads over as many tasks as there are files.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions with the task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFINITION_SCHEMA = (
    "file_id bigint, position bigint, food_name string, value_json string, "
    "value_canonical string, file_is_object boolean"
)


PARSING_TASKS = 32


class _Pairs(list):
    """Key/value pairs of one JSON object, in file order, repeats kept."""


def _no_constants(name: str):
    raise ValueError(f"{name} is not strict JSON")


def _plain(value):
    """JSON value with objects as dicts (a repeated inner key keeps its last value)."""
    if isinstance(value, _Pairs):
        return {k: _plain(v) for k, v in value}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def _canonical(value):
    """Value for equality as JSON: key order ignored, 30 equal to 30.0, "30" not equal to 30."""
    if isinstance(value, dict):
        return {k: _canonical(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_canonical(v) for v in value]
    if isinstance(value, int) and not isinstance(value, bool):
        try:
            return float(value)
        except OverflowError:
            return value
    return value


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            try:
                parsed = json.loads(content, object_pairs_hook=_Pairs, parse_constant=_no_constants)
            except (TypeError, ValueError):
                parsed = None
            if not isinstance(parsed, _Pairs):
                rows.append((file_id, 0, None, None, None, False))
                continue
            for position, (name, value) in enumerate(parsed, start=1):
                plain = _plain(value)
                rows.append(
                    (
                        file_id,
                        position,
                        name,
                        json.dumps(plain, ensure_ascii=False),
                        json.dumps(_canonical(plain), sort_keys=True, ensure_ascii=False),
                        True,
                    )
                )
        yield pd.DataFrame(
            rows,
            columns=["file_id", "position", "food_name", "value_json", "value_canonical", "file_is_object"],
        ).astype({"file_id": "int64", "position": "int64", "file_is_object": "bool"})


def catalog_definitions(catalog_files: DataFrame) -> DataFrame:
    """One row per key/value pair of every catalog file (position is 1-based within its file),
    plus one row with position 0 for each file whose content is not a JSON object.

    Files are dealt out to a fixed number of tasks, as many of them fit into one part of the stored table."""
    return catalog_files.select("file_id", "content").repartition(PARSING_TASKS, "file_id").mapInPandas(_split, DEFINITION_SCHEMA)
