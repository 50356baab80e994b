"""Shared tables for the reports over one folder of input tables.

Most reports read the food catalog and the enriched history. Like the app, they read those
persisted tables rather than re-parsing every reply: the first report over a folder of inputs
runs the catalog load and the ingest job into a fresh folder under ``spark.checkpoint.dir``,
later reports in the same process reuse what was written.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.history import flatten_history
from platewise.plans.ingest import (
    append_history, parse_distinct_replies, read_match_indexes, write_food_catalog, write_match_indexes,
)
from platewise.storage import fresh_dir, shared_dir
from platewise.sources.tables import read_table, table_path

_written: dict[tuple, str] = {}
# Builds are serialised so concurrent reports in one process build each table once.
_build_lock = threading.RLock()


def _version(spark: SparkSession, path: str) -> tuple:
    """Changes with the files of a table. Of those in other storage, Spark lists them without reading them."""
    if "://" not in path:
        return (os.stat(path).st_mtime_ns if os.path.exists(path) else None,)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    newest = F.max(F.unix_micros("modificationTime"))
    return tuple(files.agg(F.count("*"), F.sum("length"), newest).first())


def _stamp(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> tuple:
    place = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    return (place, shared_dir(spark), *[_version(spark, table_path(tables_dir, name)) for name in names])


def catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed food catalog (one row per name, latest definition)."""
    key = ("catalog", *_stamp(spark, tables_dir, ("catalog_files",)))
    with _build_lock:
        if key not in _written:
            path = fresh_dir(spark, "catalog")
            write_food_catalog(read_table(spark, tables_dir, "catalog_files"), path)
            _written[key] = path
    return spark.read.parquet(_written[key])


def match_indexes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    """The catalog's match indexes, written once next to the catalog."""
    key = ("indexes", *_stamp(spark, tables_dir, ("catalog_files",)))
    with _build_lock:
        if key not in _written:
            root = fresh_dir(spark, "catalog-indexes")
            write_match_indexes(catalog_table(spark, tables_dir), root)
            _written[key] = root
    return read_match_indexes(spark, _written[key])


def parsed_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reply with its parsed analysis or reject reason, written once."""
    key = ("parsed", *_stamp(spark, tables_dir, ("meal_responses",)))
    with _build_lock:
        if key not in _written:
            path = fresh_dir(spark, "parsed-replies")
            parse_distinct_replies(read_table(spark, tables_dir, "meal_responses")).write.parquet(path, compression="zstd")
            _written[key] = path
    return spark.read.parquet(_written[key])


def history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched history after ingesting every reply of the folder."""
    key = ("history", *_stamp(spark, tables_dir, ("meal_responses", "catalog_files")))
    with _build_lock:
        if key not in _written:
            root = fresh_dir(spark, "history")
            append_history(
                parsed_replies(spark, tables_dir),
                catalog_table(spark, tables_dir),
                f"{root}/history",
                f"{root}/quarantine",
                match_indexes(spark, tables_dir),
            )
            _written[key] = f"{root}/history"
    return spark.read.parquet(_written[key])


def flat_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history in its flat numeric form."""
    return flatten_history(history_table(spark, tables_dir))
