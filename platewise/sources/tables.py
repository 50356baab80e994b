"""Readers for the input tables, plus time helpers that do not depend on the session time zone.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Event-style tables may carry
repeated deliveries of one event; rows equal in their id are copies, so one row per id is kept
with an aggregate-based ``dropDuplicates`` (map-side combine collapses copies before the
shuffle, so a heavily repeated id never lands whole in one task).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_IDS = {
    "meal_responses": "response_id",
    "calorie_events": "event_id",
    "favorite_events": "event_id",
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Raw table as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_distinct(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table with repeated deliveries of one id collapsed to a single row."""
    df = read_table(spark, tables_dir, name)
    key = TABLE_IDS.get(name)
    return df.dropDuplicates([key]) if key else df


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def week_start(day: Column) -> Column:
    """Monday of the week holding a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
