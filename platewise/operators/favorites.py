"""Favorites: replay add / remove / clear actions into each user's current list.

Identity is the whole analysis record (its 11 fields, list order significant), keyed by a
SHA-256 of the record's JSON, so two replies with identical content are the same favorite.
The replay is two grouped aggregates and joins, never a per-user sort: the last remove per
record, then the first add after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.keys import name_key
from platewise.functions.text import loose_shown
from platewise.operators.ordering import number_rows
from platewise.operators.parse import ANALYSIS_FIELDS


def record_key() -> Column:
    """Content key of an analysis record over its 11 fields (stored in the history table as
    ``record_key`` when a row is written, so favorites need not re-hash every analysis)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in ANALYSIS_FIELDS])), 256)


def current_favorite_rows(events: DataFrame, history: DataFrame) -> DataFrame:
    """(user_id, record, response_id, added_seq) of every current favorite, unnumbered.

    ``events`` must hold one row per event_id. Only events after the user's latest clear count;
    events naming no history row are ignored. A record is current when it has an add after its
    last remove; its list key is the first such add."""
    clears = events.filter(F.col("action") == "clear").groupBy("user_id").agg(F.max("seq").alias("_clear_seq"))
    stored = "record_key" in history.columns
    records = history.select("response_id", (F.col("record_key") if stored else record_key()).alias("record"))
    acts = (
        events.filter(F.col("action").isin("add", "remove"))
        .select("user_id", "seq", "action", "response_id")
        .join(records, "response_id")
        .join(clears, "user_id", "left")
        .filter(F.col("_clear_seq").isNull() | (F.col("seq") > F.col("_clear_seq")))
    )
    last_remove = (
        acts.filter(F.col("action") == "remove").groupBy("user_id", "record").agg(F.max("seq").alias("_last_remove"))
    )
    adds = (
        acts.filter(F.col("action") == "add")
        .join(last_remove, ["user_id", "record"], "left")
        .filter(F.col("_last_remove").isNull() | (F.col("seq") > F.col("_last_remove")))
    )
    return adds.groupBy("user_id", "record").agg(
        F.min_by("response_id", "seq").alias("response_id"), F.min("seq").alias("added_seq")
    )


def current_favorites(events: DataFrame, history: DataFrame) -> DataFrame:
    """Each user's current favorites numbered 1..n by list key (1 = oldest)."""
    rows = current_favorite_rows(events, history)
    return number_rows(rows, ["user_id"], "added_seq", "position").select(
        "user_id", "position", "response_id", "added_seq"
    )


def favorites_report(favorites: DataFrame, history: DataFrame) -> DataFrame:
    """The favorites list as shown: name (Unknown when missing), cuisine and calories text."""
    shown = history.select(
        "response_id",
        F.coalesce(F.col("name"), F.lit("Unknown")).alias("name"),
        F.coalesce(F.col("cuisine"), F.lit("")).alias("cuisine"),
        loose_shown(F.col("nutrients.calories")).alias("calories_shown"),
    )
    return favorites.join(shown, "response_id", "left").select(
        "user_id", "position", "response_id", "name", "cuisine", "calories_shown"
    )


def favorite_popularity(favorites: DataFrame, history: DataFrame) -> DataFrame:
    """How many current favorites and distinct users each food name key has."""
    names = history.select("response_id", F.coalesce(name_key(F.col("name")), F.lit("")).alias("key"))
    return (
        favorites.join(names, "response_id", "left")
        .withColumn("key", F.coalesce(F.col("key"), F.lit("")))
        .groupBy("key")
        .agg(F.count("*").alias("favorites"), F.countDistinct("user_id").alias("users"))
    )
