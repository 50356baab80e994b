"""Draft catalog foods for the names that the catalog does not know."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.keys import name_key
from platewise.functions.numbers import amount, has_amount
from platewise.operators.matching import MATCH_NONE
from platewise.operators.parse import NUTRIENTS


def catalog_proposals(history: DataFrame) -> DataFrame:
    """Per unmatched name key: its analyses and users, the median of each nutrient's readable values,
    the most frequent cuisine and all allergens. A key without a readable value of every nutrient is
    left out, as the catalog needs all four."""
    unknown = history.filter(F.col("match_type") == MATCH_NONE).withColumn("key", name_key(F.col("name"))).filter(F.col("key") != "")
    readable = {k: F.when(has_amount(F.col("nutrients")[k]), amount(F.col("nutrients")[k])) for k in NUTRIENTS}
    typical = unknown.groupBy("key").agg(
        F.count("*").alias("analyses"),
        F.countDistinct("user_id").alias("users"),
        *[F.median(value).alias(k) for k, value in readable.items()],
        F.coalesce(F.mode(F.when(F.col("cuisine") != "", F.col("cuisine")), True), F.lit("")).alias("cuisine"),
    )
    found = unknown.select("key", F.explode("allergens").alias("allergen")).filter(F.col("allergen") != "None").distinct()
    allergens = found.groupBy("key").agg(F.array_sort(F.collect_list("allergen")).alias("allergens"))
    return typical.dropna(subset=list(NUTRIENTS)).join(allergens, "key", "left").select(
        "key", "analyses", "users", *NUTRIENTS, F.coalesce("allergens", F.array(F.lit("None"))).alias("allergens"), "cuisine"
    )


def draft_catalog_files(proposals: DataFrame, last_file_id: int) -> DataFrame:
    """The proposals as catalog files with ids after `last_file_id`, one food in each, so that a
    reviewer can take or leave every food by itself."""
    food = F.struct(*NUTRIENTS, "allergens", "cuisine")
    return proposals.select(
        (F.monotonically_increasing_id() + last_file_id + 1).alias("file_id"),
        F.concat(F.lit("proposed/"), F.sha2("key", 256), F.lit(".json")).alias("file_name"),
        F.to_json(F.create_map("key", food)).alias("content"),
    )
