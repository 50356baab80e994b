"""Catalog foods that are named inside longer analysis names, as candidates for aliases.

"homemade eggplant soup" is unknown to a catalog that has "eggplant soup". Each food is listed
under its rarest word only, so a name meets just the foods whose rarest word it holds, and is
compared word by word with those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.keys import name_key
from platewise.operators.matching import MATCH_NONE


def words(text: Column) -> Column:
    """Runs of letters, combining marks and digits of any script; everything else separates them."""
    return F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{Nd}]+)"))


def _joined(found: Column) -> Column:
    """Words with a blank around each, so that only whole words are found inside."""
    return F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" "))


def foods_by_word(catalog: DataFrame) -> DataFrame:
    """(word, food_name, food_words, food_size): each sequence of words that names a food, under the word
    that fewest foods have. Of foods with the same words, the first by name stands for all."""
    found = words(F.col("match_key"))
    named = catalog.select("food_name", _joined(found).alias("food_words"), F.size(found).alias("food_size")).filter("food_size > 0")
    foods = named.groupBy("food_words", "food_size").agg(F.min("food_name").alias("food_name"))
    held = foods.select("food_name", F.explode(F.array_distinct(F.split(F.trim("food_words"), " "))).alias("word"))
    uses = held.groupBy("word").agg(F.count("*").alias("foods"))
    rarest = held.join(uses, "word").groupBy("food_name").agg(F.min(F.struct("foods", "word"))["word"].alias("word"))
    return foods.join(rarest, "food_name")


def catalog_aliases(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per unmatched name key that names a food: the food with the most words (ties by name), its share of
    the key's words, and the key's analyses and users."""
    unknown = history.filter(F.col("match_type") == MATCH_NONE).withColumn("key", name_key(F.col("name"))).filter(F.col("key") != "")
    keys = unknown.groupBy("key").agg(F.count("*").alias("analyses"), F.countDistinct("user_id").alias("users"))
    # A digest stands for the key while its words are looked up, as keys may be very long.
    keys = keys.withColumn("key_id", F.md5("key"))
    met = keys.select("key_id", F.explode(F.array_distinct(words(F.col("key")))).alias("word")).join(foods_by_word(catalog), "word")
    named = keys.join(met, "key_id").filter(F.contains(_joined(words(F.col("key"))), F.col("food_words")))
    best = F.min(F.struct((-F.col("food_size")).alias("order"), "food_name", "food_size")).alias("best")
    found = named.groupBy("key", "analyses", "users").agg(best)
    share = (F.col("best.food_size") / F.size(words(F.col("key")))).alias("word_share")
    return found.select("key", "best.food_name", share, "analyses", "users")
