"""Match analysis names to catalog foods and overwrite model estimates with verified values.

Matching works on distinct name keys, never on analysis rows, so a popular food is looked up
once however often it is analysed. Exact matches are equi-joins on the key. A partial match is
"the shortest catalog name that contains the key". For it the catalog is indexed by the pieces of
up to three characters in its names: a key is looked up by its rarest piece, and only the foods
that have this piece are compared with the whole key. The index grows with the length of the
names, not with its square, and depends on the catalog only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.keys import name_key, present_key, spread_null_key
from platewise.functions.text import python_float_text, truncated_text
from platewise.storage import fresh_dir

MATCH_EXACT, MATCH_PARTIAL, MATCH_NONE = "exact", "partial", "none"

PIECE = 3
"""Characters in the longest pieces that the catalog is indexed by."""


def _pieces(text: Column, size: int) -> Column:
    """The distinct runs of ``size`` characters in a text; none if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.when(F.length(text) >= size, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size))))


def piece_index(catalog: DataFrame) -> DataFrame:
    """(piece, food_id) for each piece of one to PIECE characters in each food's match key."""
    key = F.col("match_key")
    short = F.flatten(F.array(*[F.coalesce(_pieces(key, n), F.array().cast("array<string>")) for n in range(1, PIECE + 1)]))
    return catalog.select(F.explode(short).alias("piece"), F.xxhash64("food_name").alias("food_id")).distinct()


def foods_containing(keys: DataFrame, catalog: DataFrame, indexes: tuple[DataFrame, ...] | None = None) -> DataFrame:
    """(key, food_name) for each food whose match key contains a key. ``keys`` are distinct; null and
    empty ones find nothing.

    Keys of up to PIECE characters are pieces themselves, so together they never meet more rows than
    the index has. A longer key meets the foods that have its rarest piece."""
    _, pieces, sizes = indexes or match_indexes(catalog)
    # A digest stands for the key while its pieces are compared, as keys may be very long.
    keys = keys.filter(F.col("key") != "").select("key", F.md5("key").alias("key_id"))
    own = F.when(F.length("key") <= PIECE, F.array("key")).otherwise(_pieces(F.col("key"), PIECE))
    probes = keys.select("key_id", F.explode(own).alias("piece")).join(sizes, "piece", "left")
    rarest = probes.groupBy("key_id").agg(F.min(F.struct(F.coalesce("foods", F.lit(0)).alias("foods"), "piece")).alias("rarest"))
    met = rarest.filter("rarest.foods > 0").select("key_id", "rarest.piece").join(pieces, "piece").select("key_id", "food_id")
    foods = catalog.select("food_name", "match_key", F.xxhash64("food_name").alias("food_id"))
    return met.join(keys, "key_id").join(foods, "food_id").filter(F.contains("match_key", "key")).select("key", "food_name")


def exact_index(catalog: DataFrame) -> DataFrame:
    """One food per match key: the smallest food_name when names differ only in case."""
    return catalog.groupBy("match_key").agg(F.min("food_name").alias("food_name"))


def distinct_names(analyses: DataFrame) -> DataFrame:
    """Distinct non-null names with their lookup key."""
    return analyses.select("name").filter(F.col("name").isNotNull()).distinct().withColumn("key", name_key(F.col("name")))


def lookup_exact(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each name with the catalog food whose match key equals its key (null when none or when
    the key is empty). Columns: name, key, food_name."""
    idx = exact_index(catalog).withColumnRenamed("match_key", "key")
    return names.join(idx, "key", "left").select(
        "name", "key", F.when(F.col("key") != "", F.col("food_name")).alias("food_name")
    )


def match_indexes(catalog: DataFrame) -> tuple[DataFrame, ...]:
    """The exact index, the piece index and the number of foods per piece. They depend on the
    catalog only, so a catalog release can write them once next to the catalog table."""
    pieces = piece_index(catalog)
    return exact_index(catalog), pieces, pieces.groupBy("piece").agg(F.count("*").alias("foods"))


def match_keys(keys: DataFrame, catalog: DataFrame, indexes: tuple[DataFrame, ...] | None = None) -> DataFrame:
    """(key, food_name, match_type) for each of the distinct keys that has a food: the exact match,
    else the shortest catalog name containing the key (ties by name)."""
    indexes = indexes or match_indexes(catalog)
    exact = indexes[0].withColumnRenamed("match_key", "key")
    known = keys.filter(F.col("key") != "").join(exact, "key", "left")
    found = known.filter(F.col("food_name").isNotNull()).withColumn("match_type", F.lit(MATCH_EXACT))
    others = foods_containing(known.filter(F.col("food_name").isNull()).select("key"), catalog, indexes)
    shortest = F.min(F.struct(F.length("food_name").alias("len"), "food_name"))
    partial = others.groupBy("key").agg(shortest["food_name"].alias("food_name"), F.lit(MATCH_PARTIAL).alias("match_type"))
    return found.unionByName(partial)


def lookup_foods(names: DataFrame, catalog: DataFrame, indexes: tuple[DataFrame, ...] | None = None) -> DataFrame:
    """Exact match, else the shortest catalog name containing the key, else none (also for a null name).
    Columns: name, key, food_name, match_type."""
    keyed = names.select("name", name_key(F.col("name")).alias("key"))
    found = match_keys(keyed.select("key").distinct(), catalog, indexes)
    match_type = F.coalesce("match_type", F.lit(MATCH_NONE)).alias("match_type")
    return keyed.join(found, "key", "left").select("name", "key", "food_name", match_type)


def _verified(v: Column) -> Column:
    return F.struct(v.alias("text"), F.lit(None).cast("double").alias("num"))


def match_names(names: DataFrame, catalog: DataFrame, indexes: tuple[DataFrame, ...] | None = None) -> DataFrame:
    """Each name with its ``match_type``, ``catalog_food`` and that food's values (``_c_*``)."""
    return lookup_foods(names, catalog, indexes).join(
        catalog.select(
            F.col("food_name"),
            F.col("calories").alias("_c_calories"),
            F.col("protein").alias("_c_protein"),
            F.col("carbs").alias("_c_carbs"),
            F.col("fat").alias("_c_fat"),
            F.col("allergens").alias("_c_allergens"),
            F.col("cuisine").alias("_c_cuisine"),
        ),
        "food_name",
        "left",
    ).select(
        "name",
        F.col("food_name").alias("catalog_food"),
        "match_type",
        "_c_calories",
        "_c_protein",
        "_c_carbs",
        "_c_fat",
        "_c_allergens",
        "_c_cuisine",
    )


def apply_matches(analyses: DataFrame, found: DataFrame) -> DataFrame:
    """Overwrite the values of analyses whose name ``match_names`` found in the catalog."""
    # Analyses without a name never match; their join keys are spread so they do not all
    # land in one partition.
    keyed = analyses.withColumn("_name_key", spread_null_key(analyses, "name", analyses.columns[0]))
    found = found.withColumn("_name_key", present_key("name")).drop("name")
    joined = keyed.join(found, "_name_key", "left").drop("_name_key")
    hit = F.col("catalog_food").isNotNull()
    nutrients = F.struct(
        _verified(truncated_text(F.col("_c_calories"))).alias("calories"),
        *[_verified(F.concat(python_float_text(F.col(f"_c_{k}")), F.lit("g"))).alias(k) for k in ("protein", "carbs", "fat")],
    )
    out = (
        joined.withColumn("nutrients", F.when(hit, nutrients).otherwise(F.col("nutrients")))
        .withColumn("allergens", F.when(hit, F.col("_c_allergens")).otherwise(F.col("allergens")))
        .withColumn("cuisine", F.when(hit, F.col("_c_cuisine")).otherwise(F.col("cuisine")))
        .withColumn("match_type", F.coalesce(F.col("match_type"), F.lit(MATCH_NONE)))
        .withColumn("was_enriched", hit)
    )
    return out.drop("_c_calories", "_c_protein", "_c_carbs", "_c_fat", "_c_allergens", "_c_cuisine")


def enrich(analyses: DataFrame, catalog: DataFrame, indexes: tuple[DataFrame, ...] | None = None) -> DataFrame:
    """Overwrite nutrients, allergens and cuisine with catalog values where the name matches.

    Adds ``match_type``, ``catalog_food`` and ``was_enriched``; keeps every other column and the
    row count. Calories become truncated whole-number text, macros the catalog value with a
    ``g`` unit; no portion scaling. Names are resolved once per distinct name and joined back;
    AQE splits the partitions of very popular names in that join.

    Names that have a food are written first. So Spark knows how few they are before it plans the
    join, and shuffles the analyses, which are wide, only where the names are too many to send around."""
    path = fresh_dir(analyses.sparkSession, "matched-names")
    match_names(distinct_names(analyses), catalog, indexes).filter("catalog_food is not null").write.parquet(path)
    return apply_matches(analyses, analyses.sparkSession.read.parquet(path))


def search_requests(
    requests: DataFrame, catalog: DataFrame, limit: int = 8, indexes: tuple[DataFrame, ...] | None = None
) -> DataFrame:
    """Answer every logged search with its up-to-``limit`` foods. Requests are reduced to
    distinct keys before the index join, so repeated popular searches cost one lookup. A blank
    query finds every food. Row-number filters plan as a WindowGroupLimit, so each task keeps only
    its own top rows before the shuffle."""
    req = requests.filter(F.col("query_text").isNotNull() & (F.col("query_text") != "")).withColumn(
        "key", name_key(F.col("query_text"))
    )
    everything = catalog.select(F.lit("").alias("key"), "food_name").orderBy("food_name").limit(limit)
    found = foods_containing(req.select("key").distinct(), catalog, indexes).unionByName(everything)
    rank = F.row_number().over(Window.partitionBy("key").orderBy("food_name"))
    answers = found.withColumn("rank", rank).filter(F.col("rank") <= limit)
    foods = catalog.select("food_name", "calories", "protein", "carbs", "fat", "cuisine")
    return (
        req.select("request_id", "key")
        .join(answers, "key")
        .join(foods, "food_name")
        .select(
            "request_id",
            F.col("rank").cast("bigint").alias("rank"),
            "food_name",
            "calories",
            "protein",
            "carbs",
            "fat",
            "cuisine",
        )
    )
