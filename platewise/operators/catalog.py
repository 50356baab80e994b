"""The verified food catalog: typed load, file checks, and the dashboard queries over it.

The catalog is a dimension table (tens of thousands of foods) that does not grow with the
number of users. Everything here is DataFrame in, DataFrame out, and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.json_values import field, json_type
from platewise.functions.keys import catalog_match_key, name_key, unicode_trim
from platewise.functions.numbers import DECIMAL_NUMBER, round_half_up_1, rounded_mean
from platewise.sources.catalog_files import catalog_definitions

NUTRIENTS = ("calories", "protein", "carbs", "fat")


def _is_json_number(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _nutrient(v: Column, key: str) -> tuple[Column, Column]:
    """(value, problem) of one catalog nutrient: a JSON number, or text holding one decimal
    number with optional surrounding blanks. problem is absent, null, not_number or null (ok)."""
    x = field(v, key)
    t = json_type(x)
    text = unicode_trim(F.try_variant_get(x, "$", "string"))
    value = (
        F.when(_is_json_number(t), F.try_variant_get(x, "$", "double"))
        .when((t == "STRING") & text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    )
    problem = (
        F.when(x.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(value.isNull(), F.lit("not_number"))
    )
    return value, problem


def typed_definitions(catalog_files: DataFrame) -> DataFrame:
    """Every definition with typed values and the first invalid nutrient (null when valid)."""
    defs = catalog_definitions(catalog_files)
    v = F.try_parse_json("value_json")
    cols = [F.col("file_id"), F.col("position"), F.col("food_name"), F.col("value_canonical"), F.col("file_is_object")]
    bad_field: Column = F.lit(None).cast("string")
    problem: Column = F.lit(None).cast("string")
    for key in reversed(NUTRIENTS):
        value, prob = _nutrient(v, key)
        cols.append(value.alias(key))
        bad_field = F.when(prob.isNotNull(), F.lit(key)).otherwise(bad_field)
        problem = F.when(prob.isNotNull(), prob).otherwise(problem)
    allergens = F.try_variant_get(field(v, "allergens"), "$", "array<variant>")
    allergens = F.transform(
        F.filter(allergens, lambda x: F.schema_of_variant(x) == "STRING"),
        lambda x: F.try_variant_get(x, "$", "string"),
    )
    cuisine = F.when(json_type(field(v, "cuisine")) == "STRING", F.try_variant_get(field(v, "cuisine"), "$", "string"))
    cols += [
        F.coalesce(allergens, F.array().cast("array<string>")).alias("allergens"),
        F.coalesce(cuisine, F.lit("")).alias("cuisine"),
        bad_field.alias("bad_field"),
        problem.alias("problem"),
    ]
    return defs.select(*cols)


def load_food_catalog(catalog_files: DataFrame) -> DataFrame:
    """One typed row per food name, keeping each name's latest definition (higher file_id, then
    later position). Evaluating the result fails, naming the food, when any definition has a
    missing or non-numeric nutrient, or naming the file that is not a JSON object, so a bad release never produces a partial catalog."""
    defs = typed_definitions(catalog_files)
    checked = F.when(
        ~F.col("file_is_object"),
        F.raise_error(F.concat(F.lit("catalog file "), F.col("file_id"), F.lit(" is not a JSON object"))),
    ).when(
        F.col("bad_field").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit("catalog food "),
                F.to_json(F.array(F.col("food_name"))),
                F.lit(" has a bad nutrient: "),
                F.col("bad_field"),
                F.lit(" is "),
                F.col("problem"),
            )
        ),
    )
    defs = defs.withColumn("calories", F.coalesce(checked.cast("double"), F.col("calories")))
    latest = defs.groupBy("food_name").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in ("calories", "protein", "carbs", "fat", "allergens", "cuisine")]),
            F.struct("file_id", "position"),
        ).alias("d")
    )
    return latest.select(
        "food_name",
        *[F.col(f"d.{c}").alias(c) for c in ("calories", "protein", "carbs", "fat", "allergens", "cuisine")],
        catalog_match_key(F.col("food_name")).alias("match_key"),
    )


def catalog_conflicts(catalog_files: DataFrame) -> DataFrame:
    """Food names defined more than once across all files, and whether the definitions differ
    as JSON values."""
    defs = catalog_definitions(catalog_files).filter(F.col("file_is_object"))
    return (
        defs.groupBy("food_name")
        .agg(
            F.count("*").alias("definitions"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            (F.min("value_canonical") != F.max("value_canonical")).alias("differs"),
        )
        .filter(F.col("definitions") > 1)
    )


def catalog_validation(catalog_files: DataFrame) -> DataFrame:
    """Definitions that would stop the catalog load, with the first bad nutrient; files whose
    content is not a JSON object give one row with position 0. Empty means the load succeeds."""
    defs = typed_definitions(catalog_files)
    bad = defs.filter(F.col("file_is_object") & F.col("bad_field").isNotNull()).select(
        "file_id", "position", "food_name", "bad_field", "problem"
    )
    not_object = defs.filter(~F.col("file_is_object")).select(
        "file_id",
        F.lit(0).cast("bigint").alias("position"),
        F.lit(None).cast("string").alias("food_name"),
        F.lit(None).cast("string").alias("bad_field"),
        F.lit("not_object").alias("problem"),
    )
    return bad.unionByName(not_object)


def cuisine_stats(catalog: DataFrame) -> DataFrame:
    """Per cuisine: food count and mean nutrients (one decimal), ranked largest cuisine first.

    The rank is a global order over one row per cuisine, so the window runs on the small
    aggregated table only."""
    stats = catalog.groupBy("cuisine").agg(
        F.count("*").alias("food_count"),
        *[rounded_mean(F.col(c)).alias(f"avg_{c}") for c in NUTRIENTS],
    )
    rank = F.row_number().over(Window.orderBy(F.desc("food_count"), F.asc("cuisine")))
    return stats.select(rank.cast("bigint").alias("rank"), "*")


def catalog_overview(catalog: DataFrame) -> DataFrame:
    """One row: number of foods, mean, highest and lowest calories (one decimal)."""
    return catalog.agg(
        F.count("*").alias("total_foods"),
        rounded_mean(F.col("calories")).alias("avg_calories"),
        round_half_up_1(F.max("calories")).alias("max_calories"),
        round_half_up_1(F.min("calories")).alias("min_calories"),
    )


def resolve_metric(metric: str | None) -> str:
    """The nutrient column a dashboard metric selects; anything unknown means calories."""
    return metric if metric in NUTRIENTS else "calories"


def top_foods(catalog: DataFrame, metric: str = "calories", limit: int = 5) -> DataFrame:
    """The ``limit`` foods with the highest value of a nutrient, ties by name, ranked from 1.

    Sort + limit plans as TakeOrderedAndProject: each task keeps its own top rows and only
    those reach the final merge."""
    column = resolve_metric(metric)
    top = catalog.orderBy(F.desc(column), F.asc("food_name")).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.desc("value"), F.asc("food_name")))
    return top.select(
        F.lit(column).alias("metric"), "food_name", "cuisine", F.col(column).alias("value")
    ).select(rank.cast("bigint").alias("rank"), "metric", "food_name", "cuisine", "value")


def search_foods(catalog: DataFrame, query: str | None, limit: int = 8) -> DataFrame:
    """Foods whose match key contains the normalised query, in name order, first ``limit``.

    A null or empty query gives no rows; a blank one gives an empty key that every food
    contains. ``contains`` is literal, so % and _ have no wildcard meaning."""
    if query is None or query == "":
        hits = catalog.limit(0)
    else:
        hits = catalog.filter(F.col("match_key").contains(name_key(F.lit(query))))
    top = hits.orderBy("food_name").limit(limit)
    rank = F.row_number().over(Window.orderBy("food_name"))
    return top.select(
        rank.cast("bigint").alias("rank"), "food_name", "calories", "protein", "carbs", "fat", "cuisine"
    )
