"""Catalog jobs and reports over a folder of input tables.

Each function takes the session and the folder holding the ``<table>.parquet`` inputs and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import catalog as cat
from platewise.operators import matching, reports
from platewise.operators.history import history_stats
from platewise.plans import context
from platewise.plans.ingest import write_food_catalog
from platewise.sources.tables import read_table
from platewise.storage import fresh_dir


def load_food_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every catalog file into a new typed catalog table and return it."""
    files = read_table(spark, tables_dir, "catalog_files")
    return write_food_catalog(files, fresh_dir(spark, "food-catalog"))


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food names defined more than once across the catalog files, with where they are
    defined and whether the definitions differ."""
    return cat.catalog_conflicts(read_table(spark, tables_dir, "catalog_files"))


def catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog definitions with a missing or non-numeric nutrient (and files that are not
    JSON objects); empty when the catalog loads."""
    return cat.catalog_validation(read_table(spark, tables_dir, "catalog_files"))


def cuisine_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of foods and mean nutrients per cuisine of the typed catalog, largest cuisine
    first."""
    return cat.cuisine_stats(context.catalog_table(spark, tables_dir))


def catalog_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: number of foods and mean, highest and lowest calories of the typed catalog."""
    return cat.catalog_overview(context.catalog_table(spark, tables_dir))


def top_foods(spark: SparkSession, tables_dir: str, metric: str = "calories", limit: int = 5) -> DataFrame:
    """The foods with the highest value of one nutrient (any unknown metric means calories)."""
    return cat.top_foods(context.catalog_table(spark, tables_dir), metric, limit)


def search_foods(spark: SparkSession, tables_dir: str, query: str = "soup", limit: int = 8) -> DataFrame:
    """One catalog search: foods whose name contains the normalised query, in name order."""
    return cat.search_foods(context.catalog_table(spark, tables_dir), query, limit)


def search_requests_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged catalog search answered with its list of up to eight foods."""
    requests = read_table(spark, tables_dir, "search_requests")
    return matching.search_requests(requests, context.catalog_table(spark, tables_dir), 8, context.match_indexes(spark, tables_dir))


def search_misses_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent logged searches that found no food."""
    requests = read_table(spark, tables_dir, "search_requests")
    return reports.search_misses_top(requests, context.catalog_table(spark, tables_dir), 50, context.match_indexes(spark, tables_dir))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every catalog food, how many history analyses it corrected by exact and by partial
    match, and for how many users."""
    return reports.catalog_coverage(context.history_table(spark, tables_dir), context.catalog_table(spark, tables_dir))


def refresh_dashboard(catalog: DataFrame, flat: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the analytics dashboard's tables under ``out_dir``, one table per panel: the
    catalog overview, cuisine statistics, the top eight foods for each nutrient, and history
    statistics over all users. Returns panel name -> table path."""
    tops = None
    for metric in cat.NUTRIENTS:
        part = cat.top_foods(catalog, metric, 8)
        tops = part if tops is None else tops.unionByName(part)
    panels = {
        "overview": cat.catalog_overview(catalog),
        "cuisines": cat.cuisine_stats(catalog),
        "top_foods": tops,
        "history": history_stats(flat, []),
    }
    paths = {}
    for name, df in panels.items():
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def analytics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the analytics dashboard (each panel written as its own table) and return all
    panels in one long table: section, rank, subject, figure and value per row."""
    paths = refresh_dashboard(
        context.catalog_table(spark, tables_dir), context.flat_history(spark, tables_dir), fresh_dir(spark, "dashboard")
    )
    overview = spark.read.parquet(paths["overview"]).select(
        F.lit("overview").alias("section"),
        F.lit(0).cast("bigint").alias("rank"),
        F.lit("catalog").alias("subject"),
        F.expr(
            "stack(4, 'total_foods', cast(total_foods as double), 'avg_calories', avg_calories, "
            "'max_calories', max_calories, 'min_calories', min_calories) as (figure, value)"
        ),
    )
    cuisines = spark.read.parquet(paths["cuisines"]).select(
        F.lit("cuisines").alias("section"),
        "rank",
        F.col("cuisine").alias("subject"),
        F.expr(
            "stack(5, 'food_count', cast(food_count as double), 'avg_calories', avg_calories, "
            "'avg_protein', avg_protein, 'avg_carbs', avg_carbs, 'avg_fat', avg_fat) as (figure, value)"
        ),
    )
    tops = spark.read.parquet(paths["top_foods"]).select(
        F.concat(F.lit("top_"), F.col("metric")).alias("section"),
        "rank",
        F.col("food_name").alias("subject"),
        F.col("metric").alias("figure"),
        "value",
    )
    stats = spark.read.parquet(paths["history"]).select(
        F.lit("history").alias("section"),
        F.lit(0).cast("bigint").alias("rank"),
        F.lit("all users").alias("subject"),
        F.expr(
            "stack(5, 'analyses', cast(analyses as double), 'avg_calories', avg_calories, "
            "'total_calories', total_calories, 'avg_health_score', avg_health_score, "
            "'avg_protein', avg_protein) as (figure, value)"
        ),
    )
    return overview.unionByName(cuisines).unionByName(tops).unionByName(stats)
