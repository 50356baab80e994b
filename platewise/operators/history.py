"""Per-analysis projections and statistics over the enriched history table.

Each function is one narrow ``select`` (no shuffle) or a hash aggregate with map-side partial
aggregation, so a user with a large share of all rows is combined inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import (
    amount,
    rounded_mean,
    rounded_sum,
    score_or_zero,
    strict_grams,
    whole_amount,
)
from platewise.functions.text import loose_shown
from platewise.operators.parse import NUTRIENTS
from platewise.sources.tables import utc_date


def flatten_history(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat numeric form: name, four amounts (amount rule), health score (score rule, 0.0 when
    unreadable) and cuisine ("" when null)."""
    n = F.col("nutrients")
    return history.select(
        "user_id",
        "seq",
        *keep,
        "name",
        *[amount(n[k]).alias(k) for k in NUTRIENTS],
        score_or_zero(F.col("health_score")).alias("health_score"),
        F.coalesce(F.col("cuisine"), F.lit("")).alias("cuisine"),
    )


def nutrient_metrics(history: DataFrame) -> DataFrame:
    """Whole-number calories, protein, carbs and fat as the analysis page shows them."""
    n = F.col("nutrients")
    return history.select("user_id", "seq", *[whole_amount(n[k]).alias(k) for k in NUTRIENTS])


def macro_breakdown(history: DataFrame) -> DataFrame:
    """Three (nutrient, grams) rows per analysis for the macro chart, or none when any of the
    three values fails the strict grams rule. ``stack`` unpivots inside the same stage."""
    n = F.col("nutrients")
    grams = {k: strict_grams(n[k]) for k in ("protein", "carbs", "fat")}
    any_failed = grams["protein"][1] | grams["carbs"][1] | grams["fat"][1]
    wide = history.select(
        "user_id", "seq", *[grams[k][0].alias(k) for k in grams], any_failed.alias("_failed")
    ).filter(~F.col("_failed"))
    return wide.select(
        "user_id",
        "seq",
        F.expr("stack(3, 'Protein', protein, 'Carbs', carbs, 'Fat', fat) as (nutrient, grams)"),
    )


def _joined(c: str):
    return F.array_join(F.coalesce(F.col(c), F.array().cast("array<string>")), ", ")


def analysis_cards(history: DataFrame) -> DataFrame:
    """Display card per analysis: defaults, joined lists and an allergen warning. The catalog's
    ["None"] means no allergen, so it raises no warning."""
    real_allergens = F.filter(F.col("allergens"), lambda a: a != "None")
    return history.select(
        "user_id",
        "seq",
        F.coalesce(F.col("name"), F.lit("Unknown Food")).alias("name"),
        F.coalesce(F.col("short_description"), F.lit("")).alias("description"),
        F.coalesce(F.col("cuisine"), F.lit("Unknown")).alias("cuisine"),
        F.coalesce(F.col("how_its_made"), F.lit("")).alias("how_its_made"),
        _joined("ingredients").alias("ingredients"),
        _joined("dietary_tags").alias("tags"),
        _joined("health_benefits").alias("benefits"),
        _joined("health_concerns").alias("concerns"),
        F.coalesce(loose_shown(F.col("health_score")), F.lit("N/A")).alias("health_score"),
        (F.coalesce(F.size(real_allergens), F.lit(0)) > 0).alias("has_allergens"),
        F.when(F.coalesce(F.size(real_allergens), F.lit(0)) > 0, F.array_join(real_allergens, ", "))
        .otherwise(F.lit("No common allergens detected"))
        .alias("allergen_text"),
    )


def history_stats(flat: DataFrame, by: list[str]) -> DataFrame:
    """Count, mean and total calories, mean health score and mean protein per group (one
    decimal). Groups without rows produce nothing."""
    return flat.groupBy(*by).agg(
        F.count("*").alias("analyses"),
        rounded_mean(F.col("calories")).alias("avg_calories"),
        rounded_sum(F.col("calories")).alias("total_calories"),
        rounded_mean(F.col("health_score")).alias("avg_health_score"),
        rounded_mean(F.col("protein")).alias("avg_protein"),
    )


def history_stats_by_day(history: DataFrame) -> DataFrame:
    """History statistics per user and UTC day of capture."""
    flat = flatten_history(history.withColumn("day", utc_date(F.col("captured_at"))), keep=("day",))
    return history_stats(flat, ["user_id", "day"])
