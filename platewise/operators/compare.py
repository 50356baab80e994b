"""Compare two foods from a user's history: nutrient rows and a healthier-food verdict.

Each name resolves to the user's earliest analysis with exactly that name (a grouped
``min_by``, not a window), and requests join it twice on (user_id, name). Only analyses that
some request names are grouped at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import round_half_even_exact_1, score_value
from platewise.operators.history import flatten_history

# Metric label -> flat history column, in display order.
COMPARE_METRICS = (
    ("Calories", "calories"),
    ("Protein", "protein"),
    ("Carbs", "carbs"),
    ("Fat", "fat"),
    ("Health Score", "health_score"),
)


def first_by_name(history: DataFrame) -> DataFrame:
    """Per user and exact name, the analysis with the smallest seq."""
    return (
        history.filter(F.col("name").isNotNull())
        .groupBy("user_id", "name")
        .agg(F.min("seq").alias("seq"), F.min_by("response_id", "seq").alias("response_id"))
    )


def requested_history(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """The analyses that some pair names.

    A semi-join ahead of any grouping: few requests are sent to the history's tasks, so the rest of
    the history is never shuffled; for many, Spark filters the scan by a Bloom filter of their keys."""
    names = [pairs.select("user_id", F.col(name).alias("name")) for name in ("name_1", "name_2")]
    return history.join(names[0].unionByName(names[1]), ["user_id", "name"], "left_semi")


def _chosen(history: DataFrame) -> DataFrame:
    """First-by-name analyses with their flat values and the stored score read for a verdict."""
    exact = history.withColumns({"_score": score_value(F.col("health_score")), "_name": F.col("name")})
    flat = flatten_history(exact, keep=("_score", "_name"))
    values = F.struct("_score", *[c for _, c in COMPARE_METRICS])
    return flat.groupBy("user_id", F.col("_name").alias("name")).agg(F.min_by(values, "seq").alias("_v")).select("user_id", "name", "_v.*")


def _named(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def _valid_pairs(requests: DataFrame) -> DataFrame:
    return requests.filter(_named("name_1") & _named("name_2"))


def _side(chosen: DataFrame, n: int) -> DataFrame:
    cols = [F.col("user_id"), F.col("name").alias(f"name_{n}"), F.col("_score").alias(f"score_{n}")]
    cols += [F.col(c).alias(f"{c}_{n}") for _, c in COMPARE_METRICS]
    return chosen.select(*cols)


def compare_pairs(requests: DataFrame, history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Requests whose two names both resolve, with both sides' values (wide)."""
    pairs = _valid_pairs(requests).select("user_id", "name_1", "name_2", *keep)
    chosen = _chosen(requested_history(pairs, history))
    return pairs.join(_side(chosen, 1), ["user_id", "name_1"]).join(_side(chosen, 2), ["user_id", "name_2"])


def nutrient_rows(wide: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Five rows per pair: nutrient, both values and the difference (second minus first)."""
    args = ", ".join(f"'{label}', {c}_1, {c}_2" for label, c in COMPARE_METRICS)
    rows = wide.select(
        *keep, "user_id", "name_1", "name_2", F.expr(f"stack({len(COMPARE_METRICS)}, {args}) as (nutrient, value_1, value_2)")
    )
    return rows.withColumn("difference", round_half_even_exact_1(F.col("value_2") - F.col("value_1")))


def compare_foods(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Five nutrient rows per distinct requested pair whose two names resolve in the user's
    history."""
    wide = compare_pairs(requests.select("user_id", "name_1", "name_2").distinct(), history)
    return nutrient_rows(wide, ()).select("user_id", "name_1", "name_2", "nutrient", "value_1", "value_2", "difference")


def verdict_column():
    """first, second or equal by health score; null when either score is missing."""
    s1, s2 = F.col("score_1"), F.col("score_2")
    return (
        F.when(s1.isNull() | s2.isNull(), F.lit(None).cast("string"))
        .when(s1 > s2, F.lit("first"))
        .when(s2 > s1, F.lit("second"))
        .otherwise(F.lit("equal"))
    )


def healthier_verdict(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Both first-by-name scores and the verdict per distinct requested pair."""
    wide = compare_pairs(requests.select("user_id", "name_1", "name_2").distinct(), history)
    return wide.select("user_id", "name_1", "name_2", "score_1", "score_2", verdict_column().alias("verdict"))


def compare_report(requests: DataFrame, history: DataFrame) -> DataFrame:
    """For every request, its five nutrient rows carrying the request's verdict."""
    wide = compare_pairs(requests, history, keep=("request_id",)).withColumn("verdict", verdict_column())
    rows = nutrient_rows(wide, ("request_id", "verdict"))
    return rows.select(
        "request_id", "user_id", "nutrient", "name_1", "value_1", "name_2", "value_2", "difference", "verdict"
    )
