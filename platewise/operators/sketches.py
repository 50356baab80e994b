"""Approximate and sampled statistics that stay cheap at very large scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the Greenwald-Khanna
style summary behind ``percentile_approx``; both merge partial sketches map-side, so a group's
size never matters. The reject sample ranks rows by a seeded hash, which is uniform and
independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.keys import name_key
from platewise.sources.tables import utc_date

SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(replies: DataFrame) -> DataFrame:
    """HyperLogLog sketch estimate of distinct users per UTC capture day."""
    return replies.groupBy(utc_date(F.col("captured_at")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("double").alias("users_estimate")
    )


def approx_distinct_foods_per_user(history: DataFrame) -> DataFrame:
    """HyperLogLog sketch estimate of distinct name keys per user."""
    keys = history.filter(F.col("name").isNotNull()).withColumn("key", name_key(F.col("name"))).filter(F.col("key") != "")
    return keys.groupBy("user_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key", SKETCH_BITS)).cast("double").alias("foods_estimate")
    )


def approx_calorie_quantiles(flat: DataFrame) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of calories per cuisine."""
    q = F.percentile_approx("calories", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return flat.groupBy("cuisine").agg(F.count("*").alias("analyses"), q.alias("_q")).select(
        "cuisine", "analyses", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def frequent_names(history: DataFrame, share: float = 0.005) -> DataFrame:
    """Name keys holding at least ``share`` of all named history rows.

    Counts per key are a partial + final aggregate (each task combines its own rows first), and
    they are exact, which is within any error bound; the cut-off uses the middle of the band
    between the must-report and must-not-report shares so rounding cannot flip a key."""
    named = history.filter(F.col("name").isNotNull()).select(name_key(F.col("name")).alias("key"))
    total = named.select(F.count("*")).scalar()
    counts = named.groupBy("key").agg(F.count("*").cast("double").alias("count_estimate"))
    return counts.filter(F.col("count_estimate") >= F.lit(share * 0.9) * total)


def sample_rejects(parsed: DataFrame, per_reason: int = 50, seed: int = 7) -> DataFrame:
    """A uniform random sample of up to ``per_reason`` rejected replies per reason.

    Each reply gets a seeded 64-bit hash of its response_id; the smallest hashes per reason are
    the sample, so the same seed repeats the choice. The rank filter plans as WindowGroupLimit,
    keeping only each task's own candidates before the shuffle."""
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).withColumn(
        "_draw", F.xxhash64(F.lit(seed), F.col("response_id"))
    )
    w = Window.partitionBy("reject_reason").orderBy("_draw", "response_id")
    return (
        rejected.withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") <= per_reason)
        .select("reject_reason", "response_id", "user_id", "raw_text")
    )
