"""Calorie log, favorites and profile jobs and reports, per folder of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.numbers import rounded_sum
from platewise.operators import energy, favorites, logs, reports
from platewise.plans import context
from platewise.sources.tables import read_distinct, read_table, utc_date
from platewise.storage import fresh_dir, read_parquet_or_none


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_distinct(spark, tables_dir, "calorie_events")


def calorie_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calorie log's entries: analysis adds of history rows (their stored calories) and
    quick adds above zero."""
    return logs.calorie_entries(_events(spark, tables_dir), context.history_table(spark, tables_dir))


def since_last_clear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's live calorie entries: those that arrived after the user's latest clear."""
    events = _events(spark, tables_dir)
    return logs.since_last_clear(logs.calorie_entries(events, context.history_table(spark, tables_dir)), events)


def calorie_log_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, count, total, average and largest live calorie entry."""
    return logs.calorie_log_stats(since_last_clear(spark, tables_dir))


def calorie_log_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the live calorie entries numbered in arrival order."""
    return logs.calorie_log_listing(since_last_clear(spark, tables_dir))


def calorie_event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calorie log actions that add nothing to the log, with the reason."""
    return logs.calorie_event_rejects(_events(spark, tables_dir), context.history_table(spark, tables_dir))


def cumulative_daily_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every calorie entry, its number and the user's running total within that UTC day."""
    return logs.cumulative_daily_intake(calorie_entries(spark, tables_dir))


def weekly_intake_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and Monday-start week: total calories, days logged, average per day and
    change from the week before."""
    return logs.weekly_intake_trend(calorie_entries(spark, tables_dir))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.latest_profiles(read_table(spark, tables_dir, "profile_updates"))


def refresh_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all profile submissions into a new profiles table, merge them again (which must
    change nothing), and return the table."""
    updates = read_table(spark, tables_dir, "profile_updates")
    path = fresh_dir(spark, "profiles")
    for _ in range(2):
        merged = energy.merge_profiles(read_parquet_or_none(spark, path), updates)
        staged = fresh_dir(spark, "profiles-staging")
        merged.write.parquet(staged)
        spark.read.parquet(staged).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def energy_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, basal metabolic rate, daily energy need and lose / gain targets from the
    current profile."""
    return energy.energy_targets(_profiles(spark, tables_dir))


def calorie_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with a live log and a valid profile: intake against the daily need, remaining
    or over, and progress."""
    return energy.calorie_budget(calorie_log_stats(spark, tables_dir), energy_targets(spark, tables_dir))


def profile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the versioned profile table (twice, showing a rerun gives the same versions)."""
    versions = energy.profile_versions(read_table(spark, tables_dir, "profile_updates"))
    path = fresh_dir(spark, "profile-versions")
    versions.write.mode("overwrite").parquet(path)
    versions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def profile_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile submissions that cannot yield energy targets, with the reason and whether each
    is current."""
    updates = read_table(spark, tables_dir, "profile_updates")
    return energy.profile_quarantine(updates, energy.latest_profiles(updates))


def _profile_field(name: str):
    return F.col(f"profile.{name}")


def daily_budget_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC day with entries: the day's total against the need of the profile in
    force at the end of that day."""
    entries = calorie_entries(spark, tables_dir)
    days = entries.groupBy("user_id", utc_date(F.col("ts")).alias("day")).agg(
        rounded_sum(F.col("calories")).alias("total")
    )
    with_profile = energy.profile_at_day_end(days, read_table(spark, tables_dir, "profile_updates"))
    need = F.when(energy.profile_valid(_profile_field), energy.tdee(_profile_field))
    out = with_profile.select("user_id", "day", "total", F.col("profile.update_id").alias("update_id"), need.alias("tdee"))
    remaining = F.col("tdee") - F.col("total")
    return out.select(
        "*",
        remaining.alias("remaining"),
        F.when(remaining.isNotNull(), F.when(remaining > 0, F.lit("remaining")).otherwise(F.lit("over"))).alias("status"),
    )


def current_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current favorites in list order, from replaying add, remove and clear
    actions."""
    events = read_distinct(spark, tables_dir, "favorite_events")
    return favorites.current_favorites(events, context.history_table(spark, tables_dir))


def favorites_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The favorites list as shown: position, name, cuisine and calories text of every
    current favorite."""
    return favorites.favorites_report(current_favorites(spark, tables_dir), context.history_table(spark, tables_dir))


def favorite_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current favorites and users each food name has."""
    return favorites.favorite_popularity(current_favorites(spark, tables_dir), context.history_table(spark, tables_dir))


def quick_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sidebar figures per user: history rows, current favorites, truncated calories logged and
    the average live entry. Three aggregates over disjoint sources, unioned and regrouped."""
    h = context.history_table(spark, tables_dir).groupBy("user_id").agg(F.count("*").alias("analyses"))
    fav = current_favorites(spark, tables_dir).groupBy("user_id").agg(F.count("*").alias("favorites"))
    stats = calorie_log_stats(spark, tables_dir).select(
        "user_id", F.col("total").alias("_total"), F.col("average").alias("_average")
    )
    users = _events(spark, tables_dir).select("user_id").distinct()
    parts = h.unionByName(fav, allowMissingColumns=True).unionByName(stats, allowMissingColumns=True)
    parts = parts.unionByName(users, allowMissingColumns=True)
    per_user = parts.groupBy("user_id").agg(
        F.max("analyses").alias("analyses"),
        F.max("favorites").alias("favorites"),
        F.max("_total").alias("_total"),
        F.max("_average").alias("avg_entry"),
    )
    return per_user.select(
        "user_id",
        F.coalesce(F.col("analyses"), F.lit(0)).cast("bigint").alias("analyses"),
        F.coalesce(F.col("favorites"), F.lit(0)).cast("bigint").alias("favorites"),
        F.coalesce(F.col("_total").try_cast("bigint"), F.lit(0)).cast("bigint").alias("calories_logged"),
        "avg_entry",
    )


def calorie_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with a valid current profile: targets plus the live log against the need."""
    targets = energy_targets(spark, tables_dir).filter(F.col("tdee").isNotNull())
    stats = calorie_log_stats(spark, tables_dir)
    df = targets.join(stats, "user_id", "left")
    budget = energy.budget_columns(F.col("total"), F.col("tdee"))
    return df.select(
        "user_id",
        "bmr",
        "tdee",
        "lose_target",
        "gain_target",
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        "total",
        "average",
        "max_entry",
        *budget,
    )


ACTIVITY_TIMES = {
    "meal_responses": "received_at",
    "photo_uploads": "uploaded_at",
    "calorie_events": "ts",
    "favorite_events": "ts",
    "profile_updates": "updated_at",
    "compare_requests": "ts",
    "search_requests": "ts",
}


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week in which users first did anything, how many of them were active again in each later week."""
    parts = [read_table(spark, tables_dir, name).select("user_id", F.col(at).alias("at")) for name, at in ACTIVITY_TIMES.items()]
    return reports.cohort_retention(reduce(DataFrame.unionByName, parts))
