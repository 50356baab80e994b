"""The calorie log: entries from two sources, live entries since the last clear, statistics,
listing, running daily totals and weekly trends.

Events are deduplicated by event_id before use. Per-user state (the last clear) is a grouped
aggregate joined back; AQE's skew-join handling splits the partitions of a very active user,
and numbering uses the blocked helpers so no single user is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.keys import present_key, spread_null_key
from platewise.functions.numbers import ascii_digits, exact_sum, round_half_up_1, rounded_mean, rounded_sum
from platewise.operators.ordering import number_rows, range_blocks, running_totals
from platewise.sources.tables import utc_date, week_start

ENTRY_COLUMNS = ("event_id", "user_id", "seq", "ts", "source", "calories")


def logged_calories(v) -> F.Column:
    """Calories of a logged analysis: a number passes unchanged; text has commas removed and
    its first digit run read as a whole number; no digits, null, a list or absent give 0."""
    text = ascii_digits(F.regexp_replace(v["text"], ",", ""))
    run = F.regexp_extract(text, r"(\d+)", 1)
    return F.coalesce(v["num"], F.when(run != "", run.cast("double")), F.lit(0.0))


def calorie_entries(events: DataFrame, history: DataFrame) -> DataFrame:
    """Entries of the log: analysis adds naming a history row (its stored calories) and quick
    adds above zero. Zero-calorie analyses are kept. Events must be one row per event_id."""
    adds = events.filter(F.col("action") == "add")
    stored = history.select("response_id", logged_calories(F.col("nutrients.calories")).alias("_cal"))
    from_analysis = (
        adds.filter(F.col("source") == "analysis")
        .join(stored, "response_id")
        .select("event_id", "user_id", "seq", "ts", "source", F.col("_cal").alias("calories"))
    )
    quick = adds.filter((F.col("source") == "quick") & (F.col("calories") > 0)).select(*ENTRY_COLUMNS)
    return from_analysis.unionByName(quick)


def last_clears(events: DataFrame) -> DataFrame:
    """Per user, the seq of the latest clear."""
    return events.filter(F.col("action") == "clear").groupBy("user_id").agg(F.max("seq").alias("_clear_seq"))


def since_last_clear(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Entries that arrived (by seq, never by ts) after the user's latest clear."""
    joined = entries.join(last_clears(events), "user_id", "left")
    live = joined.filter(F.col("_clear_seq").isNull() | (F.col("seq") > F.col("_clear_seq")))
    return live.select(*ENTRY_COLUMNS)


def calorie_log_stats(live: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Count, total, average and largest entry per group (one decimal); no row when empty."""
    return live.groupBy(*(by or ["user_id"])).agg(
        F.count("*").alias("entries"),
        rounded_sum(F.col("calories")).alias("total"),
        rounded_mean(F.col("calories")).alias("average"),
        round_half_up_1(F.max("calories")).alias("max_entry"),
    )


def calorie_log_listing(live: DataFrame) -> DataFrame:
    """Live entries numbered 1..n per user in arrival order."""
    numbered = number_rows(live, ["user_id"], "seq", "position")
    return numbered.select("user_id", "position", "event_id", "seq", "calories")


def calorie_event_rejects(events: DataFrame, history: DataFrame) -> DataFrame:
    """Non-clear events that add nothing to the log, with the first reason that applies."""
    known = history.select(present_key("response_id").alias("_rid"), F.lit(True).alias("_known"))
    acts = events.filter(F.col("action") != "clear")
    df = acts.withColumn("_rid", spread_null_key(acts, "response_id", "event_id")).join(known, "_rid", "left")
    reason = (
        F.when(F.col("action") != "add", F.lit("unknown_action"))
        .when(
            F.col("source") == "quick",
            F.when(F.coalesce(F.col("calories") <= 0, F.lit(True)), F.lit("not_positive")),
        )
        .when(
            F.col("source") == "analysis",
            F.when(F.col("_known").isNull(), F.lit("unknown_analysis")),
        )
        .otherwise(F.lit("unknown_source"))
    )
    return df.select("event_id", "user_id", "ts", reason.alias("reason")).filter(F.col("reason").isNotNull())


def cumulative_daily_intake(entries: DataFrame) -> DataFrame:
    """For each entry, its number and the running calorie total within the user's UTC day, in
    order of ts then event_id. A user's busy hour is spread over several tasks like any other rows."""
    df = entries.select("event_id", "user_id", utc_date(F.col("ts")).alias("day"), "ts", "calories")
    out = running_totals(
        range_blocks(df, ["user_id", "ts", "event_id"], "range"),
        ["user_id", "day"],
        F.col("range"),
        ["ts", "event_id"],
        "calories",
        "entry_number",
        "running_total",
    )
    return out.select("event_id", "user_id", "day", "ts", "calories", "entry_number", "running_total")


def weekly_intake_trend(entries: DataFrame) -> DataFrame:
    """Per user and Monday-start week: total, days logged, average per day, and the change from
    the week before (a self-join on the week key, one row per user-week on each side)."""
    df = entries.withColumn("day", utc_date(F.col("ts"))).withColumn("week_start", week_start(F.col("day")))
    weeks = df.groupBy("user_id", "week_start").agg(
        exact_sum(F.col("calories")).alias("total"), F.countDistinct("day").alias("days_logged")
    )
    prev = weeks.select(
        "user_id", F.date_add(F.col("week_start"), 7).alias("week_start"), F.col("total").alias("_prev_total")
    )
    return weeks.join(prev, ["user_id", "week_start"], "left").select(
        "user_id",
        "week_start",
        "total",
        "days_logged",
        (F.col("total") / F.col("days_logged")).alias("avg_per_day"),
        (F.col("total") - F.col("_prev_total")).alias("change"),
    )
