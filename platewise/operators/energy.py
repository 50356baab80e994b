"""Body profiles, energy targets and the calorie budget.

Energy needs use the Mifflin-St Jeor basal rate times an activity factor, exactly as the
profile form computes them; values stay unrounded and are truncated only for display.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.sources.tables import utc_date

# Activity level -> factor applied to the basal metabolic rate.
ACTIVITY_FACTORS = {
    "Sedentary": 1.2,
    "Light": 1.375,
    "Moderate": 1.55,
    "Active": 1.725,
    "Very Active": 1.9,
}
PROFILE_VALUES = ("weight_kg", "height_cm", "age", "gender", "activity_level")
DAY_MICROS = 86_400_000_000


def _factor(level: Column) -> Column:
    pairs = [x for k, v in ACTIVITY_FACTORS.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), level)


def profile_valid(p=F.col) -> Column:
    """Weight, height and age at least 1 and an activity level spelled exactly as on the form."""
    ok = (
        (p("weight_kg") >= 1)
        & (p("height_cm") >= 1)
        & (p("age") >= 1)
        & p("activity_level").isin(*ACTIVITY_FACTORS)
    )
    return F.coalesce(ok, F.lit(False))


def latest_profiles(updates: DataFrame) -> DataFrame:
    """Per user, the whole row of the latest update by updated_at, ties by higher update_id,
    with its ``valid`` flag. ``max_by`` is combined map-side, so many updates of one user never
    meet in one task."""
    latest = updates.groupBy("user_id").agg(
        F.max_by(
            F.struct("update_id", "updated_at", *PROFILE_VALUES), F.struct("updated_at", "update_id")
        ).alias("p")
    )
    return latest.select("user_id", "p.*").withColumn("valid", profile_valid())


def merge_profiles(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert updates into a profiles table: an older or repeated update never replaces a newer
    one, so merging the same updates again changes nothing."""
    rows = updates.select("user_id", "update_id", "updated_at", *PROFILE_VALUES)
    if current is not None:
        rows = rows.unionByName(current.select("user_id", "update_id", "updated_at", *PROFILE_VALUES))
    return latest_profiles(rows)


def profile_problem(p=F.col) -> Column:
    """First reason a submission cannot yield targets, or null when it is valid."""
    return (
        F.when(
            p("weight_kg").isNull() | p("height_cm").isNull() | p("age").isNull() | p("activity_level").isNull(),
            F.lit("missing_value"),
        )
        .when((p("weight_kg") < 1) | (p("height_cm") < 1) | (p("age") < 1), F.lit("out_of_range"))
        .when(~p("activity_level").isin(*ACTIVITY_FACTORS), F.lit("unknown_activity"))
    )


def profile_quarantine(updates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Submissions that cannot yield energy targets, with the reason and whether each is the
    user's current profile."""
    bad = updates.withColumn("reason", profile_problem()).filter(F.col("reason").isNotNull())
    current = profiles.select(F.col("update_id"), F.lit(True).alias("is_current"))
    return bad.join(current, "update_id", "left").select(
        "update_id", "user_id", "updated_at", "reason", F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current")
    )


def bmr(p=F.col) -> Column:
    """Mifflin-St Jeor basal metabolic rate: +5 for Male, -161 for any other gender."""
    base = F.lit(10) * p("weight_kg") + F.lit(6.25) * p("height_cm") - F.lit(5) * p("age")
    return F.when(p("gender") == "Male", base + F.lit(5)).otherwise(base - F.lit(161))


def tdee(p=F.col) -> Column:
    """Daily energy need: basal rate times the activity factor."""
    return bmr(p) * _factor(p("activity_level"))


def energy_targets(profiles: DataFrame) -> DataFrame:
    """BMR, daily need (TDEE) and lose / gain targets at -/+ 500 kcal per user; all null when
    the profile is not valid."""
    ok = F.col("valid")
    b = F.when(ok, bmr())
    t = F.when(ok, tdee())
    df = profiles.select(
        "user_id", b.alias("bmr"), t.alias("tdee"), (t - 500).alias("lose_target"), (t + 500).alias("gain_target")
    )
    return df.select(
        "*",
        *[F.col(c).try_cast("bigint").alias(c.replace("_target", "") + "_shown") for c in ("bmr", "tdee", "lose_target", "gain_target")],
    )


def budget_columns(total: Column, need: Column) -> list[Column]:
    """remaining, progress, status and amount of intake ``total`` against daily need ``need``.

    Exactly 0 remaining counts as over; progress is null unless the need is positive and there
    is an intake (guarded with ``when`` because ``least`` ignores nulls)."""
    remaining = need - total
    return [
        remaining.alias("remaining"),
        F.when((need > 0) & total.isNotNull(), F.least(F.try_divide(total, need), F.lit(1.0))).alias("progress"),
        F.when(remaining.isNotNull(), F.when(remaining > 0, F.lit("remaining")).otherwise(F.lit("over"))).alias("status"),
        F.abs(remaining).try_cast("bigint").alias("amount"),
    ]


def calorie_budget(stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Live intake against the daily need for users with both a log and a valid profile."""
    df = stats.join(targets.filter(F.col("tdee").isNotNull()).select("user_id", "tdee"), "user_id")
    return df.select("user_id", "total", "tdee", *budget_columns(F.col("total"), F.col("tdee")))


def profile_versions(updates: DataFrame) -> DataFrame:
    """Versioned profile history: per user, updates in order of (updated_at, update_id) with
    version number and a validity interval ending at the next update.

    The order is cut into UTC-day blocks of updated_at: numbering and the next update are found
    within each block, and a small per-block table supplies the offsets and the first update of
    the following block."""
    df = updates.withColumn("_blk", F.floor(F.unix_micros("updated_at") / F.lit(DAY_MICROS)))
    blocks = df.groupBy("user_id", "_blk").agg(
        F.count("*").alias("_n"), F.min(F.struct("updated_at", "update_id")).alias("_first")
    )
    per_user = Window.partitionBy("user_id").orderBy("_blk")
    blocks = blocks.select(
        "user_id",
        "_blk",
        F.coalesce(F.sum("_n").over(per_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.lead(F.col("_first.updated_at")).over(per_user).alias("_next_block_start"),
        F.lead(F.col("_blk")).over(per_user).isNull().alias("_last_block"),
    )
    w = Window.partitionBy("user_id", "_blk").orderBy("updated_at", "update_id")
    local = df.withColumn("_local", F.row_number().over(w)).withColumn("_next", F.lead("updated_at").over(w))
    out = local.join(blocks, ["user_id", "_blk"])
    valid_to = F.coalesce(F.col("_next"), F.col("_next_block_start"))
    return out.select(
        "update_id",
        "user_id",
        (F.col("_off") + F.col("_local")).cast("bigint").alias("version"),
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        (F.col("_next").isNull() & F.col("_last_block")).alias("is_current"),
        *PROFILE_VALUES,
    )


def profile_at_day_end(user_days: DataFrame, updates: DataFrame) -> DataFrame:
    """For each (user_id, day) row, the user's latest update (by updated_at, then update_id)
    made before the next day's midnight, as ``profile`` (null when there is none).

    An as-of join: days and updates stand in one order per user, and the last profile is carried
    forward to the days after it. Only the last update of each day takes part, so a user has two
    rows per day at most."""
    day_of_update = utc_date(F.col("updated_at"))
    profile = F.struct("update_id", "updated_at", *PROFILE_VALUES)
    latest = updates.groupBy("user_id", day_of_update.alias("day")).agg(
        F.max_by(profile, F.struct("updated_at", "update_id")).alias("profile")
    )
    days = user_days.select("user_id", "day", F.struct(*user_days.columns).alias("_row"))
    ordered = days.unionByName(latest, allowMissingColumns=True)
    # Of one day, the update comes first.
    order = Window.partitionBy("user_id").orderBy("day", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = ordered.withColumn("profile", F.last("profile", ignorenulls=True).over(order))
    return carried.filter(F.col("_row").isNotNull()).select("_row.*", "profile")

