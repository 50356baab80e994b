"""Monitoring and usage reports over replies, history, uploads and searches.

All are grouped aggregates (partial + final) or top-k selections; shares use a scalar
subquery for the denominator instead of a join against a one-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.keys import lowered_trimmed, name_key
from platewise.functions.numbers import amount, has_amount
from platewise.functions.text import loose_shown
from platewise.operators.matching import MATCH_EXACT, MATCH_NONE, MATCH_PARTIAL, foods_containing
from platewise.operators.ordering import number_rows
from platewise.operators.parse import REJECT_REASONS
from platewise.sources.tables import utc_date, week_start

IMAGE_FORMATS = ("jpg", "jpeg", "png")
MAX_UPLOAD_BYTES = 20 * 1048576


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def top_ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """First ``limit`` rows of ``df`` in ``order`` with a 1-based rank (TakeOrderedAndProject,
    then a window over at most ``limit`` rows)."""
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "*")


def match_report(history: DataFrame) -> DataFrame:
    """Per UTC day: analyses and how many were matched exactly, partially or not at all."""
    m = F.col("match_type")
    daily = history.groupBy(utc_date(F.col("captured_at")).alias("day")).agg(
        F.count("*").alias("analyses"),
        _count_if(m == MATCH_EXACT).alias("exact"),
        _count_if(m == MATCH_PARTIAL).alias("partial"),
        _count_if(m == MATCH_NONE).alias("unmatched"),
    )
    return daily.withColumn("enriched_share", (F.col("exact") + F.col("partial")) / F.col("analyses"))


def unmatched_names_top(history: DataFrame, limit: int = 100) -> DataFrame:
    """The most frequent name keys that found no catalog food."""
    keys = (
        history.filter((F.col("match_type") == MATCH_NONE) & F.col("name").isNotNull())
        .withColumn("key", name_key(F.col("name")))
        .filter(F.col("key") != "")
        .groupBy("key")
        .agg(F.count("*").alias("analyses"), F.countDistinct("user_id").alias("users"))
    )
    return top_ranked(keys, [F.desc("analyses"), F.asc("key")], limit).select("rank", "key", "analyses", "users")


def cuisine_popularity_by_day(history: DataFrame) -> DataFrame:
    """Per UTC day and cuisine ("" when null), analyses and distinct users."""
    return history.groupBy(
        utc_date(F.col("captured_at")).alias("day"), F.coalesce(F.col("cuisine"), F.lit("")).alias("cuisine")
    ).agg(F.count("*").alias("analyses"), F.countDistinct("user_id").alias("users"))


def allergen_frequency(history: DataFrame) -> DataFrame:
    """Analyses and users exposed to each allergen; the catalog's "None" is not an allergen."""
    total = history.select(F.count("*")).scalar()
    exposed = history.select(
        "user_id", F.explode(F.array_distinct(F.col("allergens"))).alias("allergen")
    ).filter(F.col("allergen") != "None")
    counts = exposed.groupBy("allergen").agg(F.count("*").alias("analyses"), F.countDistinct("user_id").alias("users"))
    return counts.withColumn("share", F.col("analyses") / total)


def dietary_tag_counts(history: DataFrame) -> DataFrame:
    """Per cuisine and lower-cased, trimmed tag, the analyses holding it (once per analysis)."""
    tags = F.array_distinct(F.filter(F.transform(F.col("dietary_tags"), lowered_trimmed), lambda t: t != ""))
    return (
        history.select(F.coalesce(F.col("cuisine"), F.lit("")).alias("cuisine"), F.explode(tags).alias("tag"))
        .groupBy("cuisine", "tag")
        .agg(F.count("*").alias("analyses"))
    )


# Allergens that a dietary tag rules out.
RULED_OUT = {
    "gluten-free": ("gluten",),
    "dairy-free": ("dairy",),
    "vegan": ("dairy", "egg", "eggs", "fish", "shellfish"),
    "vegetarian": ("fish", "shellfish"),
}


def diet_tag_conflicts(history: DataFrame) -> DataFrame:
    """Each analysis, dietary tag and allergen that contradict each other, ignoring case and surrounding
    blanks. ``from_catalog`` tells that the allergens are verified and only the tag is the model's."""
    pairs = F.array(*[F.struct(F.lit(t).alias("tag"), F.lit(a).alias("allergen")) for t, ruled in RULED_OUT.items() for a in ruled])
    rows = history.withColumns({c: F.transform(c, lowered_trimmed) for c in ("dietary_tags", "allergens")})
    both = F.filter(pairs, lambda p: F.array_contains("dietary_tags", p["tag"]) & F.array_contains("allergens", p["allergen"]))
    found = rows.select("user_id", "seq", F.explode(both).alias("pair"), "response_id", "name", F.col("was_enriched").alias("from_catalog"))
    return found.select("user_id", "seq", "pair.tag", "pair.allergen", "response_id", "name", "from_catalog")


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Per week in which users first appeared and each later week, how many of them were active.

    ``activity`` has a user_id and a time (``at``) per action. A user's weeks are reduced to a set before
    the shuffle, so a very active account costs no more than any other."""
    weeks = activity.groupBy("user_id").agg(F.collect_set(week_start(utc_date(F.col("at")))).alias("weeks"))
    cohorts = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    number = F.floor(F.datediff("week", "cohort_week") / 7).cast("bigint").alias("week_number")
    active = cohorts.groupBy("cohort_week", number).agg(F.count("*").alias("active_users"))
    # All users of a cohort are active in its own week.
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    sized = active.withColumn("cohort_users", size)
    return sized.select("cohort_week", "week_number", "cohort_users", "active_users", (F.col("active_users") / size).alias("retention"))


def ingredient_pair_counts(accepted: DataFrame) -> DataFrame:
    """Meals holding each unordered pair of different ingredients.

    Pairs are generated inside each row from its sorted distinct ingredient list (i < j), so
    generation needs no shuffle and each row emits only its own pairs; the count is a
    partial + final aggregate."""
    items = F.array_sort(
        F.array_distinct(F.filter(F.transform(F.col("ingredients"), lowered_trimmed), lambda t: t != ""))
    )
    df = accepted.select(items.alias("items")).filter(F.size("items") >= 2)
    n = F.size("items")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, n),
                lambda j: F.struct(
                    F.element_at("items", i).alias("ingredient_a"), F.element_at("items", j).alias("ingredient_b")
                ),
            ),
        )
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("ingredient_a", "ingredient_b")
        .agg(F.count("*").alias("analyses"))
    )


def top_foods_per_user(history: DataFrame, limit: int = 3) -> DataFrame:
    """Each user's most often analysed name keys. The rank filter plans as WindowGroupLimit, so
    every task keeps only its top rows per user before the shuffle."""
    counts = (
        history.filter(F.col("name").isNotNull())
        .withColumn("key", name_key(F.col("name")))
        .filter(F.col("key") != "")
        .groupBy("user_id", "key")
        .agg(F.count("*").alias("analyses"), F.max("seq").alias("last_seq"))
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("analyses"), F.asc("key"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("rank") <= limit)
        .select("user_id", "rank", "key", "analyses", "last_seq")
    )


def user_activity_summary(parsed: DataFrame) -> DataFrame:
    """Per user, replies, accepted ones, first and last received time and active capture
    days."""
    ok = F.col("reject_reason").isNull()
    return parsed.groupBy("user_id").agg(
        F.count("*").alias("replies"),
        _count_if(ok).alias("accepted"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.countDistinct(F.when(ok, utc_date(F.col("captured_at")))).alias("active_days"),
    )


def health_score_distribution(flat: DataFrame) -> DataFrame:
    """Per cuisine, analyses per whole-number score bucket (-1 outside 0..10) and their
    share."""
    s = F.col("health_score")
    bucket = F.when((s >= 0) & (s <= 10), F.floor(s)).otherwise(F.lit(-1)).cast("bigint")
    counts = flat.groupBy("cuisine", bucket.alias("bucket")).agg(F.count("*").alias("analyses"))
    per_cuisine = Window.partitionBy("cuisine")
    return counts.withColumn("share", F.col("analyses") / F.sum("analyses").over(per_cuisine))


def catalog_coverage(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """How often each catalog food corrected analyses, by match type, and for how many users."""
    m = F.col("match_type")
    used = (
        history.filter(F.col("catalog_food").isNotNull())
        .groupBy(F.col("catalog_food").alias("food_name"))
        .agg(
            _count_if(m == MATCH_EXACT).alias("exact_matches"),
            _count_if(m == MATCH_PARTIAL).alias("partial_matches"),
            F.countDistinct("user_id").alias("users"),
        )
    )
    return catalog.select("food_name").join(used, "food_name", "left").select(
        "food_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("exact_matches", "partial_matches", "users")],
    )


def model_estimate_error(found: DataFrame) -> DataFrame:
    """Per catalog cuisine: how far readable model calorie estimates are from catalog values.
    ``found`` holds accepted replies with their matched food's catalog calories and cuisine."""
    est = amount(F.col("nutrients.calories"))
    rows = found.filter(has_amount(F.col("nutrients.calories"))).select(
        F.col("food_cuisine").alias("cuisine"), est.alias("e"), F.col("food_calories").alias("c")
    )
    err = F.col("e") - F.col("c")
    return rows.groupBy("cuisine").agg(
        F.count("*").alias("analyses"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.avg(err).alias("mean_signed_error"),
        F.avg(F.when(F.abs(err) <= F.lit(0.1) * F.col("c"), 1.0).otherwise(0.0)).alias("within_10pct"),
    )


def calorie_correction_factors(found: DataFrame) -> DataFrame:
    """Per cuisine, the least-squares factor a minimising sum((a*e - c)^2) and its residual
    RMSE, from sufficient statistics (sums of e*c, e*e, c*c) in one aggregate."""
    est = amount(F.col("nutrients.calories"))
    rows = found.filter(has_amount(F.col("nutrients.calories"))).select(
        F.col("food_cuisine").alias("cuisine"), est.alias("e"), F.col("food_calories").alias("c")
    )
    sums = rows.groupBy("cuisine").agg(
        F.count("*").alias("pairs"),
        F.sum(F.col("e") * F.col("c")).alias("sec"),
        F.sum(F.col("e") * F.col("e")).alias("see"),
        F.sum(F.col("c") * F.col("c")).alias("scc"),
    ).filter(F.col("see") > 0)
    factor = F.col("sec") / F.col("see")
    sse = factor * factor * F.col("see") - F.lit(2) * factor * F.col("sec") + F.col("scc")
    return sums.select(
        "cuisine", "pairs", factor.alias("factor"), F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("pairs")).alias("residual_rmse")
    )


def language_match_rate(parsed: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per requested language: replies, rejects, and match types of the accepted ones.
    ``enriched`` is the accepted replies after enrichment (one row per response_id)."""
    rejected = parsed.groupBy("language").agg(
        F.count("*").alias("replies"), _count_if(F.col("reject_reason").isNotNull()).alias("rejected")
    )
    m = F.col("match_type")
    matched = enriched.groupBy("language").agg(
        _count_if(m == MATCH_EXACT).alias("exact"),
        _count_if(m == MATCH_PARTIAL).alias("partial"),
        _count_if(m == MATCH_NONE).alias("unmatched"),
    )
    df = rejected.join(matched, "language", "left").select(
        "language",
        "replies",
        "rejected",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("exact", "partial", "unmatched")],
    )
    accepted = F.col("replies") - F.col("rejected")
    return df.withColumn(
        "accepted_match_share", F.when(accepted > 0, (F.col("exact") + F.col("partial")) / accepted)
    )


def reject_report(parsed: DataFrame) -> DataFrame:
    """Per UTC capture day and reason: rejected replies and their share of the day's replies."""
    df = parsed.withColumn("day", utc_date(F.col("captured_at")))
    totals = df.groupBy("day").agg(F.count("*").alias("_day_replies"))
    rejects = df.filter(F.col("reject_reason").isin(*REJECT_REASONS)).groupBy("day", "reject_reason").agg(
        F.count("*").alias("replies")
    )
    return rejects.join(totals, "day").select(
        "day", "reject_reason", "replies", (F.col("replies") / F.col("_day_replies")).alias("share")
    )


def duplicate_deliveries(replies: DataFrame) -> DataFrame:
    """Replies delivered more than once, and whether every copy is identical.

    Copies are compared by two 64-bit hashes of the whole row, so that texts are not shuffled. Hashes
    pass over nulls; flags tell where they are."""
    row = [*replies.columns, F.array(*[F.col(c).isNull() for c in replies.columns])]
    hashed = replies.select("response_id", "user_id", F.xxhash64(*row).alias("one"), F.xxhash64(F.lit(1), *row).alias("two"))
    same = (F.min("one") == F.max("one")) & (F.min("two") == F.max("two"))
    found = hashed.groupBy("response_id").agg(F.first("user_id").alias("user_id"), F.count("*").alias("copies"), same.alias("identical"))
    return found.filter(F.col("copies") > 1)


def late_replies_report(replies: DataFrame) -> DataFrame:
    """Per UTC capture day: replies, those stored more than an hour after capture, the largest
    such delay and the late share."""
    delay = (F.unix_micros("received_at") - F.unix_micros("captured_at")) / F.lit(1_000_000.0)
    late = delay > 3600
    return (
        replies.groupBy(utc_date(F.col("captured_at")).alias("day"))
        .agg(
            F.count("*").alias("replies"),
            _count_if(late).alias("late"),
            F.max(F.when(late, delay)).alias("max_delay_s"),
        )
        .withColumn("late_share", F.col("late") / F.col("replies"))
    )


def upload_extension(path) -> F.Column:
    """Lower-cased text after the last dot of a path ("" when there is no dot)."""
    return F.when(path.contains("."), F.lower(F.substring_index(path, ".", -1))).otherwise(F.lit(""))


def eligible_photos(uploads: DataFrame) -> DataFrame:
    """Uploads that may go to analysis: jpg, jpeg or png, 1 byte to 20 MiB."""
    ext = upload_extension(F.col("path"))
    return uploads.filter(
        ext.isin(*IMAGE_FORMATS) & (F.col("size_bytes") >= 1) & (F.col("size_bytes") <= MAX_UPLOAD_BYTES)
    ).select("upload_id", "user_id", "path", ext.alias("format"), "size_bytes")


def upload_rejection_report(uploads: DataFrame) -> DataFrame:
    """Per UTC upload day and first reason (bad_format, empty, too_large), uploads and users."""
    ext = upload_extension(F.col("path"))
    reason = (
        F.when(~ext.isin(*IMAGE_FORMATS), F.lit("bad_format"))
        .when(F.col("size_bytes") < 1, F.lit("empty"))
        .when(F.col("size_bytes") > MAX_UPLOAD_BYTES, F.lit("too_large"))
    )
    return (
        uploads.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy(utc_date(F.col("uploaded_at")).alias("day"), "reason")
        .agg(F.count("*").alias("uploads"), F.countDistinct("user_id").alias("users"))
    )


def orphan_uploads(uploads: DataFrame, replies: DataFrame) -> DataFrame:
    """Eligible photos no reply points at, and replies pointing at no eligible upload."""
    photos = eligible_photos(uploads)
    used = replies.filter(F.col("image_path").isNotNull()).select(F.col("image_path").alias("path")).distinct()
    unanswered = photos.join(used, "path", "left_anti").select(
        F.lit("unanswered").alias("kind"), F.col("upload_id").alias("id"), "user_id", "path"
    )
    unknown = (
        replies.filter(F.col("image_path").isNotNull())
        .join(photos.select(F.col("path").alias("image_path")), "image_path", "left_anti")
        .select(F.lit("unknown_image").alias("kind"), F.col("response_id").alias("id"), "user_id", F.col("image_path").alias("path"))
    )
    return unanswered.unionByName(unknown)


def search_misses_top(
    requests: DataFrame, catalog: DataFrame, limit: int = 50, indexes: tuple[DataFrame, ...] | None = None
) -> DataFrame:
    """The most frequent non-empty searches that found no food. A blank query matches every
    food, so it is a miss only for an empty catalog."""
    req = requests.filter(F.col("query_text").isNotNull() & (F.col("query_text") != "")).withColumn(
        "key", name_key(F.col("query_text"))
    )
    answered = foods_containing(req.select("key").distinct(), catalog, indexes).select("key").distinct()
    has_foods = catalog.select(F.count("*")).scalar() > 0
    nonblank_miss = req.filter(F.col("key") != "").join(answered, "key", "left_anti")
    blank_miss = req.filter((F.col("key") == "") & ~has_foods)
    misses = nonblank_miss.unionByName(blank_miss).groupBy("key").agg(
        F.count("*").alias("requests"), F.countDistinct("user_id").alias("users")
    )
    return top_ranked(misses, [F.desc("requests"), F.asc("key")], limit).select("rank", "key", "requests", "users")


def history_report(history: DataFrame) -> DataFrame:
    """Each user's history numbered newest first, with name, calories and score as shown."""
    numbered = number_rows(history, ["user_id"], "seq", "position", descending=True)
    return numbered.select(
        "user_id",
        "position",
        "seq",
        "response_id",
        "name",
        loose_shown(F.col("nutrients.calories")).alias("calories_shown"),
        loose_shown(F.col("health_score")).alias("health_score_shown"),
    )


def share_texts(history: DataFrame) -> DataFrame:
    """The text a user copies to share an analysis: name, calories and health score as shown."""
    calories, score = loose_shown(F.col("nutrients.calories")), loose_shown(F.col("health_score"))
    text = F.concat(
        F.lit("🍔 **"),
        F.coalesce("name", F.lit("None")),
        F.lit("**\n\n🔥 Calories: "),
        F.coalesce(calories, F.lit("None")),
        F.lit("\n💚 Health Score: "),
        F.coalesce(score, F.lit("N/A")),
    )
    return history.select("user_id", "seq", text.alias("share_text"))
