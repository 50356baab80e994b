"""Jobs and reports over model replies and the enriched history, per folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import aliases, compare, history, learning, matching, photos, proposals, reports, sketches, variants
from platewise.operators.parse import accepted
from platewise.plans import context
from platewise.plans.ingest import HISTORY_COLUMNS, ingest_meal_analyses as run_ingest
from platewise.plans.ingest import reenrich_history as run_reenrich
from platewise.plans.ingest import append_history, write_food_catalog, write_match_indexes
from platewise.sources import images
from platewise.sources.tables import read_distinct, read_table
from platewise.storage import fresh_dir

PARSED_COLUMNS = (
    "response_id",
    "user_id",
    "seq",
    "captured_at",
    "name",
    "short_description",
    "cuisine",
    "how_its_made",
    "ingredients",
    "allergens",
    "dietary_tags",
    "health_benefits",
    "health_concerns",
    "nutrients",
    "health_score",
    "reject_reason",
)
HISTORY_OUTPUT = tuple(c for c in HISTORY_COLUMNS if c not in ("catalog_food", "record_key"))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted(context.parsed_replies(spark, tables_dir))


def parse_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reply parsed into its typed analysis, or a reject reason."""
    return context.parsed_replies(spark, tables_dir).select(*PARSED_COLUMNS)


def ingest_meal_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every reply into a new history table and quarantine; returns the history table."""
    root = fresh_dir(spark, "ingest")
    replies = read_table(spark, tables_dir, "meal_responses")
    catalog = context.catalog_table(spark, tables_dir)
    indexes = context.match_indexes(spark, tables_dir)
    out = run_ingest(replies, catalog, f"{root}/history", f"{root}/quarantine", indexes)
    return out.select(*HISTORY_OUTPUT)


def lookup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct analysis name with the catalog food of the same name, ignoring case and
    surrounding blanks."""
    names = matching.distinct_names(_accepted(spark, tables_dir))
    return matching.lookup_exact(names, context.catalog_table(spark, tables_dir))


def lookup_foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct analysis name resolved to one catalog food: exact, else shortest
    containing name, else none."""
    names = matching.distinct_names(_accepted(spark, tables_dir))
    return matching.lookup_foods(names, context.catalog_table(spark, tables_dir), context.match_indexes(spark, tables_dir))


def enriched_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted replies after catalog correction, all reply columns kept."""
    return matching.enrich(
        _accepted(spark, tables_dir), context.catalog_table(spark, tables_dir), context.match_indexes(spark, tables_dir)
    )


def enrich_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted analyses with nutrients, allergens and cuisine overwritten by catalog values
    where the name matches."""
    return enriched_replies(spark, tables_dir).select(
        "response_id", "user_id", "seq", "name", "cuisine", "allergens", "nutrients", "health_score", "match_type", "was_enriched"
    )


def flatten_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history in flat numeric form: name, four nutrient amounts, health score and
    cuisine."""
    return context.flat_history(spark, tables_dir)


def nutrient_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-number calories, protein, carbs and fat per history analysis, as the analysis
    page shows them."""
    return history.nutrient_metrics(context.history_table(spark, tables_dir))


def macro_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein, carbs and fat grams per history analysis for the macro chart (none when a
    value fails to parse)."""
    return history.macro_breakdown(context.history_table(spark, tables_dir))


def analysis_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A display card per history analysis: defaults, joined lists and the allergen warning."""
    return history.analysis_cards(context.history_table(spark, tables_dir))


def history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, number of analyses, mean and total calories, mean health score and mean
    protein."""
    return history.history_stats(context.flat_history(spark, tables_dir), ["user_id"])


def history_stats_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history statistics per user and UTC day of capture."""
    return history.history_stats_by_day(context.history_table(spark, tables_dir))


def history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's history list numbered newest first, with name, calories and score as
    shown."""
    return reports.history_report(context.history_table(spark, tables_dir))


def first_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and exact food name, the user's earliest analysis with that name."""
    return compare.first_by_name(context.history_table(spark, tables_dir))


def compare_foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every requested pair of foods from a user's history, five nutrient rows with both
    values and the difference."""
    requests = read_table(spark, tables_dir, "compare_requests")
    return compare.compare_foods(requests, context.history_table(spark, tables_dir))


def healthier_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every requested pair, which food has the higher health score, or no verdict when a
    score cannot be read."""
    requests = read_table(spark, tables_dir, "compare_requests")
    return compare.healthier_verdict(requests, context.history_table(spark, tables_dir))


def compare_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every comparison request, its five nutrient rows with the healthier-food verdict."""
    requests = read_table(spark, tables_dir, "compare_requests")
    return compare.compare_report(requests, context.history_table(spark, tables_dir))


def match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, history analyses and how many were corrected by exact or partial catalog
    match."""
    return reports.match_report(context.history_table(spark, tables_dir))


def unmatched_names_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent analysis names that found no catalog food."""
    return reports.unmatched_names_top(context.history_table(spark, tables_dir), 100)


def _matched_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted replies (before correction) with their matched food's calories and cuisine."""
    ok = _accepted(spark, tables_dir)
    catalog = context.catalog_table(spark, tables_dir)
    found = matching.lookup_foods(matching.distinct_names(ok), catalog, context.match_indexes(spark, tables_dir))
    found = found.filter(F.col("food_name").isNotNull())
    foods = catalog.select(
        "food_name", F.col("calories").alias("food_calories"), F.col("cuisine").alias("food_cuisine")
    )
    return ok.join(found.select("name", "food_name"), "name").join(foods, "food_name")


def model_estimate_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog cuisine, how far the model's calorie estimates are from verified catalog
    values."""
    return reports.model_estimate_error(_matched_estimates(spark, tables_dir))


def calorie_correction_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog cuisine, the least-squares factor scaling model calorie estimates onto
    catalog values."""
    return reports.calorie_correction_factors(_matched_estimates(spark, tables_dir))


def language_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested language, replies, rejects, and catalog match types of the accepted
    ones."""
    return reports.language_match_rate(context.parsed_replies(spark, tables_dir), enriched_replies(spark, tables_dir))


def cuisine_popularity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and cuisine, history analyses and distinct users."""
    return reports.cuisine_popularity_by_day(context.history_table(spark, tables_dir))


def allergen_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per allergen, history analyses and users exposed to it, and its share of all analyses."""
    return reports.allergen_frequency(context.history_table(spark, tables_dir))


def dietary_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cuisine and normalised dietary tag, the analyses carrying it."""
    return reports.dietary_tag_counts(context.history_table(spark, tables_dir))


def ingredient_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of different ingredients, the accepted analyses holding both."""
    return reports.ingredient_pair_counts(_accepted(spark, tables_dir))


def top_foods_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three most often analysed foods."""
    return reports.top_foods_per_user(context.history_table(spark, tables_dir), 3)


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, replies, accepted analyses, first and last reply time and active days."""
    return reports.user_activity_summary(context.parsed_replies(spark, tables_dir))


def health_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cuisine, a histogram of whole-number health score buckets over the history."""
    return reports.health_score_distribution(context.flat_history(spark, tables_dir))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and reason, rejected replies and their share of the day's replies."""
    return reports.reject_report(context.parsed_replies(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies delivered more than once, their number of copies and whether the copies are
    identical."""
    return reports.duplicate_deliveries(read_table(spark, tables_dir, "meal_responses"))


def late_replies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, replies stored more than an hour after capture and their delays."""
    return reports.late_replies_report(read_distinct(spark, tables_dir, "meal_responses"))


def eligible_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that may go to analysis: jpg, jpeg or png files of 1 byte to 20 MiB."""
    return reports.eligible_photos(read_table(spark, tables_dir, "photo_uploads"))


def upload_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and reason, uploads that cannot go to analysis."""
    return reports.upload_rejection_report(read_table(spark, tables_dir, "photo_uploads"))


def orphan_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible photos no reply points at, and replies pointing at no eligible upload."""
    return reports.orphan_uploads(
        read_table(spark, tables_dir, "photo_uploads"), read_distinct(spark, tables_dir, "meal_responses")
    )


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, an estimate of the distinct users sending replies."""
    return sketches.approx_daily_active_users(read_table(spark, tables_dir, "meal_responses"))


def approx_calorie_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cuisine, approximate median, 90th and 99th percentile of analysed calories."""
    return sketches.approx_calorie_quantiles(context.flat_history(spark, tables_dir))


def approx_frequent_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food names making up at least half a percent of all named history rows, with their
    counts."""
    return sketches.frequent_names(context.history_table(spark, tables_dir))


def approx_distinct_foods_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, an estimate of the number of different foods analysed."""
    return sketches.approx_distinct_foods_per_user(context.history_table(spark, tables_dir))


def review_sample_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded uniform sample of up to 50 rejected replies per reject reason, for manual
    review."""
    return sketches.sample_rejects(context.parsed_replies(spark, tables_dir), 50)


def name_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched food names grouped into families of names containing one another."""
    return variants.name_variant_groups(context.history_table(spark, tables_dir))


def cuisine_from_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuisine predicted from the ingredient list for every tenth accepted analysis, learned
    from the rest."""
    return learning.cuisine_from_ingredients(_accepted(spark, tables_dir))


def health_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health score predicted from the four nutrient amounts for every tenth scored analysis,
    learned from the rest."""
    h = context.history_table(spark, tables_dir)
    return learning.health_score_model(h, history.flatten_history(h))


def user_diet_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users clustered by the macro energy shares of their average meal into diet types."""
    return learning.user_diet_clusters(context.flat_history(spark, tables_dir))


def reenrich_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a history with the catalog as it stood before its latest file, then apply the
    latest release: changed rows are rewritten in place and listed."""
    files = read_table(spark, tables_dir, "catalog_files")
    last_file = files.select(F.max("file_id")).scalar()
    root = fresh_dir(spark, "reenrich-history")
    old_catalog = write_food_catalog(files.filter(F.col("file_id") < last_file), f"{root}/old-catalog")
    new_catalog = context.catalog_table(spark, tables_dir)
    parsed = context.parsed_replies(spark, tables_dir)
    old_indexes = write_match_indexes(old_catalog, f"{root}/old-indexes")
    append_history(parsed, old_catalog, f"{root}/history", f"{root}/quarantine", old_indexes)
    new_indexes = context.match_indexes(spark, tables_dir)
    changes = run_reenrich(f"{root}/history", parsed, old_catalog, new_catalog, old_indexes, new_indexes)
    return changes.select(
        "response_id",
        "user_id",
        "seq",
        F.col("old_match_type"),
        F.col("new_match_type"),
        F.col("old_catalog_food").alias("old_food"),
        F.col("new_catalog_food").alias("new_food"),
    )


def share_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history analysis, the text a user copies to share it."""
    return reports.share_texts(context.history_table(spark, tables_dir))


def photo_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC upload day, how many photos got through each stage from upload to log or favorite."""
    return photos.photo_funnel(
        read_table(spark, tables_dir, "photo_uploads"),
        context.parsed_replies(spark, tables_dir),
        read_table(spark, tables_dir, "calorie_events"),
        read_table(spark, tables_dir, "favorite_events"),
    )


def read_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The photos that may go to analysis, read from storage after all photos were put there as single files."""
    folder = fresh_dir(spark, "photos")
    images.store_photos(read_table(spark, tables_dir, "photo_files"), folder)
    return images.read_stored_photos(spark, folder)


def repeated_photo_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical photos that were analysed more than once, and how far their calorie estimates differ."""
    return photos.repeated_photo_answers(read_table(spark, tables_dir, "photo_files"), _accepted(spark, tables_dir))


def catalog_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft foods for the names that the catalog does not know, also written as catalog files into a
    new folder; the catalog itself stays as it is."""
    root = fresh_dir(spark, "catalog-proposals")
    proposals.catalog_proposals(context.history_table(spark, tables_dir)).write.parquet(f"{root}/proposals")
    drafts = spark.read.parquet(f"{root}/proposals")
    last_file_id = read_table(spark, tables_dir, "catalog_files").select(F.coalesce(F.max("file_id"), F.lit(0))).scalar()
    proposals.draft_catalog_files(drafts, last_file_id).write.parquet(f"{root}/catalog_files")
    return drafts


def catalog_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For names the catalog doesn't know, the catalog food named inside them, to be reviewed as aliases."""
    return aliases.catalog_aliases(context.history_table(spark, tables_dir), context.catalog_table(spark, tables_dir))


def diet_tag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyses whose dietary tags contradict their allergens after catalog correction."""
    return reports.diet_tag_conflicts(context.history_table(spark, tables_dir))
