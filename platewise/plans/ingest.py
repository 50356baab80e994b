"""Batch jobs that build the persisted tables: the food catalog and the enriched history.

Reports read these tables instead of re-parsing replies, as the app's own screens do.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.folders import FolderTable
from platewise.operators.catalog import load_food_catalog
from platewise.operators.favorites import record_key
from platewise.operators.matching import apply_matches, distinct_names, enrich, match_indexes, match_names
from platewise.operators.parse import parse_replies
from platewise.storage import fresh_dir, read_parquet_or_none
from platewise.sources.tables import utc_date

HISTORY_COLUMNS = (
    "response_id",
    "user_id",
    "seq",
    "captured_at",
    "day",
    "image_path",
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
    "match_type",
    "was_enriched",
    "catalog_food",
    "record_key",
)
KEY_BUCKETS = 64
MATCH_INDEXES = ("exact", "pieces", "piece-sizes")
QUARANTINE_COLUMNS = ("response_id", "user_id", "seq", "captured_at", "received_at", "day", "reject_reason", "raw_text")


def _by_day(df: DataFrame) -> DataFrame:
    """Group rows by day before a day-partitioned write with a REBALANCE hint: rows are
    hash-partitioned on day (so each task writes few day folders), and AQE splits a busy day
    over several tasks and merges small days, so no day lands whole in one task."""
    return df.hint("rebalance", "day")


def write_food_catalog(catalog_files: DataFrame, path: str) -> DataFrame:
    """Load every catalog file into the typed catalog table at ``path`` and return it.

    A bad nutrient anywhere fails the job before the commit, so no table is written."""
    catalog = load_food_catalog(catalog_files)
    catalog.write.mode("overwrite").parquet(path)
    return catalog.sparkSession.read.parquet(path)


def write_match_indexes(catalog: DataFrame, path: str) -> tuple[DataFrame, ...]:
    """Write a catalog's match indexes under ``path`` and return them."""
    for name, index in zip(MATCH_INDEXES, match_indexes(catalog)):
        index.write.parquet(f"{path}/{name}")
    return read_match_indexes(catalog.sparkSession, path)


def read_match_indexes(spark: SparkSession, path: str) -> tuple[DataFrame, ...]:
    return tuple(spark.read.parquet(f"{path}/{name}") for name in MATCH_INDEXES)


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per response_id.

    Only ids are grouped to find those that repeat, and only their replies are sorted and shuffled with
    their text. The ids are written, so that Spark knows how few they are before it plans the joins."""
    path = fresh_dir(replies.sparkSession, "repeated-replies")
    counts = replies.groupBy(F.col("response_id").alias("_repeated")).agg(F.count("*").alias("_rows"))
    counts.filter("_rows > 1").select("_repeated").write.parquet(path)
    repeated = replies.sparkSession.read.parquet(path)
    same = F.col("response_id").eqNullSafe(F.col("_repeated"))
    copies = replies.join(repeated, same, "left_semi").dropDuplicates(["response_id"])
    return replies.join(repeated, same, "left_anti").unionByName(copies)


def parse_distinct_replies(replies: DataFrame) -> DataFrame:
    """One parsed row per response_id (repeated deliveries collapsed first)."""
    return parse_replies(distinct_replies(replies))


def history_rows(parsed: DataFrame, catalog: DataFrame, indexes=None) -> DataFrame:
    """Accepted, enriched analyses in the history table's shape."""
    ok = parsed.filter(F.col("reject_reason").isNull())
    enriched = enrich(ok, catalog, indexes).withColumn("day", utc_date(F.col("captured_at")))
    return enriched.withColumn("record_key", record_key()).select(*HISTORY_COLUMNS)


class WrittenKeys:
    """The keys of all rows that a table partitioned by day holds, kept beside it in buckets.

    Looking for a batch's keys reads only the buckets of the batch, and only keys, whatever days the
    rows are from. Before rows are appended, the days they go to are noted; if the job fails before the
    keys are written, the next one takes the missing keys from those days of the table."""

    def __init__(self, spark: SparkSession, table_path: str, keys: tuple[str, ...]) -> None:
        self.spark, self.table_path, self.keys = spark, table_path, keys
        self.folders = FolderTable(spark, f"{table_path}-keys", partition_by="bucket")
        days = self.folders.notes.get("days")
        if days == [] or (table := read_parquet_or_none(spark, table_path)) is None:
            return
        if days:
            table = table.filter(F.col("day").isin([date.fromisoformat(day) for day in days]))
        self.folders.add(self.not_written(table).select("bucket", *keys).distinct(), days=[])

    def not_written(self, rows: DataFrame) -> DataFrame:
        """The rows whose key the table does not hold, with their bucket."""
        rows = rows.withColumn("bucket", F.pmod(F.xxhash64(self.keys[0]), F.lit(KEY_BUCKETS)).cast("int"))
        held = self.folders.read()
        if held is None:
            return rows
        buckets = [row["bucket"] for row in rows.select("bucket").distinct().collect()]  # KEY_BUCKETS at most
        return rows.join(held.filter(F.col("bucket").isin(buckets)), ["bucket", *self.keys], "left_anti")

    def append(self, rows: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> None:
        """Append what `finish` makes of the rows that are new.

        `rows` have the keys and a day, and must give the same result when they are computed again."""
        new = self.not_written(rows)
        days = [str(row["day"]) for row in new.select("day").distinct().collect()]
        if not days and self.folders.version:
            return
        self.folders.save(days=days)
        _by_day(finish(new)).write.mode("append").partitionBy("day").parquet(self.table_path)
        self.folders.add(new.select("bucket", *self.keys).distinct(), days=[])


def append_history(parsed: DataFrame, catalog: DataFrame, history_path: str, quarantine_path: str, indexes=None) -> None:
    """Append accepted analyses to history (partitioned by day) and rejected replies to the
    quarantine, each exactly once.

    A (user_id, seq) already in history and a response_id already in quarantine are skipped, whatever
    their day, so a rerun over the same or overlapping input adds nothing. `parsed` is read several
    times and should be a written table."""
    spark = parsed.sparkSession
    parsed = parsed.withColumn("day", utc_date(F.col("captured_at")))
    WrittenKeys(spark, history_path, ("user_id", "seq")).append(
        parsed.filter(F.col("reject_reason").isNull()), lambda new: history_rows(new, catalog, indexes)
    )
    WrittenKeys(spark, quarantine_path, ("response_id",)).append(
        parsed.filter(F.col("reject_reason").isNotNull()), lambda new: new.select(*QUARANTINE_COLUMNS)
    )


def stage_replies(replies: DataFrame) -> DataFrame:
    """Parse replies into a table in the shared folder, so that an executor lost later costs no second parsing."""
    staged = fresh_dir(replies.sparkSession, "parsed-batch")
    parse_distinct_replies(replies).write.parquet(staged, compression="zstd")
    return replies.sparkSession.read.parquet(staged)


def ingest_meal_analyses(
    replies: DataFrame, catalog: DataFrame, history_path: str, quarantine_path: str, indexes=None
) -> DataFrame:
    """Parse replies, enrich accepted ones against the catalog, quarantine rejected ones and
    append each accepted reply to the history table once. Returns the history table.
    ``indexes`` are the catalog's precomputed match indexes, if written."""
    append_history(stage_replies(replies), catalog, history_path, quarantine_path, indexes)
    return replies.sparkSession.read.parquet(history_path)


ENRICHED_FIELDS = ("match_type", "catalog_food", "nutrients", "allergens", "cuisine")


def reenrich_changes(
    history: DataFrame, parsed: DataFrame, old_catalog: DataFrame, new_catalog: DataFrame, old_indexes=None, new_indexes=None
) -> DataFrame:
    """History rows whose catalog match or corrected values differ between two catalog releases.

    The catalogs are compared per distinct name; only analyses whose name changed its match or
    its food's values are joined and enriched (from their parsed form) with both.
    Returns the ids, both match types and foods, and the new enriched fields under ``new_*``."""
    spark = history.sparkSession
    accepted = parsed.filter(F.col("reject_reason").isNull())
    names = distinct_names(accepted)
    before, after = match_names(names, old_catalog, old_indexes), match_names(names, new_catalog, new_indexes)
    values = F.struct(*[c for c in before.columns if c != "name"])
    changed = before.select("name", values.alias("before")).join(after.select("name", values.alias("after")), "name")
    path = fresh_dir(spark, "changed-names")
    changed.filter(~F.col("before").eqNullSafe(F.col("after"))).write.parquet(path)
    changed = spark.read.parquet(path)
    base = accepted.join(changed, "name", "left_semi").join(history.select("response_id"), "response_id", "left_semi")
    old = apply_matches(base, changed.select("name", "before.*")).select(
        "response_id", *[F.col(c).alias(f"old_{c}") for c in ENRICHED_FIELDS]
    )
    new = apply_matches(base, changed.select("name", "after.*")).select(
        "response_id", "user_id", "seq", *[F.col(c).alias(f"new_{c}") for c in ENRICHED_FIELDS], "was_enriched"
    )
    joined = new.join(old, "response_id")
    same = F.lit(True)
    for c in ENRICHED_FIELDS:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return joined.filter(~same)


def reenrich_history(
    history_path: str, parsed: DataFrame, old_catalog: DataFrame, new_catalog: DataFrame, old_indexes=None, new_indexes=None
) -> DataFrame:
    """Rewrite the history rows whose enrichment changes with a new catalog release.

    Only the day partitions holding changed rows are rewritten (dynamic partition overwrite,
    a per-write option); the rewritten days are staged under a fresh folder first because a
    job may not overwrite files it is reading. ``*_indexes`` are the catalogs' precomputed match
    indexes, if written. Returns the list of changed rows."""
    spark = parsed.sparkSession
    history = spark.read.parquet(history_path)
    changes = reenrich_changes(history, parsed, old_catalog, new_catalog, old_indexes, new_indexes)
    staging = fresh_dir(spark, "reenrich")
    changes.write.mode("overwrite").parquet(f"{staging}/changes")
    changes = spark.read.parquet(f"{staging}/changes")
    touched = history.join(changes.select("response_id", F.col("new_match_type").alias("_hit")), "response_id", "left")
    touched_days = changes.join(history.select("response_id", "day"), "response_id").select("day").distinct()
    rewritten = touched.join(touched_days, "day", "left_semi")
    new_values = changes.select("response_id", *[F.col(f"new_{c}").alias(f"_n_{c}") for c in ENRICHED_FIELDS], F.col("was_enriched").alias("_n_was_enriched"))
    rewritten = rewritten.join(new_values, "response_id", "left")
    hit = F.col("_hit").isNotNull()
    for c in (*ENRICHED_FIELDS, "was_enriched"):
        rewritten = rewritten.withColumn(c, F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)))
    rewritten = rewritten.withColumn("record_key", record_key())
    rewritten.select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{staging}/days")
    (
        _by_day(spark.read.parquet(f"{staging}/days").select(*HISTORY_COLUMNS))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("day")
        .parquet(history_path)
    )
    return changes
