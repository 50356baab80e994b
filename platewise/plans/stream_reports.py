"""Streaming jobs run over a folder of input tables.

Each function streams its event table from the folder through a fresh checkpoint, processes
everything available, restarts once from the checkpoint (which must add nothing), and returns
the job's current output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.plans import context
from platewise.plans.log_reports import energy_targets
from platewise.plans.meal_reports import HISTORY_OUTPUT
from platewise.storage import fresh_dir
from platewise.streaming import jobs
from platewise.streaming.runner import change_log_sink, current_rows, read_stream, run_to_end

STREAM_HISTORY_COLUMNS = (
    "response_id",
    "user_id",
    "seq",
    "captured_at",
    "day",
    "name",
    "cuisine",
    "nutrients",
    "health_score",
    "match_type",
    "was_enriched",
)


def stream_meal_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every reply into a new history and quarantine, restart once from the
    checkpoint, and return the history."""
    root = fresh_dir(spark, "stream-ingest")
    catalog = context.catalog_table(spark, tables_dir)
    for _ in range(2):
        replies = read_stream(spark, tables_dir, "meal_responses")
        jobs.meal_ingest_stream(
            replies, catalog, f"{root}/history", f"{root}/quarantine", f"{root}/checkpoint", context.match_indexes(spark, tables_dir)
        )
    history = spark.read.parquet(f"{root}/history")
    return history.select(*[c for c in STREAM_HISTORY_COLUMNS if c in HISTORY_OUTPUT])


def _aggregate(spark: SparkSession, make_stream, keys: list[str], label: str) -> DataFrame:
    """Run a streaming aggregate to the end of its input, restart it once from the checkpoint,
    and return the current row of every key from its change log."""
    root = fresh_dir(spark, label)
    for _ in range(2):
        run_to_end(make_stream(), change_log_sink(f"{root}/changes", keys), f"{root}/checkpoint")
    return current_rows(spark, f"{root}/changes", keys)


def stream_reject_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly replies and rejects by reason, kept by a streaming aggregate; returns the
    current counts."""
    def stream():
        return jobs.reject_monitor(read_stream(spark, tables_dir, "meal_responses"))

    return jobs.reject_shares(_aggregate(spark, stream, ["hour_start"], "stream-rejects"))


def stream_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly accepted replies by catalog match type, from a streaming aggregate by hour and name;
    returns the current counts."""
    def stream():
        return jobs.match_monitor(read_stream(spark, tables_dir, "meal_responses"))

    current = _aggregate(spark, stream, ["hour_start", "key"], "stream-matches")
    return jobs.match_rates(current, context.catalog_table(spark, tables_dir), context.match_indexes(spark, tables_dir))


def stream_calorie_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC day, intake and budget status kept current from the streamed calorie
    events."""
    history = context.history_table(spark, tables_dir)

    def stream():
        return jobs.daily_intake_stream(read_stream(spark, tables_dir, "calorie_events"), history)

    current = _aggregate(spark, stream, ["user_id", "day"], "stream-budget")
    targets = energy_targets(spark, tables_dir).filter(F.col("tdee").isNotNull())
    return jobs.daily_budget(current, targets)


def stream_current_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current favorites maintained from streamed favorite actions, restarted
    once from the checkpoint."""
    root = fresh_dir(spark, "stream-favorites")
    context.history_table(spark, tables_dir)
    # Keyed state needs the RocksDB store; a session of its own leaves the caller's settings alone.
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", jobs.ROCKSDB)
    for _ in range(2):
        events = read_stream(session, tables_dir, "favorite_events")
        changes = jobs.favorites_stream(events, context.history_table(session, tables_dir))
        run_to_end(changes, change_log_sink(f"{root}/changes", jobs.FAVORITE_KEYS), f"{root}/checkpoint")
    return jobs.favorites_from_log(spark, f"{root}/changes")
