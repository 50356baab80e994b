"""Streaming jobs: continuous ingest, reply monitors, the daily calorie budget and favorites.

Every job reads its events with ``readStream``, survives stops and restarts through its
checkpoint, and counts a delivered-twice event once. No job drops late data: state is keyed by
the event's own hour, day or user, so an old row updates its own group whenever it arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from platewise.functions.keys import name_key, present_key, spread_null_key
from platewise.functions.numbers import EXACT
from platewise.operators import energy, logs
from platewise.operators.matching import MATCH_EXACT, MATCH_NONE, MATCH_PARTIAL, match_keys
from platewise.operators.ordering import number_rows
from platewise.operators.parse import REJECT_REASONS, parse_replies
from platewise.plans.ingest import append_history, stage_replies
from platewise.sources.tables import utc_date, utc_hour_start
from platewise.streaming.runner import current_rows, run_to_end


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# Continuous ingest -------------------------------------------------------------------------


def meal_ingest_stream(
    replies: DataFrame, catalog: DataFrame, history_path: str, quarantine_path: str, checkpoint: str, indexes=None
) -> None:
    """Ingest a stream of replies into the history and quarantine tables.

    Each micro-batch runs the batch ingest step, which skips (user_id, seq) already in history
    and response_ids already quarantined, so a batch replayed after a failure, or a reply
    delivered again in a later batch, adds nothing."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        append_history(stage_replies(batch), catalog, history_path, quarantine_path, indexes)

    run_to_end(replies, ingest, checkpoint, output_mode="append")


# Reply monitors ----------------------------------------------------------------------------


def reject_monitor(replies: DataFrame) -> DataFrame:
    """Streaming aggregate: per UTC hour of received_at, distinct replies and rejects by reason.
    ``dropDuplicates`` keeps the seen response_ids in the state store, so a copy in a later
    batch is not counted again."""
    parsed = parse_replies(replies.dropDuplicates(["response_id"]))
    r = F.col("reject_reason")
    return parsed.groupBy(utc_hour_start(F.col("received_at")).alias("hour_start")).agg(
        F.count("*").alias("replies"), *[_count_if(r == reason).alias(reason) for reason in REJECT_REASONS]
    )


def match_monitor(replies: DataFrame) -> DataFrame:
    """Streaming aggregate: per UTC hour of received_at and name key, the accepted distinct replies."""
    parsed = parse_replies(replies.dropDuplicates(["response_id"])).filter(F.col("reject_reason").isNull())
    hour = utc_hour_start(F.col("received_at")).alias("hour_start")
    return parsed.groupBy(hour, name_key(F.col("name")).alias("key")).agg(F.count("*").alias("accepted"))


def match_rates(current: DataFrame, catalog: DataFrame, indexes: tuple[DataFrame, ...] | None = None) -> DataFrame:
    """Per hour, the replies that `match_monitor` counted by catalog match type. Names are matched here
    and not in the stream, so a new catalog release counts for all hours without a restart."""
    matched = current.join(match_keys(current.select("key").distinct(), catalog, indexes), "key", "left")
    kind = F.coalesce("match_type", F.lit(MATCH_NONE))
    counted = {"exact": MATCH_EXACT, "partial": MATCH_PARTIAL, "unmatched": MATCH_NONE}
    return matched.groupBy("hour_start").agg(
        F.sum("accepted").alias("accepted"),
        *[F.sum(F.when(kind == value, F.col("accepted")).otherwise(0)).alias(name) for name, value in counted.items()],
    )


def reject_shares(current: DataFrame) -> DataFrame:
    """Reject counts per hour with the share of rejected replies."""
    rejected = sum((F.col(r) for r in REJECT_REASONS), F.lit(0))
    return current.select(
        "hour_start", "replies", *REJECT_REASONS, (rejected / F.col("replies")).alias("reject_share")
    )


# Daily calorie budget ------------------------------------------------------------------------


def daily_intake_stream(events: DataFrame, history: DataFrame) -> DataFrame:
    """Streaming aggregate: per user and UTC day of ts, count, sum and largest entry.

    Events are deduplicated by event_id in the state store; analysis adds take their calories
    from the static history (a stream-static join); clears are ignored because the day
    replaces them."""
    adds = events.dropDuplicates(["event_id"]).filter(F.col("action") == "add")
    stored = history.select(present_key("response_id").alias("_rid"), logs.logged_calories(F.col("nutrients.calories")).alias("_cal"))
    joined = adds.withColumn("_rid", spread_null_key(adds, "response_id", "event_id")).join(stored, "_rid", "left")
    calories = (
        F.when(F.col("source") == "analysis", F.col("_cal"))
        .when((F.col("source") == "quick") & (F.col("calories") > 0), F.col("calories"))
    )
    entries = joined.select("user_id", utc_date(F.col("ts")).alias("day"), calories.alias("cal")).filter(
        F.col("cal").isNotNull()
    )
    return entries.groupBy("user_id", "day").agg(
        F.count("*").alias("entries"), F.try_sum(F.col("cal").try_cast(EXACT)).alias("_exact"),
        F.count(F.col("cal").try_cast(EXACT)).alias("_exact_entries"), F.sum("cal").alias("_plain"), F.max("cal").alias("_max")
    )


def daily_budget(current: DataFrame, targets: DataFrame) -> DataFrame:
    """Budget columns for each user-day total against the user's daily need."""
    df = current.join(targets.select("user_id", "tdee"), "user_id", "left")
    exact = F.when(F.col("_exact_entries") == F.col("entries"), F.col("_exact"))
    total = F.coalesce(F.round(exact, 1).cast("double"), F.round("_plain", 1))
    average = F.coalesce(F.round(exact / F.col("entries"), 1).cast("double"), F.round(F.col("_plain") / F.col("entries"), 1))
    out = df.select(
        "user_id",
        "day",
        "entries",
        total.alias("total"),
        average.alias("average"),
        F.round(F.col("_max"), 1).alias("max_entry"),
        "tdee",
    )
    return out.select(
        "user_id", "day", "entries", "total", "average", "max_entry", *energy.budget_columns(F.col("total"), F.col("tdee"))
    )


# Favorites ----------------------------------------------------------------------------------


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FAVORITE_KEYS = ["user_id", "record"]

# A very active user's records are spread over this many groups of state.
USER_PARTS = 16


class FavoriteState(StatefulProcessor):
    """The favorite actions of a user that can still matter, in whatever order they arrive.

    Of each record: its last remove, and all adds after that, as a remove in between may still come.
    Nothing up to the user's last clear is kept. An action that arrives again changes nothing."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.cleared = handle.getValueState("cleared", "seq long")
        self.records = handle.getMapState("records", "record string", "removed long, added array<long>, responses array<long>")

    def handleInputRows(self, key, rows: Iterator[Row], timers) -> Iterator[Row]:
        cleared = before = self.cleared.get()[0] if self.cleared.exists() else -1
        touched: dict[str, tuple[int, dict[int, int]]] = {}
        for row in rows:
            if row.action == "clear":
                cleared = max(cleared, row.seq)
                continue
            if row.record not in touched:
                known = self.records.containsKey((row.record,))
                removed, added, responses = self.records.getValue((row.record,)) if known else (-1, (), ())
                touched[row.record] = removed, dict(zip(added, responses))
            removed, adds = touched[row.record]
            if row.action == "remove":
                touched[row.record] = max(removed, row.seq), adds
            else:
                adds[row.seq] = row.response_id
        if cleared > before:
            self.cleared.update((cleared,))
            for (record,), (removed, added, responses) in self.records.iterator():
                if record not in touched and (removed <= cleared or min(added, default=cleared) <= cleared):
                    touched[record] = removed, dict(zip(added, responses))
        for record, (removed, adds) in touched.items():
            adds = {seq: response for seq, response in adds.items() if seq > max(removed, cleared)}
            if adds or removed > cleared:
                self.records.updateValue((record,), (removed, list(adds), list(adds.values())))
            elif self.records.containsKey((record,)):
                self.records.removeKey((record,))
            first = min(adds, default=None)
            yield Row(user_id=key[0], record=record, response_id=adds.get(first), added_seq=first)

    def close(self) -> None:
        pass


def favorites_stream(events: DataFrame, history: DataFrame) -> DataFrame:
    """Stream of changed favorites: user_id, record, response_id and added_seq (null once it is none).

    A micro-batch touches only the state of its own users and records. The session of ``events`` must use
    the `ROCKSDB` state store."""
    stored = history.select(present_key("response_id").alias("_rid"), "record_key")
    acts = events.filter(F.col("action").isin("add", "remove", "clear"))
    joined = acts.withColumn("_rid", spread_null_key(acts, "response_id", "event_id")).join(stored, "_rid", "left")
    # A clear goes to all parts of its user.
    clear = F.col("action") == "clear"
    part = F.array(F.pmod(F.xxhash64("record_key"), F.lit(USER_PARTS)).cast("int"))
    parts = F.when(clear, F.sequence(F.lit(0), F.lit(USER_PARTS - 1))).when(F.col("record_key").isNotNull(), part)
    rows = joined.select("user_id", F.explode(parts).alias("part"), "seq", "action", "response_id", F.col("record_key").alias("record"))
    schema = "user_id long, record string, response_id long, added_seq long"
    return rows.groupBy("user_id", "part").transformWithState(FavoriteState(), schema, "Update", "None")


def favorites_from_log(spark: SparkSession, changes_path: str) -> DataFrame:
    """Each user's current favorites in list order, from the log of the changes."""
    current = current_rows(spark, changes_path, FAVORITE_KEYS).filter(F.col("added_seq").isNotNull())
    return number_rows(current, ["user_id"], "added_seq", "position").select("user_id", "position", "response_id", "added_seq")
