"""Streaming jobs equal their batch counterparts, across micro-batches and a restart."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from platewise.folders import FOLD, FolderTable
from platewise.operators import catalog as cat
from platewise.operators import favorites
from platewise.plans.ingest import history_rows, parse_distinct_replies
from platewise.streaming import jobs
from platewise.streaming.runner import change_log_sink, current_rows, read_stream, run_to_end
from tests.fixtures import CATALOG_JSON, REPLY_SCHEMA, catalog_files

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)

# Invented model replies; response 3 is delivered again in a later file.
TEXTS = [
    '{"name": "oat"}',
    '{"name": "soup", "nutrients": {"calories": "120 kcal"}}',
    "no analysis here",
    '{"name": "Kale"}',
    "{'name': 'x'}",
    '{"cuisine": "Thai"}',
]


def _reply_rows(ids):
    rows = []
    for i in ids:
        captured = T0 + dt.timedelta(hours=i * 5)
        rows.append((i, 1 + i % 2, i, captured, captured + dt.timedelta(hours=i % 3), "English", None, TEXTS[(i - 1) % len(TEXTS)]))
    return rows


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write_parts(spark, folder, schema, parts):
    for n, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_meal_ingest_stream_survives_restart(spark, workdir):
    tables = os.path.join(workdir, "tables")
    catalog = cat.load_food_catalog(catalog_files(spark, CATALOG_JSON)).cache()
    replies_dir = os.path.join(tables, "meal_responses.parquet")
    _write_parts(spark, replies_dir, REPLY_SCHEMA, [_reply_rows([1, 2, 3]), _reply_rows([3, 4])])
    out = os.path.join(workdir, "out")

    def run():
        stream = read_stream(spark, tables, "meal_responses", files_per_batch=1)
        jobs.meal_ingest_stream(stream, catalog, f"{out}/h", f"{out}/q", f"{out}/ck")

    run()
    _write_parts(spark, replies_dir, REPLY_SCHEMA, [_reply_rows([5, 6, 7, 8, 1])])
    run()
    run()
    all_replies = spark.read.parquet(replies_dir)
    expected = history_rows(parse_distinct_replies(all_replies), catalog).drop("catalog_food")
    got = spark.read.parquet(f"{out}/h").select(*expected.columns)
    assert sorted(got.collect()) == sorted(expected.collect())
    quarantined = spark.read.parquet(f"{out}/q")
    assert quarantined.count() == quarantined.select("response_id").distinct().count() == 3


def test_reject_monitor_counts_each_reply_once(spark, workdir):
    tables = os.path.join(workdir, "tables")
    replies_dir = os.path.join(tables, "meal_responses.parquet")
    _write_parts(spark, replies_dir, REPLY_SCHEMA, [_reply_rows([1, 2, 3]), _reply_rows([3, 4, 5, 6])])
    out = os.path.join(workdir, "monitor")
    stream = jobs.reject_monitor(read_stream(spark, tables, "meal_responses", files_per_batch=1))
    run_to_end(stream, change_log_sink(f"{out}/log", ["hour_start"]), f"{out}/ck")
    _write_parts(spark, replies_dir, REPLY_SCHEMA, [_reply_rows([2, 7])])
    stream = jobs.reject_monitor(read_stream(spark, tables, "meal_responses", files_per_batch=1))
    run_to_end(stream, change_log_sink(f"{out}/log", ["hour_start"]), f"{out}/ck")
    got = jobs.reject_shares(current_rows(spark, f"{out}/log", ["hour_start"]))
    assert got.agg(F.sum("replies")).first()[0] == 7
    assert got.agg(F.sum("no_json"), F.sum("invalid_json"), F.sum("missing_name")).first() == (1, 1, 1)


def test_a_change_log_stays_short(spark, workdir):
    log, want = f"{workdir}/log", {}
    for batch in range(3 * FOLD + 2):
        rows = [(batch % 5, batch), (100 + batch, batch)]
        want.update(rows)
        frame = spark.createDataFrame(rows, "k long, v long").coalesce(1)
        for _ in range(1 + batch % 2):  # every other batch is replayed after a restart
            change_log_sink(log, ["k"])(frame, batch)
    assert {r.k: r.v for r in current_rows(spark, log, ["k"]).collect()} == want
    assert len(FolderTable(spark, log).levels) == 3 + 2


def _made_up_history(spark):
    """Twelve analyses; those whose ids differ by six are equal records."""
    return spark.createDataFrame([(100 + r, f"record {r % 6}") for r in range(12)], "response_id bigint, record_key string")


def test_favorites_stream_equals_batch_in_any_order(spark, workdir):
    tables, changes = os.path.join(workdir, "tables"), f"{workdir}/changes"
    history = _made_up_history(spark)
    schema = "event_id bigint, user_id bigint, seq bigint, ts timestamp, action string, response_id bigint"
    rng = random.Random(4)
    events = []
    for user in range(1, 9):
        for seq in range(40):
            action = rng.choices(["add", "remove", "clear"], [12, 6, 1])[0]
            events.append((user * 100 + seq, user, seq, T0, action, None if action == "clear" else 100 + rng.randrange(14)))
    events += rng.sample(events, 20)  # delivered again
    rng.shuffle(events)
    folder = os.path.join(tables, "favorite_events.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", jobs.ROCKSDB)
    for half in (events[:200], events[200:]):
        _write_parts(spark, folder, schema, [half[:100], half[100:]])
        stream = jobs.favorites_stream(read_stream(session, tables, "favorite_events", files_per_batch=1), history)
        run_to_end(stream, change_log_sink(changes, jobs.FAVORITE_KEYS), f"{workdir}/ck")
        batch = favorites.current_favorites(spark.read.parquet(folder).dropDuplicates(["event_id"]), history)
        assert sorted(jobs.favorites_from_log(spark, changes).collect()) == sorted(batch.collect())
