"""Jobs that write tables: exactly-once ingest, catalog re-enrichment, profile merges, and
results that do not depend on partitioning or on batch versus stream execution."""

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from platewise.operators import catalog as cat
from platewise.operators import energy, logs
from platewise.plans import catalog_reports, context, log_reports, meal_reports, stream_reports
from platewise.plans.ingest import ingest_meal_analyses, reenrich_history
from platewise.folders import FolderTable
from platewise.plans.ingest import WrittenKeys, append_history, history_rows, parse_distinct_replies
from platewise.operators.parse import REJECT_REASONS
from platewise.sources.tables import utc_hour_start
from tests.fixtures import CATALOG_JSON, catalog_files, replies


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_ingest_is_exactly_once(spark, workdir):
    catalog = cat.load_food_catalog(catalog_files(spark)).cache()
    # Invented replies: two batches overlapping in seq 3 and 4, and one repeated delivery.
    first = replies(spark, ['{"name": "oat"}', '{"name": "fig"}', "nothing", '{"name": "zzz"}'])
    second = replies(spark, ['{"name": "zzz"}', '{"name": "oat bar"}', '{"name": "oat bar"}'], start_seq=4)
    h, q = f"{workdir}/h", f"{workdir}/q"
    ingest_meal_analyses(first, catalog, h, q)
    ingest_meal_analyses(first.unionByName(first), catalog, h, q)
    out = ingest_meal_analyses(second, catalog, h, q)
    keys = [(r["user_id"], r["seq"]) for r in out.collect()]
    assert sorted(keys) == [(1, 1), (1, 2), (1, 4), (1, 5), (1, 6)]
    assert spark.read.parquet(q).count() == 1
    assert out.select("day").distinct().count() == 1


def test_a_known_key_is_skipped_on_any_day(spark, workdir):
    catalog = cat.load_food_catalog(catalog_files(spark)).cache()
    h, q = f"{workdir}/h", f"{workdir}/q"
    first = replies(spark, ['{"name": "oat"}', "nothing"])
    ingest_meal_analyses(first, catalog, h, q)
    # The same user and seq in another reply, and the rejected reply again, both two days later.
    later = first.withColumn("captured_at", F.col("captured_at") + F.expr("interval 2 days"))
    again = later.filter("seq = 1").withColumn("response_id", F.lit(900).cast("bigint")).unionByName(later.filter("seq = 2"))
    out = ingest_meal_analyses(again, catalog, h, q)
    assert [r["seq"] for r in out.collect()] == [1]
    assert spark.read.parquet(q).count() == 1


def test_ingest_recovers_keys_that_were_not_written(spark, workdir, monkeypatch):
    catalog = cat.load_food_catalog(catalog_files(spark)).cache()
    h, q = f"{workdir}/h", f"{workdir}/q"
    batches = [replies(spark, ['{"name": "oat"}', '{"name": "fig"}'], start_seq=n) for n in (1, 3, 3, 5)]
    ingest_meal_analyses(batches[0], catalog, h, q)
    with monkeypatch.context() as broken:
        broken.setattr(FolderTable, "add", lambda *args, **notes: 1 / 0)  # the job ends after it wrote the rows
        with pytest.raises(ZeroDivisionError):
            ingest_meal_analyses(batches[1], catalog, h, q)
    ingest_meal_analyses(batches[2], catalog, h, q)
    out = ingest_meal_analyses(batches[3], catalog, h, q)
    assert sorted(r["seq"] for r in out.collect()) == [1, 2, 3, 4, 5, 6]


def test_ingest_reads_only_the_key_buckets_of_its_batch(spark, workdir):
    catalog = cat.load_food_catalog(catalog_files(spark)).cache()
    h, q = f"{workdir}/h", f"{workdir}/q"
    ingest_meal_analyses(replies(spark, ['{"name": "oat"}', "nothing"]), catalog, h, q)
    for path, keys in ((h, ("user_id", "seq")), (q, ("response_id",))):
        written = WrittenKeys(spark, path, keys)
        batch = spark.createDataFrame([(1, 2, 2)], "user_id long, seq long, response_id long")
        plan = written.not_written(batch)._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(bucket" in plan and f"{path}-keys/" in plan
        assert f"{path}/" not in plan.replace(f"{path}-keys/", "")


def test_reenrich_rewrites_only_changed_rows(spark, workdir):
    release = '{"fig": {"calories": 40, "protein": 0.5, "carbs": 10, "fat": 0.1}, "soup of the day": {"calories": 80, "protein": 3, "carbs": 9, "fat": 2}}'
    old_catalog = cat.load_food_catalog(catalog_files(spark, CATALOG_JSON)).cache()
    new_catalog = cat.load_food_catalog(catalog_files(spark, CATALOG_JSON, release)).cache()
    texts = ['{"name": "fig"}', '{"name": "oat"}', '{"name": "day"}', '{"name": "nothing like it"}']
    parsed = parse_distinct_replies(replies(spark, texts)).cache()
    h = f"{workdir}/h"
    append_history(parsed, old_catalog, h, f"{workdir}/q")
    before = {r["seq"]: r for r in spark.read.parquet(h).collect()}
    changes = {r["seq"]: r for r in reenrich_history(h, parsed, old_catalog, new_catalog).collect()}
    assert set(changes) == {1, 3}
    assert (changes[1]["old_match_type"], changes[1]["new_match_type"]) == ("exact", "exact")
    assert (changes[3]["old_catalog_food"], changes[3]["new_catalog_food"]) == (None, "soup of the day")
    after = {r["seq"]: r for r in spark.read.parquet(h).collect()}
    assert after[1]["nutrients"]["calories"]["text"] == "40" and after[3]["match_type"] == "partial"
    assert after[2] == before[2] and after[4] == before[4]


def test_profile_merge_keeps_newest(spark):
    schema = "update_id bigint, user_id bigint, updated_at timestamp, weight_kg double, height_cm double, age bigint, gender string, activity_level string"
    t0 = dt.datetime(2026, 3, 1)
    new = spark.createDataFrame([(2, 1, t0 + dt.timedelta(days=2), 80.0, 180.0, 40, "Male", "Light")], schema)
    old = spark.createDataFrame([(1, 1, t0, 70.0, 170.0, 30, "Male", "very active ")], schema)
    current = energy.merge_profiles(None, new)
    merged = energy.merge_profiles(current, old).collect()
    assert [(r["update_id"], r["valid"]) for r in merged] == [(2, True)]
    again = energy.merge_profiles(energy.merge_profiles(current, new), new).collect()
    assert [r["update_id"] for r in again] == [2]
    assert energy.latest_profiles(old).first()["valid"] is False


@pytest.mark.parametrize("name", ["history_stats", "current_favorites", "cumulative_daily_intake", "top_foods_per_user", "history_report"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.001")
    fn = getattr(meal_reports, name, None) or getattr(log_reports, name)
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(tuple(r) for r in fn(spark, tables).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_stream_budget_equals_batch_by_day(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    streamed = {(r["user_id"], r["day"]): r for r in stream_reports.stream_calorie_budget(spark, tables).collect()}
    entries = log_reports.calorie_entries(spark, tables).withColumn("day", F.to_date(F.col("ts")))
    daily = logs.calorie_log_stats(entries, ["user_id", "day"])
    targets = log_reports.energy_targets(spark, tables).filter(F.col("tdee").isNotNull())
    batch = daily.join(targets.select("user_id", "tdee"), "user_id", "left").select(
        "user_id", "day", "entries", "total", "average", "max_entry", *energy.budget_columns(F.col("total"), F.col("tdee"))
    )
    expected = {(r["user_id"], r["day"]): r for r in batch.collect()}
    assert set(streamed) == set(expected)
    for k, r in expected.items():
        s = streamed[k]
        assert (s["entries"], s["total"], s["status"], s["amount"]) == (r["entries"], r["total"], r["status"], r["amount"])


def test_stream_monitors_equal_batch_counts(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    parsed = context.parsed_replies(spark, tables).withColumn("hour_start", utc_hour_start(F.col("received_at")))
    expected = {
        r["hour_start"]: r
        for r in parsed.groupBy("hour_start").agg(
            F.count("*").alias("replies"), *[F.count_if(F.col("reject_reason") == x).alias(x) for x in REJECT_REASONS]
        ).collect()
    }
    got = {r["hour_start"]: r for r in stream_reports.stream_reject_monitor(spark, tables).collect()}
    assert set(got) == set(expected)
    for h, r in expected.items():
        assert tuple(got[h][c] for c in ("replies", *REJECT_REASONS)) == tuple(r[c] for c in ("replies", *REJECT_REASONS))
    matched = meal_reports.enriched_replies(spark, tables).withColumn("hour_start", utc_hour_start(F.col("received_at")))
    expected = {r["hour_start"]: (r["accepted"], r["exact"]) for r in matched.groupBy("hour_start").agg(
        F.count("*").alias("accepted"), F.count_if(F.col("match_type") == "exact").alias("exact")
    ).collect()}
    got = {r["hour_start"]: (r["accepted"], r["exact"]) for r in stream_reports.stream_match_rate(spark, tables).collect()}
    assert got == expected


def test_dashboard_panels(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = catalog_reports.analytics_report(spark, tables).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"overview", "cuisines", "top_calories", "top_protein", "top_carbs", "top_fat", "history"}
    overview = {r["figure"]: r["value"] for r in rows if r["section"] == "overview"}
    expected = catalog_reports.catalog_overview(spark, tables).first()
    assert overview["total_foods"] == expected["total_foods"] and overview["avg_calories"] == expected["avg_calories"]
    assert sum(1 for r in rows if r["section"] == "top_fat") == 8


def test_changed_tables_are_read_again(spark, data_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = spark.read.parquet(os.path.join(data_dir, "sf0.001", "catalog_files.parquet"))
    files.limit(1).write.parquet(f"{root}/catalog_files.parquet")
    # Addresses of a storage are told apart from plain paths by their scheme.
    before = context.catalog_table(spark, f"file://{root}").count()
    assert context.catalog_table(spark, f"file://{root}").count() == before
    more = '{"made up dish": {"calories": 1, "protein": 1, "carbs": 1, "fat": 1}}'
    spark.createDataFrame([(10**6, "more.json", more)], files.schema).write.mode("append").parquet(f"{root}/catalog_files.parquet")
    assert context.catalog_table(spark, f"file://{root}").count() == before + 1


def test_only_repeated_replies_are_shuffled_with_their_text(spark, workdir):
    # Invented replies: one is delivered three times, and two have no id.
    first = replies(spark, ['{"name": "oat"}', '{"name": "fig"}', "nothing"])
    unnamed = first.filter("seq = 2").withColumn("response_id", F.lit(None).cast("bigint"))
    again = first.filter("seq = 1")
    for part in (first, unnamed, unnamed, again, again):
        part.write.mode("append").parquet(f"{workdir}/replies")
    parsed = parse_distinct_replies(spark.read.parquet(f"{workdir}/replies"))
    plan = plan_text(parsed)
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted((r["response_id"] or 0, r["name"] or "") for r in parsed.collect()) == sorted(
        [(0, "fig"), *[(r["response_id"], name) for r, name in zip(first.orderBy("seq").collect(), ("oat", "fig", ""))]]
    )


def test_analyses_stay_in_place_while_their_names_are_matched(spark, workdir):
    catalog = cat.load_food_catalog(catalog_files(spark)).cache()
    parse_distinct_replies(replies(spark, ['{"name": "oat"}', '{"name": "zzz"}'])).write.parquet(f"{workdir}/parsed")
    rows = history_rows(spark.read.parquet(f"{workdir}/parsed"), catalog)
    assert "Exchange hashpartitioning" not in plan_text(rows)
    assert rows.count() == 2
