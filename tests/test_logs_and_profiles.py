import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.operators import energy, favorites, logs
from platewise.operators.ordering import number_rows, range_blocks, running_totals

EVENT_SCHEMA = "event_id bigint, user_id bigint, seq bigint, ts timestamp, action string, source string, response_id bigint, calories double"
HISTORY_SCHEMA = "response_id bigint, user_id bigint, seq bigint, name string, nutrients struct<calories:struct<text:string,num:double>>"
T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _history(spark):
    rows = [
        (10, 1, 1, "a", {"calories": ("1,200 kcal", None)}),
        (11, 1, 2, "b", {"calories": (None, 285.7)}),
        (12, 1, 3, "c", None),
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_entries_clears_stats_and_listing(spark):
    ev = [
        (1, 1, 1, T0, "add", "analysis", 10, None),
        (2, 1, 2, T0, "add", "quick", None, 0.0),
        (3, 1, 3, T0, "clear", None, None, None),
        (4, 1, 4, T0, "add", "analysis", 11, None),
        (5, 1, 5, T0, "add", "analysis", 12, None),
        (6, 1, 6, T0 - dt.timedelta(days=3), "add", "quick", None, 354.0),
        (7, 1, 7, T0, "add", "analysis", 99, None),
        (8, 1, 8, T0, "add", "quick", None, -4.0),
        (9, 2, 1, T0, "add", "quick", None, None),
        (10, 2, 2, T0, "remove", "quick", None, 5.0),
    ]
    events = spark.createDataFrame(ev, EVENT_SCHEMA)
    entries = logs.calorie_entries(events, _history(spark))
    got = {r["event_id"]: r["calories"] for r in entries.collect()}
    assert got == {1: 1200.0, 4: 285.7, 5: 0.0, 6: 354.0}
    live = logs.since_last_clear(entries, events)
    assert sorted(r["event_id"] for r in live.collect()) == [4, 5, 6]
    stats = logs.calorie_log_stats(live).first()
    assert tuple(stats) == (1, 3, 639.7, 213.2, 354.0)
    listing = [(r["position"], r["event_id"]) for r in logs.calorie_log_listing(live).orderBy("position").collect()]
    assert listing == [(1, 4), (2, 5), (3, 6)]
    rejects = {r["event_id"]: r["reason"] for r in logs.calorie_event_rejects(events, _history(spark)).collect()}
    assert rejects == {2: "not_positive", 7: "unknown_analysis", 8: "not_positive", 9: "not_positive", 10: "unknown_action"}


def test_energy_targets_and_budget(spark):
    rows = [
        (1, 1, T0, 70.0, 170.0, 30, "Male", "Moderate"),
        (2, 2, T0, 70.0, 170.0, 30, "Female", "Moderate"),
        (3, 3, T0, 70.0, 172.0, 36, "Male", "Light"),
        (4, 4, T0, 0.0, 170.0, 30, "Male", "Moderate"),
        (5, 5, T0, 70.0, 170.0, 30, "Male", "very active"),
        (6, 6, T0, 70.0, 170.0, 30, "Male", "Sedentary"),
        (7, 6, T0 + dt.timedelta(hours=1), 80.0, 170.0, 30, "Male", "Active"),
    ]
    updates = spark.createDataFrame(
        rows, "update_id bigint, user_id bigint, updated_at timestamp, weight_kg double, height_cm double, age bigint, gender string, activity_level string"
    )
    profiles = energy.latest_profiles(updates)
    t = {r["user_id"]: r for r in energy.energy_targets(profiles).collect()}
    assert (t[1]["bmr"], t[1]["tdee"], t[1]["bmr_shown"], t[1]["tdee_shown"], t[1]["lose_shown"], t[1]["gain_shown"]) == (1617.5, 2507.125, 1617, 2507, 2007, 3007)
    assert (t[2]["bmr"], round(t[2]["tdee"], 6), t[2]["tdee_shown"], t[2]["lose_shown"]) == (1451.5, 2249.825, 2249, 1749)
    assert t[4]["tdee"] is None and t[5]["tdee"] is None
    assert t[6]["bmr"] == 10 * 80 + 6.25 * 170 - 5 * 30 + 5
    stats = spark.createDataFrame([(1, 639.0), (2, 2600.0), (3, 2200.0)], "user_id bigint, total double")
    targets = energy.energy_targets(profiles)
    budget = {r["user_id"]: r for r in energy.calorie_budget(stats, targets).collect()}
    assert (budget[1]["status"], budget[1]["amount"]) == ("remaining", 1868)
    assert budget[3]["tdee"] == 2200.0 and (budget[3]["status"], budget[3]["amount"]) == ("over", 0)
    versions = {r["update_id"]: r for r in energy.profile_versions(updates).collect()}
    assert versions[6]["version"] == 1 and versions[6]["valid_to"] == T0 + dt.timedelta(hours=1) and not versions[6]["is_current"]
    assert versions[7]["version"] == 2 and versions[7]["valid_to"] is None and versions[7]["is_current"]


def _replay(events):
    """Brute-force favorites replay over one user's (seq, action, record) events."""
    current = []
    for _, action, record in sorted(events):
        if action == "clear":
            current = []
        elif action == "add" and record not in current:
            current.append(record)
        elif action == "remove" and record in current:
            current.remove(record)
    return current


def test_current_favorites_matches_list_replay(spark):
    rng = random.Random(5)
    history = spark.createDataFrame(
        [(100 + r, 1, r, f"dish {r}") for r in range(6)] + [(200, 1, 99, "dish 0")],
        "response_id bigint, user_id bigint, seq bigint, name string",
    )
    for c in ("short_description", "cuisine", "how_its_made"):
        history = history.withColumn(c, F.lit(None).cast("string"))
    for c in ("ingredients", "allergens", "dietary_tags", "health_benefits", "health_concerns"):
        history = history.withColumn(c, F.array().cast("array<string>"))
    history = history.withColumn("nutrients", F.lit(None).cast("struct<calories:struct<text:string,num:double>>"))
    history = history.withColumn("health_score", F.lit(None).cast("struct<text:string,num:double>"))
    rows, expected = [], {}
    for user in range(1, 6):
        evs = []
        for seq in range(1, 40):
            action = rng.choice(["add", "add", "add", "remove", "remove", "clear"] if seq % 13 else ["clear"])
            rid = rng.choice([100, 101, 102, 103, 104, 105, 200]) if action != "clear" else None
            evs.append((seq, action, rid))
            rows.append((user * 1000 + seq, user, seq, T0, action, rid))
        # response 200 is a different reply with the same content as response 100
        expected[user] = [("dish 0" if r in (100, 200) else f"dish {r - 100}") for r in _replay(
            [(s, a, 100 if r == 200 else r) for s, a, r in evs]
        )]
    rng.shuffle(rows)
    events = spark.createDataFrame(rows, "event_id bigint, user_id bigint, seq bigint, ts timestamp, action string, response_id bigint")
    fav = favorites.current_favorites(events, history)
    names = history.select("response_id", "name")
    got = {}
    for r in fav.join(names, "response_id").orderBy("user_id", "position").collect():
        got.setdefault(r["user_id"], []).append(r["name"])
    assert {u: got.get(u, []) for u in expected} == expected


def test_blocked_numbering_and_running_totals_match_windows(spark):
    rng = random.Random(3)
    rows = [(u if rng.random() < 0.8 else rng.randint(2, 6), s, float(rng.randint(0, 500))) for s, u in enumerate([1] * 400)]
    df = spark.createDataFrame(rows, "g bigint, o bigint, v double")
    ours = number_rows(df, ["g"], "o", "n", descending=True, block_size=7)
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("o"))))
    assert sorted(ours.collect()) == sorted(plain.collect())
    running = running_totals(df, ["g"], F.floor(F.col("o") / 9), ["o"], "v", "k", "total")
    w = Window.partitionBy("g").orderBy("o")
    plain = df.withColumn("k", F.row_number().over(w)).withColumn("total", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(running.select("g", "o", "v", "k", "total").collect()) == sorted(plain.collect())


def test_a_busy_hour_is_spread_over_blocks(spark):
    start = dt.datetime(2026, 3, 2, 12)
    rows = [(i, 1 if i % 50 else 2, start + dt.timedelta(milliseconds=i * 37 % 9000), float(i % 7)) for i in range(20_000)]
    entries = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp, calories double")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so few rows would be one block otherwise
    try:
        blocks = range_blocks(entries, ["user_id", "ts", "event_id"], "part").groupBy("part").count().collect()
        found = logs.cumulative_daily_intake(entries).collect()
    finally:
        spark.conf.unset(setting)
    assert len(blocks) > 4 and max(row["count"] for row in blocks) < len(rows) / 3
    expected, totals = {}, {}
    for event, user, _, calories in sorted(rows, key=lambda row: (row[2], row[0])):
        n, total = totals.get(user, (0, 0.0))
        expected[event] = totals[user] = n + 1, total + calories
    assert {row["event_id"]: (row["entry_number"], row["running_total"]) for row in found} == expected
