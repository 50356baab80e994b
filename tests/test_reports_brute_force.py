"""Reports over the small test tables agree with plain-Python computations of the same rules over
the collected history and event rows."""

import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from platewise.plans import catalog_reports, context, log_reports, meal_reports

DIGITS = str.maketrans("०१२३४५६७८९０１２３４５６７８９", "01234567890123456789")
DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def amount(v):
    if v is None:
        return 0.0
    if v["num"] is not None:
        return v["num"]
    if v["text"] is not None:
        m = re.search(r"\d+\.?\d*", v["text"].replace(",", "").translate(DIGITS))
        if m:
            return float(m.group())
    return 0.0


def score(v):
    if v is None:
        return 0.0
    if v["num"] is not None:
        return v["num"]
    if v["text"] is not None:
        t = v["text"].translate(DIGITS).strip()
        if DECIMAL.match(t):
            return float(t)
    return 0.0


def logged(v):
    if v is None:
        return 0.0
    if v["num"] is not None:
        return v["num"]
    if v["text"] is not None:
        m = re.search(r"\d+", v["text"].replace(",", "").translate(DIGITS))
        if m:
            return float(int(m.group()))
    return 0.0


def key(name):
    return name.lower().strip()


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def history(spark, tables):
    return [r.asDict(recursive=True) for r in context.history_table(spark, tables).collect()]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_history_stats(spark, tables, history):
    groups = defaultdict(list)
    for h in history:
        groups[h["user_id"]].append(h)
    got = {r["user_id"]: r for r in _rows(meal_reports.history_stats(spark, tables))}
    assert set(got) == set(groups)
    for user, rows in groups.items():
        cal = [amount((r["nutrients"] or {}).get("calories")) for r in rows]
        g = got[user]
        assert g["analyses"] == len(rows)
        assert _close(g["total_calories"], round(sum(cal), 1)) or abs(g["total_calories"] - sum(cal)) < 0.051
        assert abs(g["avg_health_score"] - sum(score(r["health_score"]) for r in rows) / len(rows)) < 0.051


def _entries(tables, history):
    by_id = {h["response_id"]: h for h in history}
    events = {r["event_id"]: r for r in pq.read_table(os.path.join(tables, "calorie_events.parquet")).to_pylist()}
    out = []
    for e in events.values():
        if e["action"] != "add":
            continue
        if e["source"] == "analysis" and e["response_id"] in by_id:
            out.append((e, logged((by_id[e["response_id"]]["nutrients"] or {}).get("calories"))))
        elif e["source"] == "quick" and e["calories"] is not None and e["calories"] > 0:
            out.append((e, e["calories"]))
    return events, out


def test_calorie_log(spark, tables, history):
    events, entries = _entries(tables, history)
    assert sorted(r["event_id"] for r in _rows(log_reports.calorie_entries(spark, tables))) == sorted(e["event_id"] for e, _ in entries)
    clears = defaultdict(lambda: -1)
    for e in events.values():
        if e["action"] == "clear":
            clears[e["user_id"]] = max(clears[e["user_id"]], e["seq"])
    live = defaultdict(list)
    for e, cal in entries:
        if e["seq"] > clears[e["user_id"]]:
            live[e["user_id"]].append((e["seq"], e["event_id"], cal))
    stats = {r["user_id"]: r for r in _rows(log_reports.calorie_log_stats(spark, tables))}
    assert set(stats) == set(live)
    for user, rows in live.items():
        assert stats[user]["entries"] == len(rows)
        assert abs(stats[user]["total"] - sum(c for *_, c in rows)) < 0.051
    listing = {(r["user_id"], r["position"]): r["event_id"] for r in _rows(log_reports.calorie_log_listing(spark, tables))}
    expected = {(u, i + 1): ev for u, rows in live.items() for i, (_, ev, _) in enumerate(sorted(rows))}
    assert listing == expected


def test_cumulative_and_weekly_intake(spark, tables, history):
    _, entries = _entries(tables, history)
    per_day = defaultdict(list)
    for e, cal in entries:
        per_day[(e["user_id"], e["ts"].date())].append((e["ts"], e["event_id"], cal))
    expected = {}
    for rows in per_day.values():
        total = 0.0
        for i, (_, ev, cal) in enumerate(sorted(rows)):
            total += cal
            expected[ev] = (i + 1, total)
    got = {r["event_id"]: (r["entry_number"], r["running_total"]) for r in _rows(log_reports.cumulative_daily_intake(spark, tables))}
    assert set(got) == set(expected)
    for ev, (n, total) in expected.items():
        assert got[ev][0] == n and _close(got[ev][1], total)
    weeks = defaultdict(lambda: [0.0, set()])
    for e, cal in entries:
        d = e["ts"].date()
        w = d - dt.timedelta(days=d.weekday())
        weeks[(e["user_id"], w)][0] += cal
        weeks[(e["user_id"], w)][1].add(d)
    got = {(r["user_id"], r["week_start"]): r for r in _rows(log_reports.weekly_intake_trend(spark, tables))}
    assert set(got) == set(weeks)
    for (u, w), (total, days) in weeks.items():
        prev = weeks.get((u, w - dt.timedelta(days=7)))
        r = got[(u, w)]
        assert _close(r["total"], total) and r["days_logged"] == len(days)
        assert (r["change"] is None) if prev is None else _close(r["change"], total - prev[0])


def test_current_favorites_replay(spark, tables, history):
    fields = ("name", "short_description", "cuisine", "ingredients", "nutrients", "allergens", "how_its_made", "health_score", "dietary_tags", "health_benefits", "health_concerns")
    record = {h["response_id"]: repr(tuple(repr(h[f]) for f in fields)) for h in history}
    events = {r["event_id"]: r for r in pq.read_table(os.path.join(tables, "favorite_events.parquet")).to_pylist()}
    per_user = defaultdict(list)
    for e in events.values():
        per_user[e["user_id"]].append(e)
    expected = {}
    for user, evs in per_user.items():
        current = []
        for e in sorted(evs, key=lambda x: x["seq"]):
            if e["action"] == "clear":
                current = []
            elif e["response_id"] in record:
                rec = record[e["response_id"]]
                keys = [c[0] for c in current]
                if e["action"] == "add" and rec not in keys:
                    current.append((rec, e["response_id"], e["seq"]))
                elif e["action"] == "remove" and rec in keys:
                    current = [c for c in current if c[0] != rec]
        for i, (_, rid, seq) in enumerate(current):
            expected[(user, i + 1)] = (rid, seq)
    got = {(r["user_id"], r["position"]): (r["response_id"], r["added_seq"]) for r in _rows(log_reports.current_favorites(spark, tables))}
    assert got == expected


def test_compare_and_first_by_name(spark, tables, history):
    first = {}
    for h in sorted(history, key=lambda x: x["seq"]):
        if h["name"] is not None:
            first.setdefault((h["user_id"], h["name"]), h)
    got = {(r["user_id"], r["name"]): r["seq"] for r in _rows(meal_reports.first_by_name(spark, tables))}
    assert got == {k: v["seq"] for k, v in first.items()}
    requests = pq.read_table(os.path.join(tables, "compare_requests.parquet")).to_pylist()
    expected = {}
    for q in requests:
        a, b = first.get((q["user_id"], q["name_1"])), first.get((q["user_id"], q["name_2"]))
        if not q["name_1"] or not q["name_2"] or a is None or b is None:
            continue
        for label, f in (("Calories", "calories"), ("Protein", "protein"), ("Carbs", "carbs"), ("Fat", "fat")):
            v1, v2 = amount((a["nutrients"] or {}).get(f)), amount((b["nutrients"] or {}).get(f))
            expected[(q["user_id"], q["name_1"], q["name_2"], label)] = (v1, v2, round(v2 - v1, 1))
        v1, v2 = score(a["health_score"]), score(b["health_score"])
        expected[(q["user_id"], q["name_1"], q["name_2"], "Health Score")] = (v1, v2, round(v2 - v1, 1))
    got = {(r["user_id"], r["name_1"], r["name_2"], r["nutrient"]): (r["value_1"], r["value_2"], r["difference"]) for r in _rows(meal_reports.compare_foods(spark, tables))}
    assert got == expected


def test_top_names_and_searches(spark, tables, history):
    counts = defaultdict(lambda: [0, set()])
    for h in history:
        if h["match_type"] == "none" and h["name"] is not None and key(h["name"]):
            counts[key(h["name"])][0] += 1
            counts[key(h["name"])][1].add(h["user_id"])
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1][0], kv[0]))[:100]
    got = [(r["rank"], r["key"], r["analyses"], r["users"]) for r in sorted(_rows(meal_reports.unmatched_names_top(spark, tables)), key=lambda r: r["rank"])]
    assert got == [(i + 1, k, n, len(u)) for i, (k, (n, u)) in enumerate(ranked)]
    foods = sorted((r["food_name"], r["match_key"]) for r in _rows(context.catalog_table(spark, tables)))
    expected = {}
    for q in pq.read_table(os.path.join(tables, "search_requests.parquet")).to_pylist():
        if not q["query_text"]:
            continue
        k = key(q["query_text"])
        hits = [f for f, m in foods if k in m][:8]
        for i, f in enumerate(hits):
            expected[(q["request_id"], i + 1)] = f
    got = {(r["request_id"], r["rank"]): r["food_name"] for r in _rows(catalog_reports.search_requests_batch(spark, tables))}
    assert got == expected
