"""Held-out quality of the learned models, and the remaining reports checked against
plain-Python computations over the small test tables."""

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platewise.operators import learning, reports
from platewise.plans import context, log_reports, meal_reports
from tests.test_more_reports_brute_force import _tdee
from tests.test_reports_brute_force import DECIMAL, DIGITS, _close, _rows, amount, key



@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def history(spark, tables):
    return [r.asDict(recursive=True) for r in context.history_table(spark, tables).collect()]


def test_cuisine_model_beats_majority_on_held_out_rows(spark, tables):
    out = meal_reports.cuisine_from_ingredients(spark, tables)
    examples = learning.cuisine_examples(context.parsed_replies(spark, tables).filter("reject_reason is null"))
    train = examples.filter(F.col("response_id") % 10 != 0)
    seen = {r["actual"] for r in train.select("actual").distinct().collect()}
    counts = Counter(r["actual"] for r in train.collect())
    majority = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    rows = _rows(out)
    assert len(rows) == examples.filter(F.col("response_id") % 10 == 0).count()
    assert all(r["predicted_cuisine"] in seen for r in rows)
    accuracy = sum(r["actual"] == r["predicted_cuisine"] for r in rows) / len(rows)
    baseline = sum(r["actual"] == majority for r in rows) / len(rows)
    assert accuracy >= baseline - 0.01


def test_score_model_beats_mean_on_held_out_rows(spark, tables):
    rows = _rows(meal_reports.health_score_model(spark, tables))
    h = context.history_table(spark, tables)
    examples = learning.score_examples(h, meal_reports.history.flatten_history(h))
    mean = examples.filter(F.col("response_id") % 10 != 0).select(F.avg("actual")).first()[0]
    rmse = (sum((r["actual"] - r["predicted"]) ** 2 for r in rows) / len(rows)) ** 0.5
    baseline = (sum((r["actual"] - mean) ** 2 for r in rows) / len(rows)) ** 0.5
    assert rmse <= baseline * 1.01
    assert all(0 <= r["actual"] <= 10 for r in rows)


def _verdict_score(v):
    if v is None:
        return 0.0
    if v["num"] is not None:
        return v["num"]
    if v["text"] is not None:
        t = v["text"].translate(DIGITS).strip()
        if DECIMAL.match(t):
            return float(t)
    return None


def test_verdicts_and_history_list(spark, tables, history):
    first = {}
    for h in sorted(history, key=lambda x: x["seq"]):
        if h["name"] is not None:
            first.setdefault((h["user_id"], h["name"]), h)
    expected = {}
    for q in pq.read_table(os.path.join(tables, "compare_requests.parquet")).to_pylist():
        a, b = first.get((q["user_id"], q["name_1"])), first.get((q["user_id"], q["name_2"]))
        if q["name_1"] and q["name_2"] and a and b:
            s1, s2 = _verdict_score(a["health_score"]), _verdict_score(b["health_score"])
            v = None if s1 is None or s2 is None else ("first" if s1 > s2 else "second" if s2 > s1 else "equal")
            expected[(q["user_id"], q["name_1"], q["name_2"])] = (s1, s2, v)
    got = {(r["user_id"], r["name_1"], r["name_2"]): (r["score_1"], r["score_2"], r["verdict"]) for r in _rows(meal_reports.healthier_verdict(spark, tables))}
    assert got == expected
    per_user = defaultdict(list)
    for h in history:
        per_user[h["user_id"]].append(h["seq"])
    expected = {(u, i + 1): s for u, seqs in per_user.items() for i, s in enumerate(sorted(seqs, reverse=True))}
    got = {(r["user_id"], r["position"]): r["seq"] for r in _rows(meal_reports.history_report(spark, tables))}
    assert got == expected


def test_pairs_quantiles_and_distinct_foods(spark, tables, history):
    pairs = Counter()
    for p in context.parsed_replies(spark, tables).filter("reject_reason is null").select("ingredients").collect():
        items = sorted({key(x) for x in p["ingredients"]} - {""})
        pairs.update(itertools.combinations(items, 2))
    got = {(r["ingredient_a"], r["ingredient_b"]): r["analyses"] for r in _rows(meal_reports.ingredient_pair_counts(spark, tables))}
    assert got == dict(pairs)
    per_cuisine = defaultdict(list)
    for h in history:
        per_cuisine[h["cuisine"] or ""].append(amount((h["nutrients"] or {}).get("calories")))
    for r in _rows(meal_reports.approx_calorie_quantiles(spark, tables)):
        values = sorted(per_cuisine[r["cuisine"]])
        n = len(values)
        assert r["analyses"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(rk - q * n) for rk in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1
    foods = defaultdict(set)
    for h in history:
        if h["name"] is not None and key(h["name"]):
            foods[h["user_id"]].add(key(h["name"]))
    got = {r["user_id"]: r["foods_estimate"] for r in _rows(meal_reports.approx_distinct_foods_per_user(spark, tables))}
    assert set(got) == set(foods)
    for u, ks in foods.items():
        assert abs(got[u] - len(ks)) <= 0.05 * len(ks)


def test_language_and_activity(spark, tables):
    parsed = [r.asDict(recursive=True) for r in context.parsed_replies(spark, tables).collect()]
    matched = {r["response_id"]: r["match_type"] for r in _rows(meal_reports.enriched_replies(spark, tables).select("response_id", "match_type"))}
    langs = defaultdict(Counter)
    for p in parsed:
        c = langs[p["language"]]
        c["replies"] += 1
        if p["reject_reason"]:
            c["rejected"] += 1
        else:
            c[matched[p["response_id"]]] += 1
    got = {r["language"]: r for r in _rows(meal_reports.language_match_rate(spark, tables))}
    assert set(got) == set(langs)
    for lang, c in langs.items():
        r = got[lang]
        assert (r["replies"], r["rejected"], r["exact"], r["partial"], r["unmatched"]) == (c["replies"], c["rejected"], c["exact"], c["partial"], c["none"])
    users = defaultdict(list)
    for p in parsed:
        users[p["user_id"]].append(p)
    got = {r["user_id"]: r for r in _rows(meal_reports.user_activity_summary(spark, tables))}
    assert set(got) == set(users)
    for u, ps in users.items():
        ok = [p for p in ps if p["reject_reason"] is None]
        r = got[u]
        assert (r["replies"], r["accepted"]) == (len(ps), len(ok))
        assert r["active_days"] == len({p["captured_at"].astimezone(dt.timezone.utc).date() for p in ok})


def test_budget_and_calorie_page(spark, tables):
    stats = {r["user_id"]: r for r in _rows(log_reports.calorie_log_stats(spark, tables))}
    targets = {r["user_id"]: r for r in _rows(log_reports.energy_targets(spark, tables))}
    profiles = {r["user_id"]: r for r in _rows(log_reports.refresh_profiles(spark, tables))}
    budget = {r["user_id"]: r for r in _rows(log_reports.calorie_budget(spark, tables))}
    assert set(budget) == {u for u in stats if targets.get(u) and targets[u]["tdee"] is not None}
    for u, b in budget.items():
        t = _tdee(profiles[u])
        assert _close(b["tdee"], t)
        remaining = t - stats[u]["total"]
        assert _close(b["remaining"], remaining) and b["status"] == ("remaining" if remaining > 0 else "over")
        assert b["amount"] == int(abs(remaining))
        assert (b["progress"] is None) if t <= 0 else _close(b["progress"], min(stats[u]["total"] / t, 1.0))
    page = {r["user_id"]: r for r in _rows(log_reports.calorie_page_report(spark, tables))}
    assert set(page) == {u for u, p in profiles.items() if p["valid"]}
    for u, r in page.items():
        if u in stats:
            assert r["entries"] == stats[u]["entries"] and r["status"] == budget[u]["status"]
        else:
            assert r["entries"] == 0 and r["total"] is None and r["progress"] is None and r["status"] is None


def test_favorites_views(spark, tables, history):
    by_id = {h["response_id"]: h for h in history}
    fav = _rows(log_reports.current_favorites(spark, tables))
    report = {(r["user_id"], r["position"]): r for r in _rows(log_reports.favorites_report(spark, tables))}
    assert set(report) == {(r["user_id"], r["position"]) for r in fav}
    popularity = defaultdict(lambda: [0, set()])
    for r in fav:
        h = by_id[r["response_id"]]
        shown = report[(r["user_id"], r["position"])]
        assert shown["name"] == (h["name"] if h["name"] is not None else "Unknown")
        assert shown["cuisine"] == (h["cuisine"] or "")
        k = key(h["name"]) if h["name"] is not None else ""
        popularity[k][0] += 1
        popularity[k][1].add(r["user_id"])
    got = {r["key"]: (r["favorites"], r["users"]) for r in _rows(log_reports.favorite_popularity(spark, tables))}
    assert got == {k: (n, len(u)) for k, (n, u) in popularity.items()}


def test_deliveries_with_nulls_in_other_columns_differ(spark):
    rows = [(1, 5, "a", None), (1, 5, None, "a"), (2, 5, None, "a"), (2, 5, None, "a"), (3, 5, "a", "a"), (None, 5, None, None), (None, 5, None, None)]
    replies = spark.createDataFrame(rows, "response_id long, user_id long, language string, raw_text string")
    found = {r["response_id"]: (r["copies"], r["identical"]) for r in reports.duplicate_deliveries(replies).collect()}
    assert found == {1: (2, False), 2: (2, True), None: (2, True)}
