"""More reports over the small test tables checked against plain-Python computations."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from platewise.plans import catalog_reports, context, log_reports, meal_reports
from tests.test_reports_brute_force import _close, _entries, _rows, amount, key, score

FACTORS = {"Sedentary": 1.2, "Light": 1.375, "Moderate": 1.55, "Active": 1.725, "Very Active": 1.9}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def history(spark, tables):
    return [r.asDict(recursive=True) for r in context.history_table(spark, tables).collect()]


def _tdee(p):
    if p is None or None in (p["weight_kg"], p["height_cm"], p["age"], p["activity_level"]):
        return None
    if p["weight_kg"] < 1 or p["height_cm"] < 1 or p["age"] < 1 or p["activity_level"] not in FACTORS:
        return None
    bmr = 10 * p["weight_kg"] + 6.25 * p["height_cm"] - 5 * p["age"] + (5 if p["gender"] == "Male" else -161)
    return bmr * FACTORS[p["activity_level"]]


def test_daily_budget_history(spark, tables, history):
    _, entries = _entries(tables, history)
    updates = pq.read_table(os.path.join(tables, "profile_updates.parquet")).to_pylist()
    days = defaultdict(float)
    for e, cal in entries:
        days[(e["user_id"], e["ts"].date())] += cal
    got = {(r["user_id"], r["day"]): r for r in _rows(log_reports.daily_budget_history(spark, tables))}
    assert set(got) == set(days)
    for (u, d), total in days.items():
        end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        cands = [p for p in updates if p["user_id"] == u and p["updated_at"] < end]
        p = max(cands, key=lambda x: (x["updated_at"], x["update_id"])) if cands else None
        r = got[(u, d)]
        assert r["update_id"] == (p["update_id"] if p else None)
        assert abs(r["total"] - total) < 0.051
        t = _tdee(p)
        assert (r["tdee"] is None) if t is None else _close(r["tdee"], t)
        if t is not None:
            assert r["status"] == ("remaining" if r["tdee"] - r["total"] > 0 else "over")


def test_history_counts(spark, tables, history):
    daily = defaultdict(Counter)
    for h in history:
        daily[h["captured_at"].astimezone(dt.timezone.utc).date()][h["match_type"]] += 1
    got = {r["day"]: r for r in _rows(meal_reports.match_report(spark, tables))}
    assert set(got) == set(daily)
    for d, c in daily.items():
        assert (got[d]["exact"], got[d]["partial"], got[d]["unmatched"]) == (c["exact"], c["partial"], c["none"])
    allergens = defaultdict(set)
    for h in history:
        for a in set(h["allergens"]):
            if a != "None":
                allergens[a].add(h["response_id"])
    got = {r["allergen"]: r["analyses"] for r in _rows(meal_reports.allergen_frequency(spark, tables))}
    assert got == {a: len(ids) for a, ids in allergens.items()}
    tags = Counter()
    for h in history:
        for t in {key(x) for x in h["dietary_tags"]} - {""}:
            tags[(h["cuisine"] or "", t)] += 1
    got = {(r["cuisine"], r["tag"]): r["analyses"] for r in _rows(meal_reports.dietary_tag_counts(spark, tables))}
    assert got == dict(tags)
    per_user = defaultdict(Counter)
    last = {}
    for h in history:
        if h["name"] is not None and key(h["name"]):
            per_user[h["user_id"]][key(h["name"])] += 1
            last[(h["user_id"], key(h["name"]))] = max(last.get((h["user_id"], key(h["name"])), -1), h["seq"])
    expected = {}
    for u, c in per_user.items():
        for i, (k, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:3]):
            expected[(u, i + 1)] = (k, n, last[(u, k)])
    got = {(r["user_id"], r["rank"]): (r["key"], r["analyses"], r["last_seq"]) for r in _rows(meal_reports.top_foods_per_user(spark, tables))}
    assert got == expected
    coverage = defaultdict(Counter)
    for h in history:
        if h["catalog_food"] is not None:
            coverage[h["catalog_food"]][h["match_type"]] += 1
    got = {r["food_name"]: (r["exact_matches"], r["partial_matches"]) for r in _rows(catalog_reports.catalog_coverage(spark, tables))}
    assert len(got) == context.catalog_table(spark, tables).count()
    for f, c in got.items():
        assert c == (coverage[f]["exact"], coverage[f]["partial"])


def test_distribution_and_quick_stats(spark, tables, history):
    buckets = Counter()
    for h in history:
        s = score(h["health_score"])
        buckets[(h["cuisine"] or "", int(s // 1) if 0 <= s <= 10 else -1)] += 1
    got = {(r["cuisine"], r["bucket"]): r["analyses"] for r in _rows(meal_reports.health_score_distribution(spark, tables))}
    assert got == dict(buckets)
    quick = {r["user_id"]: r for r in _rows(log_reports.quick_stats(spark, tables))}
    counts = Counter(h["user_id"] for h in history)
    favs = Counter(r["user_id"] for r in _rows(log_reports.current_favorites(spark, tables)))
    events = pq.read_table(os.path.join(tables, "calorie_events.parquet")).to_pylist()
    users = set(counts) | set(favs) | {e["user_id"] for e in events}
    assert set(quick) == users
    stats = {r["user_id"]: r for r in _rows(log_reports.calorie_log_stats(spark, tables))}
    for u in users:
        q = quick[u]
        assert (q["analyses"], q["favorites"]) == (counts[u], favs[u])
        assert q["calories_logged"] == (int(stats[u]["total"]) if u in stats else 0)


def test_estimates_and_reject_reports(spark, tables):
    parsed = [r.asDict(recursive=True) for r in context.parsed_replies(spark, tables).collect()]
    daily = defaultdict(Counter)
    for p in parsed:
        d = p["captured_at"].astimezone(dt.timezone.utc).date()
        daily[d]["all"] += 1
        if p["reject_reason"]:
            daily[d][p["reject_reason"]] += 1
    got = {(r["day"], r["reject_reason"]): (r["replies"], r["share"]) for r in _rows(meal_reports.reject_report(spark, tables))}
    expected = {(d, k): (n, n / c["all"]) for d, c in daily.items() for k, n in c.items() if k != "all"}
    assert set(got) == set(expected)
    for k, (n, share) in expected.items():
        assert got[k][0] == n and _close(got[k][1], share)
    lookups = {r["name"]: r["food_name"] for r in _rows(meal_reports.lookup_foods(spark, tables))}
    catalog = {r["food_name"]: r for r in _rows(context.catalog_table(spark, tables))}
    groups = defaultdict(list)
    for p in parsed:
        food = lookups.get(p["name"]) if p["reject_reason"] is None else None
        if food is None:
            continue
        cal = (p["nutrients"] or {}).get("calories")
        readable = cal is not None and (cal["num"] is not None or (cal["text"] is not None and any(ch.isdigit() for ch in cal["text"].replace(",", ""))))
        if readable:
            groups[catalog[food]["cuisine"]].append((amount(cal), catalog[food]["calories"]))
    got = {r["cuisine"]: r for r in _rows(meal_reports.model_estimate_error(spark, tables))}
    assert set(got) == set(groups)
    for c, pairs in groups.items():
        assert got[c]["analyses"] == len(pairs)
        assert _close(got[c]["mean_abs_error"], sum(abs(e - k) for e, k in pairs) / len(pairs))
    factors = {r["cuisine"]: r for r in _rows(meal_reports.calorie_correction_factors(spark, tables))}
    for c, pairs in groups.items():
        see = sum(e * e for e, _ in pairs)
        if see == 0:
            assert c not in factors
            continue
        a = sum(e * k for e, k in pairs) / see
        assert _close(factors[c]["factor"], a)
        rmse = (sum((a * e - k) ** 2 for e, k in pairs) / len(pairs)) ** 0.5
        assert abs(factors[c]["residual_rmse"] - rmse) <= 1e-6 * max(1.0, rmse) + 1e-3


def test_sketches_meet_their_bounds(spark, tables, history):
    named = [key(h["name"]) for h in history if h["name"] is not None]
    n = len(named)
    exact = Counter(named)
    got = {r["key"]: r["count_estimate"] for r in _rows(meal_reports.approx_frequent_names(spark, tables))}
    for k, c in exact.items():
        if c >= 0.005 * n:
            assert k in got
        if c < 0.004 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n
    replies = pq.read_table(os.path.join(tables, "meal_responses.parquet")).to_pylist()
    users = defaultdict(set)
    for r in replies:
        users[r["captured_at"].astimezone(dt.timezone.utc).date()].add(r["user_id"])
    got = {r["day"]: r["users_estimate"] for r in _rows(meal_reports.approx_daily_active_users(spark, tables))}
    assert set(got) == set(users)
    for d, u in users.items():
        assert abs(got[d] - len(u)) <= 0.05 * len(u)
    sample = _rows(meal_reports.review_sample_rejects(spark, tables))
    reasons = Counter(r["reject_reason"] for r in context.parsed_replies(spark, tables).filter("reject_reason is not null").collect())
    assert Counter(r["reject_reason"] for r in sample) == {k: min(50, v) for k, v in reasons.items()}
    assert len({r["response_id"] for r in sample}) == len(sample)


def test_name_variant_groups_are_components(spark, tables, history):
    keys = Counter(key(h["name"]) for h in history if h["match_type"] == "none" and h["name"] is not None and key(h["name"]))
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ks = sorted(keys)
    for a in ks:
        for b in ks:
            if a != b and b in a:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for k in ks:
        members[find(k)].append(k)
    got = {r["key"]: (r["group_key"], r["group_size"], r["analyses"]) for r in _rows(meal_reports.name_variant_groups(spark, tables))}
    expected = {k: (min(m), len(m), keys[k]) for m in members.values() for k in m}
    assert got == expected
