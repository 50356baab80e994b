"""Aliases of catalog foods, contradicting dietary tags and retention agree with plain-Python versions."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from platewise.operators.aliases import catalog_aliases
from platewise.plans import context, log_reports, meal_reports
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)


def expected_aliases(names, foods):
    """names: (user, key); foods: (food_name, match_key)."""
    users = defaultdict(list)
    for user, key in names:
        users[key].append(user)
    for key, own in users.items():
        has = words(key)
        named = [
            (-len(part), name) for name, match_key in foods if (part := words(match_key))
            and any(has[i : i + len(part)] == part for i in range(len(has)))
        ]
        if named:
            size, name = min(named)
            yield {"key": key, "food_name": name, "word_share": -size / len(has), "analyses": len(own), "users": len(set(own))}


def test_catalog_aliases(spark, folder):
    history = context.history_table(spark, folder).filter("match_type = 'none' and name is not null").collect()
    names = [(r["user_id"], key) for r in history if (key := r["name"].lower().strip())]
    foods = [(r["food_name"], r["match_key"]) for r in context.catalog_table(spark, folder).collect()]
    found = meal_reports.catalog_aliases(spark, folder).collect()
    assert_same_rows(found, list(expected_aliases(names, foods)), ["key", "food_name", "word_share", "analyses", "users"])


def test_aliases_are_whole_words_in_order(spark):
    foods = ["Egg Soup", "egg-soup", "soup", "Crème 2", "--", "leek soup with egg"]
    names = ["warm egg-soup with leek", "Eggs soup", "soup with egg", "crème 2!", "creme 2", "soups", "--", "", None, "x " * 5000 + "soup soup"]
    catalog = spark.createDataFrame([(f, f.lower()) for f in foods], "food_name string, match_key string")
    history = spark.createDataFrame([(i % 2, n, "none") for i, n in enumerate(names * 2)], "user_id long, name string, match_type string")
    expected = expected_aliases([(i % 2, n.lower().strip()) for i, n in enumerate(names * 2) if n], [(f, f.lower()) for f in foods])
    found = catalog_aliases(history, catalog)
    assert_same_rows(found.collect(), list(expected), found.columns)
    assert {r["food_name"] for r in found.collect()} == {"Egg Soup", "soup", "Crème 2"}
    assert catalog_aliases(history.limit(0), catalog).count() == catalog_aliases(history, catalog.limit(0)).count() == 0


def test_diet_tag_conflicts(spark, folder):
    sea = {"fish", "shellfish"}
    ruled_out = {"gluten-free": {"gluten"}, "dairy-free": {"dairy"}, "vegetarian": sea, "vegan": sea | {"dairy", "egg", "eggs"}}
    expected = []
    for r in context.history_table(spark, folder).collect():
        tags, allergens = ({x.lower().strip() for x in r[c] or [] if x} for c in ("dietary_tags", "allergens"))
        for tag in tags & ruled_out.keys():
            for allergen in allergens & ruled_out[tag]:
                expected.append({**r.asDict(), "tag": tag, "allergen": allergen, "from_catalog": r["was_enriched"]})
    found = meal_reports.diet_tag_conflicts(spark, folder)
    assert expected
    assert_same_rows(found.collect(), expected, found.columns)


def test_cohort_retention(spark, folder):
    weeks = defaultdict(set)
    for table, at in log_reports.ACTIVITY_TIMES.items():
        for row in pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=["user_id", at]).to_pylist():
            day = row[at].date()
            weeks[row["user_id"]].add(day - dt.timedelta(days=day.weekday()))
    active, size = defaultdict(int), defaultdict(int)
    for own in weeks.values():
        size[min(own)] += 1
        for week in own:
            active[min(own), (week - min(own)).days // 7] += 1
    expected = [
        {"cohort_week": c, "week_number": n, "cohort_users": size[c], "active_users": k, "retention": k / size[c]} for (c, n), k in active.items()
    ]
    found = log_reports.cohort_retention(spark, folder)
    assert_same_rows(found.collect(), expected, found.columns)
