"""Photo reports, draft catalog foods and share texts agree with plain-Python versions of their rules."""

import hashlib
import os
from collections import Counter, defaultdict
from statistics import median

import pytest

from platewise.operators.catalog import load_food_catalog
from platewise.operators.matching import lookup_exact
from platewise.operators.proposals import draft_catalog_files
from platewise.plans import context, meal_reports
from platewise.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.test_reports_brute_force import amount

NUTRIENTS = ("calories", "protein", "carbs", "fat")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def readable(value):
    has = value and (value["num"] is not None or any(c.isdigit() for c in value["text"] or ""))
    return amount(value) if has else None


def test_photo_funnel(spark, folder):
    def rows(name):
        return read_table(spark, folder, name).collect()

    parsed = context.parsed_replies(spark, folder).select("response_id", "image_path", "reject_reason").collect()
    logged = {r["response_id"] for r in rows("calorie_events") if r["action"] == "add" and r["source"] == "analysis"}
    kept = {r["response_id"] for r in rows("favorite_events") if r["action"] == "add"}
    replies = defaultdict(list)
    for r in parsed:
        replies[r["image_path"]].append(r)
    eligible = {r["upload_id"] for r in meal_reports.eligible_photos(spark, folder).collect()}
    days = defaultdict(Counter)
    for upload in {r["upload_id"]: r for r in rows("photo_uploads")}.values():
        day = days[upload["uploaded_at"].date()]
        day["uploads"] += 1
        if upload["upload_id"] in eligible:
            good = {r["response_id"] for r in replies[upload["path"]] if r["reject_reason"] is None}
            day["eligible"] += 1
            day["answered"] += bool(replies[upload["path"]])
            day["accepted"] += bool(good)
            day["logged"] += bool(good & logged)
            day["favorited"] += bool(good & kept)
    columns = ["day", "uploads", "eligible", "answered", "accepted", "logged", "favorited"]
    expected = [{"day": day, **{c: counts[c] for c in columns[1:]}} for day, counts in days.items()]
    assert_same_rows(meal_reports.photo_funnel(spark, folder).collect(), expected, columns)


def test_repeated_photo_answers(spark, folder):
    newest = {}
    for r in sorted(read_table(spark, folder, "photo_files").collect(), key=lambda r: r["photo_id"]):
        newest[r["path"]] = r["content"]
    photo = {path: hashlib.sha256(content).digest() for path, content in newest.items() if content}
    replies = defaultdict(list)
    for r in context.parsed_replies(spark, folder).filter("reject_reason is null").collect():
        if r["image_path"] in photo:
            replies[photo[r["image_path"]]].append((r["user_id"], readable(r["nutrients"] and r["nutrients"]["calories"])))
    expected = []
    for digest, answers in replies.items():
        if len(answers) > 1:
            paths = [path for path, own in photo.items() if own == digest]
            values = [value for _, value in answers if value is not None]
            expected.append({
                "path": min(paths), "files": len(paths), "analyses": len(answers), "users": len({user for user, _ in answers}),
                "min_calories": min(values, default=None), "max_calories": max(values, default=None),
            })
    assert expected
    assert_same_rows(meal_reports.repeated_photo_answers(spark, folder).collect(), expected, list(expected[0]))


def test_catalog_proposals(spark, folder):
    found = meal_reports.catalog_proposals(spark, folder)
    groups = defaultdict(list)
    for r in context.history_table(spark, folder).filter("match_type = 'none' and name is not null").collect():
        if key := r["name"].lower().strip():
            groups[key].append(r)
    expected = []
    for key, rows in groups.items():
        values = {k: [v for r in rows if (v := readable(r["nutrients"] and r["nutrients"][k])) is not None] for k in NUTRIENTS}
        if all(values.values()):
            cuisines = Counter(r["cuisine"] for r in rows if r["cuisine"])
            expected.append({
                "key": key, "analyses": len(rows), "users": len({r["user_id"] for r in rows}),
                **{k: median(v) for k, v in values.items()},
                "allergens": sorted({a for r in rows for a in r["allergens"] or [] if a and a != "None"}) or ["None"],
                "cuisine": min(cuisines, key=lambda c: (-cuisines[c], c), default=""),
            })
    assert_same_rows(found.collect(), expected, ["key", "analyses", "users", *NUTRIENTS, "allergens", "cuisine"])

    files = read_table(spark, folder, "catalog_files")
    last = files.agg({"file_id": "max"}).first()[0]
    catalog = load_food_catalog(files.unionByName(draft_catalog_files(found, last).select(files.columns)))
    names = found.selectExpr("key as name", "key")
    assert lookup_exact(names, catalog).filter("food_name is null").count() == 0


def test_share_texts(spark, folder):
    shown = {(r["user_id"], r["seq"]): r for r in meal_reports.history_report(spark, folder).collect()}
    texts = meal_reports.share_texts(spark, folder).collect()
    assert len(texts) == len(shown)
    for r in texts:
        row = shown[r["user_id"], r["seq"]]
        score = "N/A" if row["health_score_shown"] is None else row["health_score_shown"]
        assert r["share_text"] == f"🍔 **{row['name']}**\n\n🔥 Calories: {row['calories_shown']}\n💚 Health Score: {score}"
