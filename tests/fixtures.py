"""Small hand-made inputs shared by the tests (all values are invented for the tests)."""

from __future__ import annotations

import json

CATALOG_JSON = """{
  "oat":       {"calories": 150.9, "protein": 5,   "carbs": 27, "fat": 2.5, "allergens": ["Gluten"], "cuisine": "Nordic"},
  "oat bar":   {"calories": 190,   "protein": 4,   "carbs": 29, "fat": 7,   "allergens": ["Gluten", "Nuts"], "cuisine": "Nordic"},
  "goat stew": {"calories": 410,   "protein": 32,  "carbs": 14, "fat": 22,  "allergens": ["None"], "cuisine": "Caribbean"},
  "bean soup": {"calories": 190,   "protein": 11,  "carbs": 30, "fat": 3,   "allergens": ["Legumes"], "cuisine": "Baltic"},
  "beet soup": {"calories": 90,    "protein": 3,   "carbs": 16, "fat": 2,   "allergens": ["None"], "cuisine": "Baltic"},
  "fig":       {"calories": 37,    "protein": 0.4, "carbs": 10, "fat": 0.1}
}"""

CATALOG_SCHEMA = "file_id bigint, file_name string, content string"
REPLY_SCHEMA = (
    "response_id bigint, user_id bigint, seq bigint, captured_at timestamp, received_at timestamp, "
    "language string, image_path string, raw_text string"
)


def catalog_files(spark, *contents):
    rows = [(i + 1, f"catalog/part-{i + 1}.json", c) for i, c in enumerate(contents or (CATALOG_JSON,))]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def analysis(name, **fields):
    doc = {"name": name}
    doc.update(fields)
    return json.dumps(doc)


def replies(spark, texts, user_id=1, start_seq=1, day="2026-03-02"):
    import datetime as dt

    base = dt.datetime.fromisoformat(f"{day}T10:00:00")
    rows = []
    for i, text in enumerate(texts):
        ts = base + dt.timedelta(minutes=i)
        rows.append((1000 * user_id + start_seq + i, user_id, start_seq + i, ts, ts, "English", None, text))
    return spark.createDataFrame(rows, REPLY_SCHEMA)
