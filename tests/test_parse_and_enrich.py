import pytest
from pyspark.sql import functions as F

from platewise.functions import numbers
from platewise.operators import catalog as cat
from platewise.operators.history import flatten_history, macro_breakdown, nutrient_metrics, analysis_cards
from platewise.operators.matching import enrich
from platewise.operators.parse import accepted, parse_replies
from tests.fixtures import catalog_files, replies

# Invented model replies covering each reject reason and the tolerated wrappers.
REPLIES = {
    'Sure! {"name": "fig"} Enjoy.': None,
    '{"name": null}': None,
    "I cannot tell.": "no_json",
    "{'name': 'fig'}": "invalid_json",
    '{"name": "fig",}': "invalid_json",
    '{"name": "a"} or {"name": "b"}': "invalid_json",
    '{"name": "a", "name": "b"}': "invalid_json",
    '{"name": "a", "x": NaN}': "invalid_json",
    '{"cuisine": "Thai"}': "missing_name",
    '{"name": 7}': "bad_name",
    '{"name": "fig", "nutrients": null}': "bad_nutrients",
    '{"name": "fig", "nutrients": "lots"}': "bad_nutrients",
    "": "no_json",
}


def test_reject_reasons(spark):
    texts = list(REPLIES) + [None]
    parsed = parse_replies(replies(spark, texts)).collect()
    got = {r["raw_text"]: r["reject_reason"] for r in parsed}
    for text, reason in REPLIES.items():
        assert got[text] == reason, text
    assert got[None] == "no_json"


def test_typed_fields(spark):
    text = (
        '```json {"name": " Oat ", "ingredients": ["oat", 3, null, "milk"], "allergens": "none", '
        '"nutrients": {"calories": "150 kcal", "protein": 5, "carbs": true, "fat": [1]}, '
        '"health_score": "7/10", "how_its_made": 5} ```'
    )
    row = parse_replies(replies(spark, [text])).first()
    assert row["reject_reason"] is None
    assert row["name"] == " Oat " and row["how_its_made"] is None
    assert row["ingredients"] == ["oat", "milk"] and row["allergens"] == [] and row["dietary_tags"] == []
    n = row["nutrients"]
    assert (n["calories"]["text"], n["calories"]["num"]) == ("150 kcal", None)
    assert (n["protein"]["text"], n["protein"]["num"]) == (None, 5.0)
    assert n["carbs"]["num"] == 1.0
    assert (n["fat"]["text"], n["fat"]["num"]) == (None, None)
    assert row["health_score"]["text"] == "7/10"
    absent = parse_replies(replies(spark, ['{"name": "x"}'])).first()
    assert absent["nutrients"] is None and absent["health_score"] is None


# value -> (amount, whole, grams, grams_failed, score_stats, score_verdict); None value = key absent.
RULES = [
    ({"text": "12.5g"}, 12.5, 12, 12.5, False, 0.0, None),
    ({"text": "12 grams"}, 12.0, 12, None, True, 0.0, None),
    ({"text": "1,200 kcal"}, 1200.0, 1200, None, True, 0.0, None),
    ({"text": "300-400"}, 300.0, 300, None, True, 0.0, None),
    ({"text": "12,5 g"}, 125.0, 125, None, True, 0.0, None),
    ({"text": ".5g"}, 5.0, 5, 0.5, False, 0.0, None),
    ({"text": " 8 "}, 8.0, 8, 8.0, False, 8.0, 8.0),
    ({"text": "-5"}, 5.0, 5, -5.0, False, -5.0, -5.0),
    ({"num": -3.7}, -3.7, -3, -3.7, False, -3.7, -3.7),
    ({"text": "1e3"}, 1.0, 1, 1000.0, False, 1000.0, 1000.0),
    ({"text": "7/10"}, 7.0, 7, None, True, 0.0, None),
    ({"text": "8d"}, 8.0, 8, None, True, 0.0, None),
    ({"text": "३५०"}, 350.0, 350, 350.0, False, 350.0, 350.0),
    ({"text": "３５０"}, 350.0, 350, 350.0, False, 350.0, 350.0),
    ({"text": ""}, 0.0, 0, None, True, 0.0, None),
    ({"text": "N/A"}, 0.0, 0, None, True, 0.0, None),
    ({"num": 1.0}, 1.0, 1, 1.0, False, 1.0, 1.0),
    ({}, 0.0, 0, None, False, 0.0, None),
    (None, 0.0, 0, 0.0, False, 0.0, 0.0),
]


def test_number_rules(spark):
    rows = [((v.get("text"), v.get("num")) if v is not None else None,) for v, *_ in RULES]
    df = spark.createDataFrame(rows, "v struct<text:string,num:double>")
    grams, failed = numbers.strict_grams(F.col("v"))
    out = df.select(
        numbers.amount(F.col("v")).alias("a"),
        numbers.whole_amount(F.col("v")).alias("w"),
        grams.alias("g"),
        failed.alias("f"),
        numbers.score_or_zero(F.col("v")).alias("s"),
        numbers.score_value(F.col("v")).alias("sv"),
    ).collect()
    for (value, *expected), got in zip(RULES, out):
        assert tuple(got) == tuple(expected), value


def test_half_even_difference_rounding(spark):
    vals = [0.15, 0.25, 0.35, -0.15, 2.675, 1234567.85]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(numbers.round_half_even_exact_1(F.col("x"))).collect()]
    assert got == [round(v, 1) for v in vals]


@pytest.fixture(scope="module")
def enriched(spark):
    catalog = cat.load_food_catalog(catalog_files(spark))
    texts = [
        '{"name": "Oat", "nutrients": {"calories": "999"}, "allergens": ["x"], "cuisine": "Mars", "health_score": 7}',
        '{"name": "zzz", "nutrients": {"calories": 12.0}, "allergens": ["Soy", "None"]}',
        '{"name": null}',
        '{"name": "fig"}',
    ]
    return enrich(accepted(parse_replies(replies(spark, texts))), catalog).cache()


def test_enrichment(enriched):
    rows = {r["seq"]: r for r in enriched.collect()}
    oat = rows[1]
    assert oat["name"] == "Oat" and oat["was_enriched"] and oat["match_type"] == "exact"
    assert [oat["nutrients"][k]["text"] for k in ("calories", "protein", "carbs", "fat")] == ["150", "5.0g", "27.0g", "2.5g"]
    assert oat["allergens"] == ["Gluten"] and oat["cuisine"] == "Nordic" and oat["health_score"]["num"] == 7.0
    assert not rows[2]["was_enriched"] and rows[2]["match_type"] == "none" and rows[2]["cuisine"] is None
    assert rows[3]["match_type"] == "none"
    fig = rows[4]
    assert fig["nutrients"]["protein"]["text"] == "0.4g" and fig["allergens"] == [] and fig["cuisine"] == ""


def test_enriching_twice_equals_once(spark, enriched):
    catalog = cat.load_food_catalog(catalog_files(spark))
    cols = ["response_id", "nutrients", "allergens", "cuisine", "match_type", "was_enriched"]
    once = sorted(enriched.select(*cols).collect())
    twice = sorted(enrich(enriched.drop("match_type", "was_enriched", "catalog_food"), catalog).select(*cols).collect())
    assert once == twice


def test_history_projections(spark, enriched):
    history = enriched.withColumn("day", F.lit(None).cast("date"))
    flat = {r["seq"]: r for r in flatten_history(history).collect()}
    assert flat[1]["calories"] == 150.0 and flat[1]["health_score"] == 7.0 and flat[1]["cuisine"] == "Nordic"
    assert flat[2]["calories"] == 12.0 and flat[2]["cuisine"] == ""
    assert flat[3]["name"] is None
    metrics = {r["seq"]: r for r in nutrient_metrics(history).collect()}
    assert metrics[4]["protein"] == 0 and metrics[1]["fat"] == 2
    macros = macro_breakdown(history).filter("seq = 1").orderBy("nutrient").collect()
    assert [(r["nutrient"], r["grams"]) for r in macros] == [("Carbs", 27.0), ("Fat", 2.5), ("Protein", 5.0)]
    cards = {r["seq"]: r for r in analysis_cards(history).collect()}
    assert cards[2]["has_allergens"] and cards[2]["allergen_text"] == "Soy"
    assert cards[3]["name"] == "Unknown Food" and cards[3]["cuisine"] == "Unknown" and cards[3]["health_score"] == "N/A"
    assert not cards[4]["has_allergens"] and cards[4]["allergen_text"] == "No common allergens detected"
    assert cards[1]["health_score"] == "7"
