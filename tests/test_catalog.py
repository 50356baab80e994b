import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from platewise.operators import catalog as cat
from platewise.operators import matching
from tests.fixtures import catalog_files


@pytest.fixture(scope="module")
def catalog(spark):
    return cat.load_food_catalog(catalog_files(spark)).cache()


def test_defaults_for_missing_allergens_and_cuisine(catalog):
    fig = catalog.filter("food_name = 'fig'").first()
    assert fig["allergens"] == [] and fig["cuisine"] == ""
    assert fig["match_key"] == "fig"


def test_latest_definition_wins_across_and_within_files(spark):
    first = '{"kale": {"calories": 1, "protein": 1, "carbs": 1, "fat": 1}, "Kale ": {"calories": "2", "protein": 2, "carbs": 2, "fat": 2}, "kale": {"calories": 3, "protein": 3, "carbs": 3, "fat": 3}}'
    second = '{"kale": {"calories": " 4.5e1 ", "protein": 4, "carbs": 4, "fat": 4, "allergens": null, "cuisine": null}}'
    out = {r["food_name"]: r for r in cat.load_food_catalog(catalog_files(spark, first, second)).collect()}
    assert set(out) == {"kale", "Kale "}
    assert out["kale"]["calories"] == 45.0 and out["kale"]["allergens"] == [] and out["kale"]["cuisine"] == ""
    assert out["Kale "]["calories"] == 2.0 and out["Kale "]["match_key"] == "kale "


def test_bad_nutrient_fails_the_load_naming_the_food(spark):
    bad = '{"ok": {"calories": 1, "protein": 1, "carbs": 1, "fat": 1}, "mystery stew": {"calories": "lots", "protein": 1, "carbs": 1, "fat": 1}}'
    with pytest.raises((CapturedException, PySparkException)) as err:
        cat.load_food_catalog(catalog_files(spark, bad)).collect()
    assert "mystery stew" in str(err.value)


def test_validation_and_conflicts(spark):
    first = '{"a": {"calories": 1, "protein": 1, "carbs": 1, "fat": 1}, "b": {"calories": 1, "carbs": 1, "fat": 1}, "a": {"calories": 1.0, "protein": 1, "carbs": 1, "fat": 1}}'
    second = '{"a": {"calories": "1", "protein": 1, "carbs": 1, "fat": 1}, "c": {"calories": true, "protein": null, "carbs": 1, "fat": 1}}'
    third = "[1, 2]"
    files = catalog_files(spark, first, second, third)
    problems = {(r["file_id"], r["position"]): (r["food_name"], r["bad_field"], r["problem"]) for r in cat.catalog_validation(files).collect()}
    assert problems == {
        (1, 2): ("b", "protein", "absent"),
        (2, 2): ("c", "calories", "not_number"),
        (3, 0): (None, None, "not_object"),
    }
    conflicts = {r["food_name"]: r for r in cat.catalog_conflicts(files).collect()}
    assert set(conflicts) == {"a"}
    a = conflicts["a"]
    assert (a["definitions"], a["first_file_id"], a["last_file_id"], a["differs"]) == (3, 1, 2, True)
    same = catalog_files(spark, first.replace('"b": {"calories": 1, "carbs": 1, "fat": 1}, ', ""))
    assert cat.catalog_conflicts(same).first()["differs"] is False


def test_dashboard_queries(catalog):
    overview = cat.catalog_overview(catalog).first()
    assert tuple(overview) == (6, 178.0, 410.0, 37.0)
    top = [(r["rank"], r["metric"], r["food_name"], r["value"]) for r in cat.top_foods(catalog, "sodium", 2).collect()]
    assert top == [(1, "calories", "goat stew", 410.0), (2, "calories", "bean soup", 190.0)]
    found = [r["food_name"] for r in cat.search_foods(catalog, "OAT ", 8).orderBy("rank").collect()]
    assert found == ["goat stew", "oat", "oat bar"]
    assert cat.search_foods(catalog, "", 8).count() == 0
    assert cat.search_foods(catalog, None, 8).count() == 0
    assert cat.search_foods(catalog, "　", 2).count() == 2
    stats = {r["cuisine"]: r for r in cat.cuisine_stats(catalog).collect()}
    assert stats["Baltic"]["food_count"] == 2 and stats["Baltic"]["rank"] == 1
    assert stats["Nordic"]["avg_calories"] == 170.5 and stats["Nordic"]["rank"] == 2
    assert stats[""]["food_count"] == 1


def test_lookup_rules(spark, catalog):
    names = spark.createDataFrame(
        [("\tOAT ",), ("oa",), ("soup",), ("warm oat bar",), ("%",), ("",), ("  ",), ("ice",)], "name string"
    ).withColumn("key", matching.name_key(matching.F.col("name")))
    got = {r["name"]: (r["food_name"], r["match_type"]) for r in matching.lookup_foods(names, catalog).collect()}
    assert got["\tOAT "] == ("oat", "exact")
    assert got["oa"] == ("oat", "partial")
    assert got["soup"] == ("bean soup", "partial")
    for miss in ("warm oat bar", "%", "", "  ", "ice"):
        assert got[miss] == (None, "none")


def test_very_long_names_and_keys(spark):
    rng = random.Random(4)
    long = "".join(rng.choice("abcdefgh ") for _ in range(10_000)) + "x"  # a made-up name
    foods = [("rice", "rice"), (long, long), ("Rice Bowl", "rice bowl"), ("r\U0001f35ac\u00e9", "r\U0001f35ac\u00e9")]
    catalog = spark.createDataFrame(foods, "food_name string, match_key string")
    keys = [long[1:], long[5000:5040], "rice b", "ice" * 3000, "\U0001f35ac", "\U0001f35ac\u00e9", "rice rice", None]
    names = spark.createDataFrame([(key,) for key in keys], "name string")
    got = {r["name"]: r["food_name"] for r in matching.lookup_foods(names, catalog).collect()}
    assert [got[key] for key in keys] == [long, long, "Rice Bowl", None, foods[3][0], foods[3][0], None, None]
    assert matching.piece_index(catalog).count() < 3 * sum(len(key) for _, key in foods)


def test_partial_matches_equal_brute_force(spark, catalog):
    keys = ["o", "oa", "at", "t s", "soup", "be", "e", "g", "fig", "bar", "x", "oat bar", "ba"]
    names = spark.createDataFrame([(k,) for k in keys], "name string")
    got = {r["name"]: r["food_name"] for r in matching.lookup_foods(names, catalog).collect()}
    foods = [r["food_name"] for r in catalog.collect()]
    for k in keys:
        exact = sorted(f for f in foods if f.lower() == k)
        contains = sorted((len(f), f) for f in foods if k in f.lower())
        expected = exact[0] if exact else (contains[0][1] if contains else None)
        assert got[k] == expected, k


def test_a_file_that_is_no_object_stops_the_load_and_is_reported_once(spark):
    files = spark.createDataFrame([(1, "[1]"), (2, '{"Soup": {"calories": 1, "protein": 1, "carbs": 1, "fat": 1}}')], "file_id long, content string")
    with pytest.raises(Exception, match="catalog file 1 is not a JSON object"):
        cat.load_food_catalog(files).collect()
    assert [tuple(r) for r in cat.catalog_validation(files).collect()] == [(1, 0, None, None, "not_object")]
