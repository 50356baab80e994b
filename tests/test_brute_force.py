"""Reply parsing and catalog matching over the small test tables agree with a plain-Python
reading of the same rules, row by row."""

import json
import os

import pyarrow.parquet as pq
import pytest

from platewise.operators import catalog as cat
from platewise.operators import matching
from platewise.operators.parse import LIST_FIELDS, TEXT_FIELDS
from platewise.plans.ingest import parse_distinct_replies

NUTRIENTS = ("calories", "protein", "carbs", "fat")


class _Duplicate(ValueError):
    pass


def _strict_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def _loose(obj, key):
    if key not in obj:
        return None
    v = obj[key]
    if isinstance(v, str):
        return (v, None)
    if isinstance(v, bool):
        return (None, 1.0 if v else 0.0)
    if isinstance(v, (int, float)):
        return (None, float(v))
    return (None, None)


def python_parse(raw):
    if raw is None:
        return "no_json", None
    first, last = raw.find("{"), raw.rfind("}")
    if first < 0 or last < first:
        return "no_json", None
    try:
        obj = json.loads(raw[first:last + 1], object_pairs_hook=_strict_pairs, parse_constant=_no_constant)
    except ValueError:
        return "invalid_json", None
    if "name" not in obj:
        return "missing_name", None
    if obj["name"] is not None and not isinstance(obj["name"], str):
        return "bad_name", None
    if "nutrients" in obj and not isinstance(obj["nutrients"], dict):
        return "bad_nutrients", None
    out = {k: obj.get(k) if isinstance(obj.get(k), str) else None for k in TEXT_FIELDS}
    for k in LIST_FIELDS:
        v = obj.get(k)
        out[k] = [x for x in v if isinstance(x, str)] if isinstance(v, list) else []
    n = obj.get("nutrients")
    out["nutrients"] = None if n is None else tuple(_loose(n, k) for k in NUTRIENTS)
    out["health_score"] = _loose(obj, "health_score")
    return None, out


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(data_dir, request):
    return os.path.join(data_dir, request.param)


def test_parse_matches_python_json(spark, tables):
    raw = pq.read_table(os.path.join(tables, "meal_responses.parquet")).to_pylist()
    expected = {r["response_id"]: python_parse(r["raw_text"]) for r in raw}
    parsed = parse_distinct_replies(spark.read.parquet(os.path.join(tables, "meal_responses.parquet")))
    rows = parsed.collect()
    assert len(rows) == len(expected)
    for r in rows:
        reason, fields = expected[r["response_id"]]
        assert r["reject_reason"] == reason, (r["response_id"], r["raw_text"])
        if reason is None:
            for k in (*TEXT_FIELDS, *LIST_FIELDS):
                assert r[k] == fields[k], (r["response_id"], k)
            n = r["nutrients"]
            got_n = None if n is None else tuple(None if n[k] is None else (n[k]["text"], n[k]["num"]) for k in NUTRIENTS)
            assert got_n == fields["nutrients"], r["response_id"]
            hs = r["health_score"]
            assert (None if hs is None else (hs["text"], hs["num"])) == fields["health_score"], r["response_id"]


def test_lookup_matches_python_scan(spark, tables):
    catalog = cat.load_food_catalog(spark.read.parquet(os.path.join(tables, "catalog_files.parquet"))).collect()
    parsed = parse_distinct_replies(spark.read.parquet(os.path.join(tables, "meal_responses.parquet")))
    names = matching.distinct_names(parsed.filter("reject_reason is null"))
    got = {r["name"]: (r["food_name"], r["match_type"]) for r in matching.lookup_foods(names, spark.createDataFrame(catalog)).collect()}
    foods = [(r["food_name"], r["match_key"]) for r in catalog]
    for name, result in got.items():
        key = name.lower().strip()
        if key == "":
            assert result == (None, "none")
            continue
        exact = sorted(f for f, k in foods if k == key)
        if exact:
            assert result == (exact[0], "exact"), name
            continue
        partial = sorted((len(f), f) for f, k in foods if key in k)
        assert result == ((partial[0][1], "partial") if partial else (None, "none")), name
