"""The number rules agree with a plain-Python reading of them on many generated texts,
including odd ones (signs, commas, units, exponents, other digit scripts, blanks)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.functions import numbers
from platewise.operators.compare import COMPARE_METRICS

DIGITS = str.maketrans("०१२३४५६७८९０１２３４５６７８９", "01234567890123456789")
DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
ALPHABET = list("0123456789.,-+eEg kcal/") + ["३", "５", "　", "\t", "N", "A"]


def py_amount(t):
    m = re.search(r"\d+\.?\d*", t.replace(",", "").translate(DIGITS), flags=re.ASCII)
    return float(m.group()) if m else 0.0


def py_whole(t):
    m = re.search(r"\d+", t.replace(",", "").translate(DIGITS), flags=re.ASCII)
    return int(m.group()) if m else 0


def py_grams(t):
    s = t.replace("g", "").translate(DIGITS).strip()
    return float(s) if DECIMAL.match(s) else None


def py_score(t):
    s = t.translate(DIGITS).strip()
    return float(s) if DECIMAL.match(s) else None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=300, max_size=300))
def test_text_rules_match_python(spark, texts):
    df = spark.createDataFrame([((t, None),) for t in texts], "v struct<text:string,num:double>")
    grams, failed = numbers.strict_grams(F.col("v"))
    rows = df.select(
        numbers.amount(F.col("v")),
        numbers.whole_amount(F.col("v")),
        grams,
        failed,
        numbers.score_value(F.col("v")),
    ).collect()
    for t, (a, w, g, f, s) in zip(texts, rows):
        assert a == py_amount(t), t
        if py_whole(t) < 2**63:
            assert w == py_whole(t), t
        assert (g, f) == (py_grams(t), py_grams(t) is None), t
        assert s == py_score(t), t


def test_difference_is_antisymmetric(spark):
    values = [(x / 20, y / 20) for x in range(-30, 31, 7) for y in range(-25, 26, 5)]
    df = spark.createDataFrame(values, "a double, b double")
    rows = df.select(
        numbers.round_half_even_exact_1(F.col("b") - F.col("a")).alias("d"),
        numbers.round_half_even_exact_1(F.col("a") - F.col("b")).alias("e"),
    ).collect()
    assert all(r["d"] == -r["e"] for r in rows)
    assert [label for label, _ in COMPARE_METRICS] == ["Calories", "Protein", "Carbs", "Fat", "Health Score"]
