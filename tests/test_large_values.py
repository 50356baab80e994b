"""Very large values count in sums and means, and text behind a JSON value is not ignored."""

from pyspark.sql import functions as F

from platewise.functions.numbers import exact_sum, rounded_mean
from platewise.operators.logs import logged_calories
from platewise.operators.parse import parse_replies


def test_large_values_are_not_left_out(spark):
    df = spark.createDataFrame([(1e30,), (10.0,), (20.0,)], "v double")
    total, mean = df.agg(exact_sum(F.col("v")), rounded_mean(F.col("v"))).first()
    assert total == 1e30 + 30 and abs(mean - 1e30 / 3) < 1e16


def test_long_digit_run_counts(spark):
    value = F.struct(F.lit(None).cast("double").alias("num"), F.lit("12345678901234567890 kcal").alias("text"))
    assert spark.range(1).select(logged_calories(value)).first()[0] == 12345678901234567890.0


def test_reply_with_text_behind_a_closed_value_is_invalid(spark):
    replies = ['[{"name":"Soup"}] and {x}', '{"name":"Soup"}} {}', '{"name":"Soup"}, {"name":"Tea"}', 'Here: {"name":"Soup"} ok']
    df = parse_replies(spark.createDataFrame([(r,) for r in replies], "raw_text string"))
    assert [r["reject_reason"] for r in df.collect()] == ["invalid_json"] * 3 + [None]
