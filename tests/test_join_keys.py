"""Outer joins whose left key may be null: null keys never match and do not pile into one task."""

from pyspark.sql import functions as F

from platewise.functions.keys import present_key, spread_null_key


def test_null_keys_never_match_and_keep_their_rows(spark):
    left = spark.createDataFrame(
        [(i, None if i % 3 == 0 else f"k{i % 5}") for i in range(300)] + [(1000, "0"), (1001, "")],
        "id long, key string",
    )
    # right keys include "0", the text a null key's bucket number could look like
    right = spark.createDataFrame([("k1", 1), ("k2", 2), ("0", 7), ("", 9)], "key string, v int")
    joined = left.withColumn("_k", spread_null_key(left, "key", "id")).join(
        right.select(present_key("key").alias("_k"), "v"), "_k", "left"
    )
    got = {r["id"]: r["v"] for r in joined.select("id", "v").collect()}
    expected = {}
    lookup = {"k1": 1, "k2": 2, "0": 7, "": 9}
    for i, key in [(i, None if i % 3 == 0 else f"k{i % 5}") for i in range(300)] + [(1000, "0"), (1001, "")]:
        expected[i] = lookup.get(key) if key is not None else None
    assert got == expected
    assert joined.count() == left.count()


def test_null_keys_spread_over_partitions(spark):
    left = spark.range(4000).select(F.col("id"), F.lit(None).cast("string").alias("key"))
    spread = left.withColumn("_k", spread_null_key(left, "key", "id")).repartition(8, "_k")
    sizes = spread.rdd.glom().map(len).collect()
    assert sum(sizes) == 4000
    assert max(sizes) < 4000 / 2
