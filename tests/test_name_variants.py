import contextlib
import io
import random

from platewise.operators.variants import containment_links


def test_links_are_all_contained_names_even_in_very_long_ones(spark):
    r = random.Random(5)
    names = {"".join(r.choice("ab ") for _ in range(r.randint(1, 14))) for _ in range(150)}
    long = "".join(r.choice("abcdefgh") for _ in range(10_000))
    names |= {long, long[40:9000], long[100:112], "é", "crème brûlée", "brûlée"}
    links = containment_links(spark.createDataFrame([(n,) for n in sorted(names)], "key string")).collect()
    assert sorted((r["a"], r["b"]) for r in links) == sorted((a, b) for a in names for b in names if a != b and b in a)


def test_pieces_of_names_are_not_sent_to_every_executor(spark, tmp_path):
    spark.createDataFrame([("lentil soup",), ("soup",)], "key string").write.parquet(str(tmp_path / "keys"))
    links = containment_links(spark.read.parquet(str(tmp_path / "keys")))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        links.explain()
    assert "Broadcast" not in plan.getvalue()
    assert [tuple(r) for r in links.collect()] == [("lentil soup", "soup")]
