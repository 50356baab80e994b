"""The stages of the corpus pipeline on a small made-up table with odd rows and columns that clash."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, repeated string, judged string, position int"


def rows(lang):
    rng = random.Random(1)
    write = lambda n: " ".join("".join(rng.choice("aeioklmnrst") for _ in range(rng.randint(3, 8))) for _ in range(n))
    line = write(12)
    texts = [f"{line}\n{write(40)}" for _ in range(20)]
    texts += [texts[3], texts[3] + " more", None, "", " ", "12 !", "short", write(20_000)]
    clashing = ("s", "r", "j", 7)
    return [(i, text, lang, f"s{i % 3}" if i % 4 else None, len(text or ""), *clashing) for i, text in enumerate(texts)]


@pytest.mark.parametrize("lang", ["xx", None])
def test_every_stage_keeps_the_columns(spark, tmp_path, lang):
    documents = spark.createDataFrame(rows(lang), COLUMNS)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.collect()
        assert all((r["size"], r["repeated"], r["judged"], r["position"]) == ("s", "r", "j", 7) for r in kept[name])
    assert {r.doc_id for r in kept["identify_language"]} == {*range(22), 26, 27}
    lines = [line for r in kept["drop_repeated_lines"] for line in r.text.split("\n") if line]
    assert len(lines) == len(set(lines))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == [*documents.columns, "token_ids", "n_tokens"]
    assert tokens.count() == len(kept["mix_sources"]) > 20


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
