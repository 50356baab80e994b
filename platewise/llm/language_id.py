"""Language identification word by word, for texts that may switch languages.

A conditional random field is learned from a bounded sample of texts with a known language. It
gives every word its language probabilities; a text's language is the one with the largest share
of them. Texts without any letter, null and empty ones included, have the language `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from platewise.llm import word_tagger
from platewise.llm.words import split_words

SAMPLE_TEXTS = 250
"""Texts per language that the model is fitted on."""

SAMPLE_CHARACTERS = 5_000
"""Of longer texts, a piece of this length from anywhere in the text is taken into the sample."""

GROUP_WORDS = 300_000
UNKNOWN = "und"


def fit_languages(labelled: DataFrame) -> word_tagger.Tagger:
    """Fit on up to SAMPLE_TEXTS texts of each language; `labelled` has doc_id, text and lang.

    If there are none, an empty table included, the only language known afterwards is `und`."""
    first = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARACTERS)).cast("int") + 1
    fit = labelled.select("doc_id", "lang", F.substring("text", first, F.lit(SAMPLE_CHARACTERS)).alias("text"))
    fit = fit.filter("lang is not null and text rlike '\\\\p{L}'")
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = fit.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE_TEXTS)
    # The chosen ids are few: SAMPLE_TEXTS for each language that the model knows.
    sample = fit.join(F.broadcast(chosen.select("lang", "doc_id").distinct()), ["lang", "doc_id"], "left_semi")
    sample = sample.select("doc_id", "lang", "text").toArrow().sort_by([("lang", "ascending"), ("doc_id", "ascending")])
    labels = sorted(set(sample["lang"].to_pylist()))
    texts = pa.chunked_array(sample["text"].chunks, pa.string()).combine_chunks()
    index = np.array([labels.index(lang) for lang in sample["lang"].to_pylist()], dtype=np.int64)
    (words,) = split_words(texts, chunk_bytes=1 << 40) if len(texts) else split_words(pa.array([""]))
    return word_tagger.fit(words, index if len(index) else np.zeros(1, dtype=np.int64), labels or [UNKNOWN])


def language_shares(text: Column | str, tagger: word_tagger.Tagger, with_spans: bool = False) -> Column:
    """A struct per text: lang, score (its share of the words) and, if asked for, spans.

    Spans are the runs of words in one language: lang, first_word, n_words.
    """
    kind = "lang string, score double" + ", spans array<struct<lang string, first_word int, n_words int>>" * with_spans

    def spans(best: np.ndarray) -> list[dict]:
        cuts = np.concatenate([[0], np.flatnonzero(best[1:] != best[:-1]) + 1, [len(best)]]) if len(best) else [0]
        return [{"lang": tagger.labels[best[a]], "first_word": a, "n_words": b - a} for a, b in zip(cuts, cuts[1:])]

    def judge(scores: list[np.ndarray], lengths: list[np.ndarray]) -> Iterator[dict]:
        length = np.concatenate(lengths)
        first = np.cumsum(length) - length
        chances = word_tagger.label_chances(np.concatenate(scores), tagger.transitions, first, length)
        sums = np.concatenate([np.zeros((1, len(tagger.labels))), np.cumsum(chances, axis=0, dtype=np.float64)])
        shares = (sums[first + length] - sums[first]) / np.maximum(length, 1)[:, None]
        for at, n, best, share in zip(first, length, shares.argmax(axis=1), shares.max(axis=1)):
            row = {"lang": tagger.labels[best], "score": min(1.0, float(share))}
            yield row | {"spans": spans(chances[at : at + n].argmax(axis=1))} if with_spans else row

    @F.arrow_udf(kind)
    def shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows, scores, lengths, size = [], [], [], 0
            for words in split_words(texts):
                scores.append(word_tagger.word_scores(word_tagger.word_features(words, tagger.lexicon), tagger.weights))
                lengths.append(np.diff(words.offsets))
                size += len(words.start)
                if size >= GROUP_WORDS:
                    rows += judge(scores, lengths)
                    scores, lengths, size = [], [], 0
            rows += judge(scores, lengths) if scores else []
            yield pa.array(rows, schema)

    fields = [("lang", pa.string()), ("score", pa.float64())]
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])
    schema = pa.struct(fields + [("spans", pa.list_(span))] * with_spans)
    return shares(text)


def language(text: Column, tagger: word_tagger.Tagger) -> Column:
    """A struct per text: lang, which is `und` for texts without letters, and score (0 for those)."""
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), language_shares(text, tagger)).otherwise(none)


def identify(documents: DataFrame, tagger: word_tagger.Tagger) -> DataFrame:
    """All columns of the documents plus lang_pred and lang_score (replacing columns so named)."""
    found = documents.withColumn("lang_pred", language(F.col("text"), tagger))
    return found.withColumns({"lang_score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})
