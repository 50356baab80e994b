"""Quality rules for documents: counts of words, symbols and repetition, and perplexity bands.

Character n-grams are counted with Spark over all documents of a language, and each document's
perplexity is taken under its language's model. Texts far outside the language's usual range are
rejected: far above it they are gibberish, tables or another language, far below it they repeat
themselves. Documents without a language form a group of their own.

Null texts count as empty; texts with fewer than ten words fail the basic rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm import kneser_ney
from platewise.llm.words import IS_SPACE, hash_spans, split_words, text_groups, window_hashes, word_hashes
from platewise.storage import fresh_dir

COUNT_BYTES = 4 << 20
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BAND = 6.0
"""Half-width of a language's perplexity band, in distances between its median and its quartiles."""

SHORT_TEXT_SLACK = 0.5
"""The band of a text with n characters is wider by this / sqrt(n), as its mean varies by chance."""

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True


def _by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values an owner has more than once, and which of those aren't its first."""
    order = np.lexsort((values, owner))  # stable: equal values keep their order
    same = (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    several, later = np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=bool)
    several[order[1:]] = later[order[1:]] = same
    several[order[:-1]] |= same
    return several, later


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text.

    word_chars are the characters inside words; n_dup_lines counts lines with a word that equal an
    earlier line of the text; n_repeat_words counts words inside five-word windows that the text
    has more than once.
    """
    found: dict[str, list[np.ndarray]] = {}
    for words in split_words(texts, lower=False):
        data, bounds, n = words.data, words.texts, np.diff(words.offsets)
        owner = np.repeat(np.arange(len(n)), n)
        windows = window_hashes(word_hashes(words))
        inside = np.flatnonzero(np.arange(len(windows)) + 5 <= words.offsets[1:][owner[: len(windows)]])
        several, _ = _repeats(owner[inside], windows[inside])
        covered = np.zeros(len(owner) + 1, dtype=np.int64)
        covered[inside[several]] += 1
        covered[inside[several] + 5] -= 1

        cuts = np.unique(np.concatenate([bounds, np.flatnonzero(data == 10) + 1]))
        start, end = cuts[:-1], cuts[1:] - (data[cuts[1:] - 1] == 10)
        has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        start, end = start[has_word], end[has_word]
        line_owner = np.searchsorted(bounds, start, side="right") - 1
        _, later = _repeats(line_owner, hash_spans(data, start, end))
        for name, value in {
            "n_words": n,
            "word_chars": _by_text(((data & 0xC0) != 0x80) & ~IS_SPACE[data], bounds),
            "n_symbols": _by_text(SYMBOL[data], bounds),
            "n_dup_lines": np.bincount(line_owner[later], minlength=len(n)),
            "n_repeat_words": _by_text(np.cumsum(covered)[:-1] > 0, words.offsets),
        }.items():
            found.setdefault(name, []).append(value.astype(np.int64))
    return {name: np.concatenate(values) for name, values in found.items()}


def count_grams(documents: DataFrame) -> DataFrame:
    """How often each character n-gram occurs in each language: lang, gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            index = langs.indices.to_numpy().astype(np.int64)
            for first, data, bounds in text_groups(batch["text"], COUNT_BYTES):
                grams, offsets = kneser_ney.text_grams(data, bounds)
                owner = np.repeat(index[first : first + len(bounds) - 1], np.diff(offsets))
                keys, n = np.unique(owner << 32 | grams, return_counts=True)
                lang = langs.dictionary.take(pa.array(keys >> 32))
                yield pa.RecordBatch.from_pydict({"lang": lang, "gram": keys & 0xFFFFFFFF, "n": n})

    columns = F.coalesce("lang", F.lit("")).alias("lang"), "text"
    counts = documents.select(*columns).mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def language_models(counts: DataFrame) -> dict[str, kneser_ney.Model]:
    """A smoothed model per language; each has at most 32 ** 4 entries."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("gram")
        model = kneser_ney.build(rows["gram"].to_numpy(), rows["n"].to_numpy())
        values = {name: [value.tobytes()] for name, value in model._asdict().items()}
        return pa.table({"lang": rows["lang"].slice(0, 1), **{k: pa.array(v, pa.binary()) for k, v in values.items()}})

    fields = ", ".join(f"{name} binary" for name in kneser_ney.Model._fields)
    built = counts.groupBy("lang").applyInArrow(build, f"lang string, {fields}").collect()
    kinds = {"grams": np.int64}
    return {
        row["lang"]: kneser_ney.Model(*(np.frombuffer(row[f], kinds.get(f, np.float64)) for f in kneser_ney.Model._fields))
        for row in built
    }


def measure_documents(documents: DataFrame) -> DataFrame:
    """doc_id, lang, the counts of `text_features`, and log10 perplexity per character.

    The last is null for texts of fewer than four characters.
    """
    models = documents.sparkSession.sparkContext.broadcast(language_models(count_grams(documents)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sums, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for first, data, bounds in text_groups(batch["text"]):
                grams, offsets = kneser_ney.text_grams(data, bounds)
                rows = slice(first, first + len(bounds) - 1)
                sizes[rows] = np.diff(offsets)
                owner = np.repeat(langs[rows], np.diff(offsets)) if len(set(langs[rows])) > 1 else None
                chance = np.zeros(len(grams))
                for lang in set(langs[rows]):
                    own = slice(None) if owner is None else owner == lang
                    chance[own] = kneser_ney.log_chance(models.value[lang], grams[own]) if lang in models.value else 0
                sums[rows] = _by_text(chance, offsets)
            with np.errstate(invalid="ignore"):
                surprise = pa.array(-sums / sizes, mask=sizes == 0)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "lang": batch["lang"], **text_features(batch["text"]), "log_perplexity": surprise}
            )

    counts = ", ".join(f"{name} long" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    columns = "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text"
    return documents.select(*columns).mapInArrow(measure, f"doc_id long, lang string, {counts}, log_perplexity double")


def judge_documents(documents: DataFrame) -> DataFrame:
    """The measures of each document, its language's perplexity band, base_failed and kept."""
    path = fresh_dir(documents.sparkSession, "document-measures")
    measure_documents(documents).write.parquet(path)
    measured = documents.sparkSession.read.parquet(path)
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    measured = measured.withColumn("base_failed", too_short | repetitive)
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 1000)
    bands = measured.filter(~F.col("base_failed")).groupBy("lang").agg(quartiles.alias("q"))
    bands = bands.select(
        "lang",
        (F.col("q")[1] - BAND * (F.col("q")[1] - F.col("q")[0])).alias("lowest"),
        (F.col("q")[1] + BAND * (F.col("q")[2] - F.col("q")[1])).alias("highest"),
    )
    slack = SHORT_TEXT_SLACK / F.sqrt(F.greatest(F.col("word_chars"), F.lit(1)))
    usual = F.col("log_perplexity").between(F.col("lowest") - slack, F.col("highest") + slack)
    return measured.join(bands, "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
