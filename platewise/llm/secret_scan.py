"""Finds secrets in texts and drops false positives with a random forest.

Candidates are all long runs of letters, digits and + / _ - in a word: twelve characters or more with
a digit, or twenty without. The forest judges each one by its length, its changes between kinds of
characters, how much of it consists of letter groups that ordinary words have, its document's path
and the words around it. It learns from findings that people or a trusted rule have labelled.

Everything runs as DataFrame expressions. Null and empty texts have no candidates; a null path
tells nothing. Without labelled findings of both kinds, every candidate is reported.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.storage import fresh_dir

MAX_LABELLED = 20_000
"""The forest is fitted on at most so many different secrets, and as many false positives, picked by a hash of their text."""

RUN = r"([A-Za-z0-9+/_\-]{12,})"
SECRET_WORDS = r"(?i)(passw|pwd|secret|token|api.?key|auth|credential|bearer|private|access.?key|login)"
HARMLESS_WORDS = r"(?i)(sha|commit|uuid|checksum|digest|example|sample|version|isbn|order|invoice|card|phone|serial)"
HARMLESS_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?/|\.lock|\.min\.)"
CONTEXT_WORDS = 2
CONTEXT_CHARACTERS = 100
"""Of a longer word around a candidate, only the nearest characters are kept, as it comes with every candidate."""

FEATURES = [
    "length", "changes", "digits", "capitals", "hex_only", "letters_known", "path_harmless", "path_depth",
    "near_secret", "near_harmless", "assigned",
]


def find_candidates(documents: DataFrame) -> DataFrame:
    """doc_id, path, word (its number in the text), candidate, ahead, before and after.

    `documents` has doc_id, text and path. `ahead` is what stands before the candidate in its word,
    from the previous run on; `before` and `after` hold up to two words on either side. A run that
    comes several times in a word is a candidate each time.
    """
    words = F.split("text", r"[\x20\x09-\x0D]+")
    candidate = lambda word: (F.length(word) >= 12) & (word.rlike(r"[0-9]") | (F.length(word) >= 20)) & word.rlike(RUN)
    numbers = F.filter(F.transform("words", lambda word, i: F.when(candidate(word), i)), lambda i: i.isNotNull())
    split = documents.select("doc_id", "path", words.alias("words")).withColumn("word", F.explode(numbers))
    first = F.greatest(F.col("word") - CONTEXT_WORDS, F.lit(0))
    nearest = lambda side, words: F.transform(words, lambda word: side(word, F.lit(CONTEXT_CHARACTERS)))
    found = split.select(
        "doc_id", "path", "word", F.get("words", F.col("word")).alias("own"),
        nearest(F.right, F.slice("words", first + 1, F.col("word") - first)).alias("before"),
        nearest(F.left, F.slice("words", F.col("word") + 2, F.lit(CONTEXT_WORDS))).alias("after"),
    )
    runs = F.regexp_extract_all("own", F.lit(RUN), F.lit(1))
    # The text between runs: one piece before each, and one after the last, which has no run of its own.
    pieces = F.arrays_zip(
        runs.alias("run"), F.concat(F.array(F.lit("")), runs).alias("previous"), F.split("own", RUN, -1).alias("between")
    )
    found = found.withColumn("piece", F.explode(pieces)).select(
        "doc_id", "path", "word", F.col("piece.run").alias("candidate"),
        F.concat("piece.previous", "piece.between").alias("ahead"), "before", "after",
    )
    return found.filter(F.col("candidate").rlike(r"[0-9]") | (F.length("candidate") >= 20))


def _letter_groups(text: Column) -> Column:
    """All groups of three neighbouring letters, in lower case."""
    letters = F.lower(text)
    starts = F.sequence(F.lit(1), F.greatest(F.length(letters) - 2, F.lit(1)))
    return F.filter(F.transform(starts, lambda i: F.substr(letters, i, F.lit(3))), lambda g: g.rlike(r"^\p{L}{3}$"))


def known_letter_groups(candidates: DataFrame) -> DataFrame:
    """Letter groups that occur in the ordinary words around candidates: one column, `group`."""
    words = candidates.select(F.explode(F.concat("before", "after")).alias("word")).filter(~F.col("word").rlike(r"\d"))
    counted = words.groupBy("word").count()
    groups = counted.select(F.explode(F.array_distinct(_letter_groups(F.col("word")))).alias("group"), "count")
    return groups.groupBy("group").agg(F.sum("count").alias("n")).filter("n > 1").select("group")


def add_features(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """The candidates with the columns FEATURES."""
    groups = candidates.select("candidate").distinct().withColumn("group", F.explode(_letter_groups(F.col("candidate"))))
    covered = groups.join(known, "group").groupBy("candidate").agg(F.count("*").alias("covered"))
    length = F.length("candidate")
    count = lambda pattern: F.regexp_count("candidate", F.lit(pattern)).cast("double")
    left = F.concat_ws(" ", F.concat("before", F.array("ahead")))
    around = F.concat_ws(" ", left, F.concat_ws(" ", "after"))
    path = F.coalesce("path", F.lit(""))
    borders = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    changes = F.length(F.regexp_replace("candidate", borders, " ")) - length
    flag = lambda condition: condition.cast("double")
    return candidates.join(covered, "candidate", "left").withColumns({
        "length": length.cast("double"),
        "changes": changes / length,
        "digits": count("[0-9]") / length,
        "capitals": count("[A-Z]") / length,
        "hex_only": flag(F.col("candidate").rlike("^[0-9a-f]+$")),
        "letters_known": F.coalesce("covered", F.lit(0)) / length,
        "path_harmless": flag(path.rlike(HARMLESS_PATHS)),
        "path_depth": (F.size(F.split(path, "/")) - 1).cast("double"),
        "near_secret": flag(left.rlike(SECRET_WORDS)),
        "near_harmless": flag(around.rlike(HARMLESS_WORDS)),
        "assigned": flag(left.rlike(r"[=:]\s*[\"']?$")),
    }).drop("covered")


def scan_secrets(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every candidate of the documents with `score`, the forest's vote for a secret, and `is_secret`.

    `documents` has doc_id, text and path; `labelled` has doc_id, word, candidate and is_secret for
    findings in these documents.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "secret-candidates")
    find_candidates(documents).write.parquet(path)
    candidates = spark.read.parquet(path)
    described = add_features(candidates, known_letter_groups(candidates))
    described.write.parquet(f"{path}-features")
    described = spark.read.parquet(f"{path}-features")
    key = ["doc_id", "word", "candidate"]
    labels = labelled.filter("is_secret is not null").groupBy(*key).agg(F.max("is_secret").cast("double").alias("label"))
    different = described.join(labels, key).groupBy("candidate", "label").agg(F.min(F.struct(*FEATURES)).alias("features"))
    different.write.parquet(f"{path}-examples")
    different = spark.read.parquet(f"{path}-examples").select("candidate", "label", "features.*")
    pick = lambda label: different.filter(F.col("label") == label).orderBy(F.xxhash64("candidate"), "candidate").limit(MAX_LABELLED)
    examples = pick(0.0).unionByName(pick(1.0))
    result = ["doc_id", "path", "word", "candidate", "score", "is_secret"]
    if examples.select("label").distinct().count() < 2:
        return described.withColumns({"score": F.lit(1.0), "is_secret": F.lit(True)}).select(*result)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=1).fit(vectors.transform(examples))
    judged = forest.transform(vectors.transform(described)).withColumn("score", vector_to_array("probability")[1])
    return judged.withColumn("is_secret", F.col("score") >= 0.5).select(*result)
