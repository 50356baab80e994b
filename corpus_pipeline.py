"""Turn raw documents into tokenised training data, one written stage after another.

Each stage is a function (spark, docs, tables folder) -> DataFrame. `run` applies them in order;
what a stage returns is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import bpe, language_id, line_dedup, near_dedup, source_mix
from platewise.llm.queries import tokenizer_spec
from platewise.sources.tables import read_table
from platewise.storage import fresh_dir

LEAST_SHARE = 0.5
"""A document stays if this share of its words, or more, is in one language."""


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that have no letters, or no language for at least half of their words.

    If no document has a language to learn from, all those with letters stay."""
    tagger = language_id.fit_languages(docs)
    if tagger.labels == [language_id.UNKNOWN]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = docs.select(F.struct(*docs.columns).alias("document"), language_id.language(F.col("text"), tagger).alias("judged"))
    return judged.filter((F.col("judged.lang") != language_id.UNKNOWN) & (F.col("judged.score") >= LEAST_SHARE)).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out that repeat, exactly or nearly, what another line says."""
    others = F.struct(*[name for name in docs.columns if name not in ("doc_id", "text")]).alias("others")
    cleaned = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others)).select("doc_id", "text", "others.*")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = near_dedup.near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix in training order: a document stands in it as often as the mix uses it."""
    sized = docs.select("doc_id", "source", source_mix.word_count("text").alias("size"), F.struct(*docs.columns).alias("document"))
    level = source_mix.reading_level("document.text", F.col("size"))
    return source_mix.training_order(source_mix.mix_sources(sized.withColumn("level", level))).select("row.document.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their BPE token ids."""
    return bpe.encode_documents(docs, tokenizer_spec())


STAGES = [
    ("identify_language", identify_language),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage over the documents table and return the last one's result."""
    root = fresh_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}-{name}")
        docs = spark.read.parquet(f"{root}/{number}-{name}")
    return docs
