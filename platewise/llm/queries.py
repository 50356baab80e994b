"""The corpus operators over a folder of tables, one result row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (
    bpe, exact_dedup, html_content, language_id, line_dedup, lm_scoring, near_dedup, quality, source_mix, web_archives,
)
from platewise.sources.tables import read_table
from platewise.storage import fresh_dir

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_spec(folder: str | None = None) -> str:
    return bpe.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text they decode to."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", bpe.round_trip("text", tokenizer_spec()).alias("found"))
    return documents.select(
        "doc_id",
        (F.octet_length("found.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.token_ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the copy of their text that stays.

    The table is taken as two deliveries: a snapshot of one half, then the other half as the batch
    that is held against it.
    """
    identities = exact_dedup.text_identities(read_table(spark, tables_dir, "documents"))
    path = fresh_dir(spark, "text-identities")
    identities.withColumn("delivery", F.pmod(F.xxhash64("doc_id"), F.lit(2))).write.parquet(path)
    identities = spark.read.parquet(path)
    first, second = (exact_dedup.distinct_texts(identities.filter(F.col("delivery") == n)) for n in (0, 1))
    texts = exact_dedup.merge_batch(second, [exact_dedup.write_snapshot(first)])
    return exact_dedup.mark_copies(identities, texts).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the words that the training mix takes from them, and where it uses them."""
    path = fresh_dir(spark, "document-sizes")
    documents = read_table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", "source", "text", source_mix.word_count("text").alias("size"))
    level = source_mix.reading_level("text", F.col("size")).alias("level")
    sized.select("doc_id", "source", "size", level).write.parquet(path)
    return source_mix.mix_sources(spark.read.parquet(path)).select(
        "row.doc_id", "row.size", "source_size", "target", "taken", "positions"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by a model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = read_table(spark, tables_dir, "documents")
    scores = lm_scoring.score_documents(documents.select("doc_id", "text", (~held_out).alias("learn")))
    return scores.withColumn("held_out", held_out)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their quality measures and whether they are worth keeping."""
    return quality.judge_documents(read_table(spark, tables_dir, "documents")).drop("lang")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of all documents; a quarter of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    tagger = language_id.fit_languages(documents.filter(~held_out))
    return language_id.identify(documents.select("doc_id", "text"), tagger).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of near-duplicates they belong to, and whether they stay."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all web pages."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    text = html_content.article_text("html", html_content.fit_classifier(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents after repeated lines were taken out, with the numbers of those lines."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages, packed into web archives and read back: size and digest, and which page holds the content."""
    html = F.coalesce("html", F.lit(""))
    pages = web_archives.mark_revisits(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), "page_id", html)
    named = pages.select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.col("url").alias("uri"),
        html.cast("binary").alias("payload"),
        F.concat(F.lit("urn:page:"), "refers_to").alias("refers_to"),
    )
    records = web_archives.read_archives(web_archives.write_archives(named, fresh_dir(spark, "web-archives")))

    def page(record: str) -> Column:
        return F.substring_index(record, ":", -1).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "content_length").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
