"""The corpus operators applied to a folder of Parquet tables, as ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import (
    decontamination,
    language,
    license_scan,
    mixing,
    near_duplicates,
    piece_encoding,
    quality_classifier,
    quality_rules,
    sharding,
    warc,
)
from clickwise.storage import fresh_dir

SHARDS = 24


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its class of near duplicates."""
    docs = _read(spark, base_dir, "documents")
    return near_duplicates.duplicate_classes(docs).select("doc_id", "class_id", "class_size")


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the counts behind the quality rules and whether it is kept."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    first = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    judged = quality_rules.apply_rules(docs).drop("text")
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its language, learned from two thirds of the documents."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1)
    network = language.train(docs.where("not held_out"))
    return language.identify(docs, network).select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page, its record in an archive that this query writes and reads back."""
    path = fresh_dir(spark, "archive")
    warc.write_archive(_read(spark, base_dir, "pages"), path)
    pages = warc.read_pages(spark, path).select(
        "page_id",
        "record_type",
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(F.col("payload")).alias("payload_digest"),
    )
    stored = fresh_dir(spark, "archived-pages")
    pages.write.parquet(stored)
    pages = spark.read.parquet(stored)
    responses = pages.where("record_type = 'response' and page_id is not null").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest")
    )
    return pages.join(responses.distinct(), "refers_to", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the probability that it is good, and whether it is kept."""
    scored = quality_classifier.score_documents(_read(spark, base_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= quality_classifier.ACCEPT).alias("kept"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words stand in passages of benchmark items, and in how many items."""
    found = decontamination.find_contamination(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the licences it names and where."""
    return license_scan.scan_licenses(_read(spark, base_dir, "documents"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its shard and its slot there, with a checksum of the text as written."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    return sharding.shard_documents(docs, SHARDS).select(
        "doc_id",
        sharding.stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def weighted_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words a mix by source weights takes."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(mixing.drawing_columns(docs).drop("text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source", "times"
    )


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the number and a checksum of its piece ids, and a checksum of the text that they decode to."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    return piece_encoding.encode_texts(docs, piece_encoding.read_model(), check=True).select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
