"""Corpus jobs: each reads the tables of one folder and returns a table, one row per document unless said otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (
    decontamination,
    importance,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    source_audit,
    toxicity,
    url_filters,
    web_archive,
)
from basketlens.session import materialize

#: Rules for web addresses: (host, path, verdict).
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> F.Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(materialize(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text figures of each document, and whether the quality rules keep it."""
    return quality_rules.quality_rules(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id").drop("version", "removed")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address rules allow or block each page; one row per page."""
    rules = spark.createDataFrame([(h, p, v) for h, p, v in URL_RULES], "host string, path string, verdict string")
    return url_filters.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 7) == 2
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        F.col("id").alias("doc_id"), (_fold("id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists the records that are read back; one row per page."""
    pages = _table(spark, tables_dir, "pages")
    archives = web_archive.write_archives(pages, web_archive.archive_folder(pages))
    records = web_archive.read_archives(archives.repartition(spark.sparkContext.defaultParallelism), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by a classifier that learns from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").filter(_fold("doc_id", 3) != 1)
    scores = quality_classifier.score_quality(docs, quality_classifier.train(docs, labels))
    return scores.select(F.col("id").alias("doc_id"), (_fold("id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85%; the smallest id of each is kept."""
    groups = near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), threshold=0.85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items; one row per document and item."""
    found = decontamination.benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the typical words of each."""
    return source_audit.audit_sources(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a lexicon learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").filter(_fold("doc_id", 4) != 2)
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scores.select(F.col("id").alias("doc_id"), (_fold("id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by their likeness to the benchmark's texts; one row per document."""
    drawn = importance.draw_like_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return drawn.withColumnRenamed("id", "doc_id")
