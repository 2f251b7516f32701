"""Preparation of a training corpus, stage by stage.

Each stage takes the documents that its predecessor kept and returns those that
it keeps; the last one returns the mix.  ``run`` writes every stage's result to
the shared folder and reads it again, so a failure repeats one stage at most.

Ids may repeat or be null: a document is known by its id and text together, so
what one of them does never removes another.  Columns beyond id, text, source
and length are passed on unread.  An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import decontamination, mixing, near_duplicates, quality_classifier, quality_rules
from basketlens.session import materialize, run_dir

#: Benchmark items of fewer words stand in many texts by chance, so they remove none.
LEAST_ITEM_WORDS = 8


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc, key): each row as one value, so that no column's name matters, and a hash of id and text that only repeated rows share."""
    return docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", F.lit(0), "text").alias("key"))


def _small(keys: DataFrame) -> DataFrame:
    """Distinct keys, to be sent to all executors unless there are very many; only then are texts shuffled."""
    keys = materialize(keys.toDF("key").distinct())
    return F.broadcast(keys) if keys.count() <= near_duplicates.BROADCAST_IDS else keys


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    field = quality_classifier.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_classifier.keep_good(docs, field)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many documents of their source share."""
    keyed = _keyed(docs)
    judged = quality_rules.quality_rules(keyed, "key", "doc.text", "doc.source").filter("kept")
    joined = keyed.join(judged.select(F.col("id").alias("key"), "removed").distinct(), "key")
    joined = joined.withColumn("text", quality_rules.without_lines(F.col("doc.text"), F.col("removed")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return joined.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; a repeated row stays once."""
    keyed = _keyed(docs)
    groups = materialize(near_duplicates.near_duplicates(keyed, "key", "doc.text", threshold=0.8))
    kept = keyed.join(_small(groups.filter("id <> component_id").select("id")), "key", "left_anti")
    repeated = _small(groups.filter("id = component_id AND n_shingles > 0").groupBy("id").count().filter("count > 1").select("id"))
    once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return kept.join(repeated, "key", "left_anti").unionByName(once).select("doc.*")


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    keyed = _keyed(docs)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.benchmark_overlaps(keyed, benchmark, "key", "doc.text", least_item_words=LEAST_ITEM_WORDS)
    return keyed.join(_small(found.select("id")), "key", "left_anti").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of all sources, a row per copy taken, numbered by ``copy``."""
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("tie"))
    mix = mixing.emit_copies(mixing.mix_sources(sized, tie_col="tie"))
    return mix.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "copy"], "copy")


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", clean_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, from the documents to the mix."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
