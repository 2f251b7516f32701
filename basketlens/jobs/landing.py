"""Reports over the landing bucket's text lines.

The ``landed_lines`` table holds one row per line of every landed file
(``path, value, modified_at``); :func:`basketlens.sources.landing.read_landed_files`
produces the same shape straight from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.ratings import implicit_ratings as ratings_of
from basketlens.operators.ratings import split_ratings
from basketlens.session import ensure_utc, spread
from basketlens.sources import landing
from basketlens.functions.columns import parse_basic_iso
from basketlens.sources.formats import (
    whole_object,
    columns_by_format,
    enforce,
    json_fields,
    parse_csv_transactions,
    parse_json_transactions,
    parse_lines,
    parse_rating_lines,
)
from basketlens.sources.tables import read_table

TXN_COLUMNS = ["customer_id", "sku", "quantity", "ts", "unit_price", "path"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spread(read_table(spark, tables_dir, "landed_lines"))


def scan_task_files(spark: SparkSession, tables_dir: str, task: str = "KMeans", phase: str = "Training") -> DataFrame:
    """Files of one task folder with their line counts."""
    return landing.task_files(_lines(spark, tables_dir), task, phase)


def union_task_lines(spark: SparkSession, tables_dir: str, task: str = "KMeans", phase: str = "Training") -> DataFrame:
    """All lines of one task folder, repeats and empty lines kept."""
    return landing.task_lines(_lines(spark, tables_dir), task, phase).select("path", "value")


def ingest_json_transactions(
    spark: SparkSession, tables_dir: str, task: str = "KMeans", phase: str = "Training"
) -> DataFrame:
    """Typed transactions of the valid JSON lines of a task folder."""
    lines = union_task_lines(spark, tables_dir, task, phase)
    return parse_json_transactions(lines).where("valid").select(*TXN_COLUMNS)


def ingest_csv_transactions(
    spark: SparkSession, tables_dir: str, task: str = "Recommendations", phase: str = "Process"
) -> DataFrame:
    """Typed transactions of the valid comma-separated live lines."""
    lines = union_task_lines(spark, tables_dir, task, phase)
    return parse_csv_transactions(lines).where("valid").select(*TXN_COLUMNS)


def ingest_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(customer, product, quantity) of the valid recommender training lines."""
    lines = union_task_lines(spark, tables_dir, "Recommendations", "Training")
    return parse_rating_lines(lines).where("valid").select("customer_id", "sku", "quantity")


def validate_transactions(
    spark: SparkSession, tables_dir: str, task: str = "KMeans", phase: str = "Training"
) -> DataFrame:
    """Every line of a task folder with its validity and the reason it fails.

    Loads act on this with :func:`basketlens.sources.formats.enforce`: fail on
    the first bad line by default, or quarantine bad lines and continue.
    """
    lines = union_task_lines(spark, tables_dir, task, phase)
    parsed = parse_lines(lines, landing.folder_format(task, phase))
    return parsed.select("path", "value", "valid", "reason")


def checked_transactions(
    spark: SparkSession, tables_dir: str, task: str = "KMeans", phase: str = "Training",
    on_error: str = "fail", rejects_path: str | None = None,
) -> DataFrame:
    """Valid parsed lines of a task folder; bad lines fail the job or go to ``rejects_path``."""
    lines = union_task_lines(spark, tables_dir, task, phase)
    return enforce(parse_lines(lines, landing.folder_format(task, phase)), on_error, rejects_path)


def normalize_timestamps(spark: SparkSession, tables_dir: str, task: str = "KMeans", phase: str = "Training") -> DataFrame:
    """UTC instant of the date text of every JSON object line with a string date."""
    lines = union_task_lines(spark, tables_dir, task, phase)
    found = whole_object(F.col("value"), T.StructType([T.StructField("date", T.VariantType())]))["date"]
    date = F.try_variant_get(found, "$", "string")
    return lines.where(F.schema_of_variant(found) == "STRING").select(
        date.alias("date_text"), parse_basic_iso(date).alias("ts")
    )


def ingest_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file of the six task folders: line counts and sale-time span.

    Each line is parsed by its folder's format in one pass over the lines.
    """
    lines = _lines(spark, tables_dir)
    task, phase = landing.task_and_phase(F.col("path"))
    tagged = lines.select("path", "value", "modified_at", task.alias("task"), phase.alias("phase"))
    tagged = tagged.where(F.col("task").isNotNull())
    fmt = F.when(F.col("task") == "Recommendations", F.when(F.col("phase") == "Training", "ratings").otherwise("csv"))
    tagged = tagged.withColumn("fmt", fmt.otherwise("json"))
    tagged = tagged.withColumn("parsed", json_fields(F.when(F.col("fmt") == "json", F.col("value"))))
    cols = columns_by_format(F.col("fmt"), F.col("value"), F.col("parsed"))
    parsed = tagged.select(
        "task", "phase", "path", "modified_at", cols["valid"].alias("valid"), cols["ts"].alias("ts")
    )
    return parsed.groupBy("task", "phase", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("rejected_lines"),
        F.min(F.when(F.col("valid"), F.col("ts"))).alias("min_ts"),
        F.max(F.when(F.col("valid"), F.col("ts"))).alias("max_ts"),
        F.max("modified_at").alias("modified_at"),
    )


def implicit_ratings(spark: SparkSession, tables_dir: str, rating: str = "quantity") -> DataFrame:
    """One implicit rating per (customer, product): total quantity bought."""
    return ratings_of(ingest_rating_lines(spark, tables_dir), rating=rating)


def ratings_split(spark: SparkSession, tables_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Implicit ratings with a reproducible 'test' / 'train' side per pair."""
    return split_ratings(implicit_ratings(spark, tables_dir), seed=seed, test_share=test_share)
