"""Reports that write and read back stored tables: loads, snapshots, text outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import timestamp_lit
from basketlens.jobs.landing import ingest_csv_transactions
from basketlens.operators import rfm as rfm_ops
from basketlens.plans.dashboard import SalesDashboard
from basketlens.plans.loading import load_transactions, read_transactions
from basketlens.plans.profile_update import ProfileStore
from basketlens.plans.snapshot import RfmSnapshot
from basketlens.session import ensure_utc, run_dir
from basketlens.sinks.documents import rating_document
from basketlens.sources.tables import read_purchases, read_table
from basketlens.streaming.ratings import rating_line

SNAPSHOT_CUTOFF = "2020-07-01 00:00:00"


def load_transactions_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed training JSON files into the typed table; a second run adds nothing."""
    ensure_utc(spark)
    where = root or run_dir(spark, "transactions-table")
    lines = read_table(spark, tables_dir, "landed_lines")
    load_transactions(spark, lines, where)
    load_transactions(spark, lines, where)
    return read_transactions(spark, where)


def rfm_snapshot_merge(spark: SparkSession, tables_dir: str, cutoff: str = SNAPSHOT_CUTOFF,
                       as_of: str = rfm_ops.DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Snapshot of sales received before ``cutoff``, upserted with those received since."""
    ensure_utc(spark)
    sales = read_purchases(spark, tables_dir, extra=["received_at"])
    before = F.col("received_at") < timestamp_lit(cutoff)
    snap = RfmSnapshot(spark, root or run_dir(spark, "rfm-snapshot"))
    snap.create(sales.where(before), f"received-before-{cutoff}")
    increment = f"received-from-{cutoff}"
    snap.upsert(sales.where(~before), increment)
    snap.upsert(sales.where(~before), increment)
    prof = snap.profiles(as_of)
    return prof.select("customer_id", "last_ts", "frequency", "monetary", "recency")


def update_customer_profiles(spark: SparkSession, tables_dir: str, root: str | None = None, last_run: str = SNAPSHOT_CUTOFF,
                             as_of: str = rfm_ops.DEFAULT_AS_OF) -> DataFrame:
    """Profiles and new segments of the customers in files landed since ``last_run``, when the stored profiles were built."""
    from basketlens.jobs.segments import saved_segment_model

    lines, model = read_table(spark, tables_dir, "landed_lines"), saved_segment_model(spark, tables_dir)
    store = ProfileStore(spark, root or run_dir(spark, "customer-profiles"))
    store.update(lines, model, last_run, landed_before=last_run)
    return store.update(lines, model, as_of, index_sink={"transport": "file", "path": run_dir(spark, "segment-index")})


def sales_dashboard(spark: SparkSession, tables_dir: str, root: str | None = None, last_run: str = SNAPSHOT_CUTOFF) -> DataFrame:
    """Sales figures of every day, month and year, kept up to date in two runs: sales received before ``last_run``, then the others."""
    sales = read_purchases(spark, tables_dir, extra=["received_at"])
    before = F.col("received_at") < timestamp_lit(last_run)
    board = SalesDashboard(spark, root or run_dir(spark, "sales-dashboard"))
    index = {"transport": "file", "path": run_dir(spark, "dashboard-index")}
    board.add(sales.where(before), f"before {last_run}", index)
    board.add(sales.where(~before), f"from {last_run}", index)
    return board.figures()


def _scored_live_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from basketlens.operators.factors import score_pairs

    lines = ingest_csv_transactions(spark, tables_dir).select("customer_id", "sku")
    cf = read_table(spark, tables_dir, "customer_factors")
    pf = read_table(spark, tables_dir, "product_factors")
    return score_pairs(lines, cf, pf)


def rating_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored live sale as a compact JSON document with string values."""
    scored = _scored_live_lines(spark, tables_dir)
    return scored.select(
        "customer_id", "sku", "rating",
        rating_document(F.col("customer_id"), F.col("sku"), F.col("rating")).alias("doc"),
    )


def prediction_file_sink(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write ``Rating(c,s,r)`` lines of the scored live sales to a folder and read them back."""
    where = output or run_dir(spark, "rating-predictions")
    scored = _scored_live_lines(spark, tables_dir)
    write_rating_lines(scored, where)
    return read_rating_text(spark, where)


def write_rating_lines(scored: DataFrame, output: str | None) -> None:
    """Text output of scored pairs; nothing is written without an output path."""
    if not output:
        return
    scored.select(rating_line(F.col("customer_id"), F.col("sku"), F.col("rating")).alias("value")).write.text(output)


def read_rating_text(spark: SparkSession, output: str) -> DataFrame:
    pattern = r"^Rating\((-?[0-9]+),(-?[0-9]+),(.*)\)$"
    raw = spark.read.text(output)
    return raw.select(
        "value",
        F.regexp_extract("value", pattern, 1).cast("bigint").alias("customer_id"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("sku"),
        F.regexp_extract("value", pattern, 3).cast("double").alias("rating"),
    )
