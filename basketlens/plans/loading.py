"""Loading landed JSON transaction files into a typed table.

Each run compares the list of files with those loaded before (keyed by path),
reads only the new ones, parses their lines, appends valid rows partitioned by sale day and bad lines to a rejects
table, and finally records the loaded paths together with the run id in a
ledger.  Readers see a run's rows only once the ledger lists it, so a run
that fails half-way adds nothing visible and its files are simply loaded
again by the next run.

Layout below ``root``:

* ``transactions/load_id=<run>/sale_date=<day>/`` - typed rows,
* ``rejects/load_id=<run>/`` - path, value, reason,
* ``loaded/load_id=<run>/`` - the paths each committed run loaded.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import exists, materialize, qualify
from basketlens.sources.formats import parse_json_transactions
from basketlens.sources.landing import DEFAULT_BUCKET, in_folder, list_landed_files, read_listed_files

TABLE_COLUMNS = ["task", "path", "customer_id", "sku", "quantity", "ts", "unit_price", "sale_date"]
#: New files whose paths are sent to all executors, at most.
BROADCAST_FILES = 100_000
FOLDERS = (("KMeans", "Training"), ("Churn", "Training"))


def _not_loaded(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Files whose path no committed run has loaded."""
    ledger = f"{root}/loaded"
    return files.join(spark.read.parquet(ledger).select("path").distinct(), "path", "left_anti") if exists(spark, ledger) else files


def load_landed_files(spark: SparkSession, bucket: str, root: str) -> dict:
    """Load the new files of the training folders in storage; old ones are listed but not opened."""
    files = [list_landed_files(spark, bucket, task, phase) for task, phase in FOLDERS]
    fresh = _not_loaded(spark, reduce(DataFrame.unionByName, files), root.rstrip("/"))
    lines = read_listed_files(spark, [r["location"] for r in fresh.select("location").toLocalIterator()])
    return load_transactions(spark, lines, root, qualify(spark, bucket))


def load_transactions(spark: SparkSession, lines: DataFrame, root: str, bucket: str = DEFAULT_BUCKET) -> dict:
    """Load the lines of files in the training folders not loaded yet; returns counts of this run.

    Only the paths are read to find these files; without any, the run ends there.
    """
    root = root.rstrip("/")
    task = F.lit(None).cast("string")
    for t, p in FOLDERS:
        task = F.when(in_folder(F.col("path"), t, p, bucket), F.lit(t)).otherwise(task)
    fresh = materialize(_not_loaded(spark, lines.select("path").distinct().where(task.isNotNull()), root))
    n = fresh.count()
    if not n:
        return {"lines": 0, "valid_lines": 0, "files": 0, "load_id": None}
    fresh = F.broadcast(fresh) if n <= BROADCAST_FILES else fresh
    candidates = lines.select("path", "value", task.alias("task")).join(fresh, "path", "left_semi")
    parsed = parse_json_transactions(candidates).persist()
    try:
        run = uuid.uuid4().hex
        good = parsed.where("valid").select(
            "task", "path", "customer_id", "sku", "quantity", "ts", "unit_price",
            F.to_date("ts").alias("sale_date"),
        )
        # Rebalancing by day keeps few files per day; adaptive execution
        # splits a day that holds a large share of the rows over many tasks.
        good.hint("rebalance", "sale_date").write.mode("append").partitionBy("sale_date").parquet(
            f"{root}/transactions/load_id={run}"
        )
        bad = parsed.where(~F.col("valid")).select("path", "value", "reason")
        bad.write.mode("append").parquet(f"{root}/rejects/load_id={run}")
        files = parsed.select("path").distinct()
        counts = parsed.agg(
            F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid_lines"),
            F.countDistinct("path").alias("files"),
        ).collect()[0].asDict()
        # The ledger entry commits the run.
        files.write.mode("append").parquet(f"{root}/loaded/load_id={run}")
    finally:
        parsed.unpersist()
    counts["load_id"] = run
    return counts


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rows of committed runs only."""
    root = root.rstrip("/")
    if not exists(spark, f"{root}/transactions"):
        return spark.createDataFrame([], "task string, path string, customer_id bigint, sku bigint, quantity int, "
                                         "ts timestamp, unit_price double, sale_date date")
    rows = spark.read.option("basePath", f"{root}/transactions").parquet(f"{root}/transactions")
    committed = spark.read.parquet(f"{root}/loaded").select("load_id").distinct()
    return rows.join(committed, "load_id", "left_semi").select(*TABLE_COLUMNS)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    root = root.rstrip("/")
    rows = spark.read.parquet(f"{root}/rejects")
    committed = spark.read.parquet(f"{root}/loaded").select("load_id").distinct()
    return rows.join(committed, "load_id", "left_semi").select("path", "value", "reason")
