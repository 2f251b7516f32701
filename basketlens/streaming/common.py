"""Pieces shared by the streaming queries.

Sink pattern: ``foreachBatch`` writes each micro-batch's output to a fresh
attempt folder ``<table>/batch_id=<n>/attempt=<id>`` and then adds a commit
marker ``<table>/_commits/batch-<n>.txt`` naming that attempt.  Readers see
committed attempts only, so the partial output of an attempt that failed is
ignored, and a batch that is replayed after it was committed writes nothing
again.  Outputs stay exactly-once although ``foreachBatch`` itself is
at-least-once, and nothing is overwritten or removed.  Keyed tables
("upserts") use the same folders: every batch adds the current value of the
keys it changed, and a reader keeps the row of the latest batch per key.  Every
``COMPACT_EVERY`` batches the current rows are also written to
``<table>/_compact``, so a reader touches those and the few batches since.
"""

from __future__ import annotations

import json
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.session import exists, list_names, read_text_file, write_text_file

#: Files count as new whatever their date; by default those a week older than the newest are passed over.
ANY_AGE = "36500d"
#: Batches of a keyed table from one compaction to the next.
COMPACT_EVERY = 50


def _marker(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/_commits/batch-{batch_id}.txt"


def batch_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    return exists(spark, _marker(table, batch_id))


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows once; a replay of a committed batch writes nothing."""
    spark = df.sparkSession
    if batch_committed(spark, table, batch_id):
        return
    attempt = uuid.uuid4().hex
    df.write.format(fmt).save(f"{table.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")
    write_text_file(spark, _marker(table, batch_id), attempt)


def read_batches(spark: SparkSession, table: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Committed rows written by :func:`write_batch`, with a ``batch_id`` column."""
    reader = spark.read.format(fmt).option("basePath", table)
    if schema:
        reader = reader.schema(schema + ", batch_id int, attempt string")
    rows = reader.load(table)
    commits = spark.read.text(f"{table.rstrip('/')}/_commits").select(
        F.regexp_extract(F.input_file_name(), r"batch-([0-9]+)\.txt$", 1).cast("int").alias("batch_id"),
        F.trim("value").alias("attempt"),
    )
    return rows.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for every key of a keyed table.

    ``max_by`` is combined map-side, so a key updated in every batch (the
    guest account) never gathers all its versions in one task.
    """
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _batches(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed batches."""
    names = list_names(spark, f"{table}/_commits")
    return sorted(int(n.removeprefix("batch-").removesuffix(".txt")) for n in names if n.startswith("batch-"))


def _read_chosen(spark: SparkSession, table: str, batches: list[int]) -> DataFrame:
    """Rows of some committed batches, without a look at the folders of the others."""
    folders = [f"{table}/batch_id={b}/attempt={read_text_file(spark, _marker(table, b)).strip()}" for b in batches]
    return spark.read.option("basePath", table).parquet(*folders).drop("attempt")


def write_keyed_batch(df: DataFrame, table: str, keys: list[str], batch_id: int) -> None:
    """:func:`write_batch` for a keyed table, with a compaction when one is due."""
    write_batch(df, table, batch_id)
    compact = f"{table.rstrip('/')}/_compact"
    if (batch_id + 1) % COMPACT_EVERY == 0 and not batch_committed(df.sparkSession, compact, batch_id):
        write_batch(read_keyed(df.sparkSession, table, keys), compact, batch_id)


def read_keyed(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Current rows of a keyed table: the last compaction and the batches since."""
    table = table.rstrip("/")
    compacted = _batches(spark, f"{table}/_compact")[-1:]
    since = [b for b in _batches(spark, table) if not compacted or b > compacted[0]]
    if not compacted:
        return latest_per_key(_read_chosen(spark, table, since), keys)
    rows = _read_chosen(spark, f"{table}/_compact", compacted)
    return latest_per_key(rows.unionByName(_read_chosen(spark, table, since)), keys) if since else rows.drop("batch_id")


def batch_write_time(spark: SparkSession, table: str, batch_id: int, fixed: str | None = None) -> str:
    """The write time of a micro-batch, recorded once so a replay routes to the same day.

    ``fixed`` overrides the clock (tests and backfills).
    """
    if fixed:
        return fixed
    path = f"{table.rstrip('/')}/_write_times/batch-{batch_id}.json"
    now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    write_text_file(spark, path, json.dumps({"write_time": now}))
    return json.loads(read_text_file(spark, path))["write_time"]


def run_batches(query: StreamingQuery, batches: int, timeout_s: float = 600.0) -> None:
    """Let a running query complete ``batches`` micro-batches, then stop it.

    The stop does not wait for a gap between micro-batches, of which a busy
    stream has none.  The next one may have begun: if it is cut off, a restart
    replays it and its partial output is never read (see :func:`write_batch`).
    """
    deadline = time.time() + timeout_s
    done: set[int] = set()  # recentProgress forgets all but the last 100 reports
    while time.time() < deadline and query.isActive:
        done |= {p["batchId"] for p in query.recentProgress}
        if len(done) >= batches:
            break
        time.sleep(0.05)
    query.stop()
