"""Segments that change as days pass, also for customers who merely stopped buying.

The stream keeps each customer's live sales summed by day in a keyed table.  A
customer's segment at any midnight follows from these sums, so a batch reports
anew for the customers who bought something, and once a day for all others.
Late sales correct what was reported before.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import timestamp_lit, total_value
from basketlens.operators import rfm as rfm_ops
from basketlens.operators.centroids import SegmentModel
from basketlens.plans.keyed_table import KeyedTable
from basketlens.plans.snapshot import STATE_SCHEMA, RfmSnapshot
from basketlens.session import list_names, materialize, read_text_file, write_text_file
from basketlens.sinks.bulk import write_documents
from basketlens.sinks.documents import SEGMENT_INDEX, cluster_document, daily_index, segment_document_id
from basketlens.streaming.common import batch_write_time
from basketlens.streaming.topic import valid_transactions

CHANGE_SCHEMA = "customer_id bigint, day date, previous_cluster int, cluster int, idle boolean, batch bigint"


def segment_changes(sums: DataFrame, model: SegmentModel, first: str, last: str) -> DataFrame:
    """(customer_id, day, previous_cluster, cluster, idle) of every midnight after ``first``, up to ``last``, that finds a customer in another segment.

    ``sums`` holds each customer's sales by ``day``, the first midnight that
    counts them.  ``idle`` is true if nothing was sold since the midnight before.
    """
    by_day = Window.partitionBy("customer_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last).cast("date"))
    spans = rfm_ops.running_state(sums, "day").withColumn("_until", F.least(until, F.lit(last).cast("date")))
    spans = spans.withColumn("_from", F.greatest("day", F.lit(first).cast("date"))).filter("_from <= _until")
    days = spans.withColumn("midnight", F.explode(F.sequence("_from", "_until")))
    recency = rfm_ops.unit_recency(F.col("last_ts"), F.col("midnight").cast("timestamp"))
    cluster = model.cluster_of(recency, F.col("frequency_count"), total_value(F.col("monetary_exact"), F.col("monetary_large")))
    days = days.select("customer_id", F.col("midnight").alias("day"), cluster.alias("cluster"), (F.col("midnight") > F.col("day")).alias("idle"))
    before = F.lag("cluster").over(by_day)
    return days.withColumn("previous_cluster", before).filter("cluster <> previous_cluster").select("customer_id", "day", "previous_cluster", "cluster", "idle")


def _latest(rows: DataFrame) -> DataFrame:
    """What was reported since each customer's last whole report, which a row without a day marks."""
    whole = F.max(F.when(F.col("day").isNull(), F.col("batch"))).over(Window.partitionBy("customer_id"))
    return rows.withColumn("_whole", whole).filter("_whole IS NULL OR batch >= _whole").drop("_whole")


def read_changes(table: KeyedTable) -> DataFrame:
    """All changes of segment reported so far."""
    return table.read().filter("day IS NOT NULL").drop("batch")


def changes_table(spark, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/changes", "customer_id", CHANGE_SCHEMA)


def _days_of_batch(spark, root: str, batch_id: int, until: str | None) -> tuple[str, str | None]:
    """(last midnight this batch reports, that of the batch before); written down, so a replay reports the same."""
    folder, name = f"{root}/_days", f"{batch_id:012d}.json"
    write_text_file(spark, f"{folder}/{name}", json.dumps(until or datetime.now(timezone.utc).date().isoformat()))
    earlier = [n for n in list_names(spark, folder) if n < name][-1:]
    today, *before = (json.loads(read_text_file(spark, f"{folder}/{n}")) for n in [name, *earlier])
    return today, before[0] if before else None


def start_segment_changes(
    records: DataFrame,
    history: RfmSnapshot,
    model: SegmentModel,
    root: str,
    checkpoint: str,
    first: str,
    until: str | None = None,
    index_sink: dict | None = None,
    write_time: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Report every change of segment from the midnight of ``first`` on, for customers with history or live sales.

    Each batch reports up to the midnight of ``until``, by default the last one.
    Changes are kept in :func:`changes_table`; a customer's latest segment goes to
    the process index of the day when ``index_sink`` is given.
    """
    spark = records.sparkSession
    sums = KeyedTable(spark, f"{root}/sums", "customer_id", f"{STATE_SCHEMA}, day date")
    changes = changes_table(spark, root)
    start = F.lit(first).cast("date")

    def merged(rows: DataFrame) -> DataFrame:
        return rfm_ops.merge_states(rows, ["day"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        today, before = _days_of_batch(spark, root, batch_id, until)
        counts_from = F.greatest(F.date_add(F.to_date("produced_at"), 1), start)
        fresh = materialize(rfm_ops.rfm_state(batch.withColumn("day", counts_from), ["day"]))
        sums.update(fresh, f"batch {batch_id}", merged)
        buyers = materialize(fresh.select("customer_id").distinct())

        def all_sums(live: DataFrame, past: DataFrame) -> DataFrame:
            return merged(live.unionByName(past.withColumn("day", start)))

        found = segment_changes(all_sums(sums.read_keys(buyers), history.state(buyers)), model, first, today)
        if before is None or before < today:  # a new day: all others have grown older
            session = batch.sparkSession
            others = all_sums(sums.read(session=session), history.table.read(session=session)).join(buyers, "customer_id", "left_anti")
            found = found.unionByName(segment_changes(others, model, before or first, today))
        found = materialize(found.withColumn("batch", F.lit(batch_id).cast("bigint")))
        marks = buyers.select("customer_id", *(F.lit(None).cast(c.dataType).alias(c.name) for c in changes.schema[1:5]), F.lit(batch_id).cast("bigint").alias("batch"))
        changes.update(found.unionByName(marks), f"batch {batch_id}", _latest)
        if index_sink:
            latest = found.groupBy("customer_id").agg(F.max_by("cluster", "day").alias("cluster"))
            index = daily_index(SEGMENT_INDEX, timestamp_lit(batch_write_time(spark, root, batch_id, write_time)))
            doc_id = segment_document_id(F.col("customer_id"))
            document = cluster_document(doc_id, F.col("customer_id"), F.col("cluster"))
            write_documents(latest.select(index.alias("index"), doc_id.alias("doc_id"), document.alias("doc")), batch_size=10, **index_sink)

    writer = valid_transactions(records).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
