"""Streaming segment scoring over the transaction topic.

State per customer is (latest sale, count, exact spend), kept by Spark's
streaming aggregation.  These aggregates ignore arrival order, so late and
out-of-order sales need no watermark and the last update of a customer
equals the batch profile over the same records.  State grows with the number
of customers, not with the number of sales.  Each micro-batch emits only the
customers it changed (update mode); they are upserted into a keyed table and
sent to the daily process index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import total_value
from basketlens.functions.columns import integer_text, timestamp_lit
from basketlens.operators import rfm as rfm_ops
from basketlens.operators.centroids import SegmentModel
from basketlens.sinks.bulk import write_documents
from basketlens.sinks.documents import SEGMENT_INDEX, cluster_document, daily_index, segment_document_id
from basketlens.sources.topic import TOPIC_KEY, parse_topic_values
from basketlens.streaming.common import batch_write_time, write_batch, write_keyed_batch
from basketlens.streaming.topic import valid_transactions

STATE_SCHEMA = "customer_id bigint, last_ts timestamp, frequency_count bigint, monetary_exact decimal(38,12), monetary_large double"


def running_state(records: DataFrame) -> DataFrame:
    """Streaming per-customer state over the valid sales."""
    return rfm_ops.rfm_state(valid_transactions(records))


def _as_of_column(as_of: str | None) -> Column:
    return timestamp_lit(as_of) if as_of else F.current_timestamp()


def start_running_rfm(
    records: DataFrame, table: str, checkpoint: str, as_of: str | None = rfm_ops.DEFAULT_AS_OF,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep every customer's RFM current in a keyed table (one upsert per micro-batch)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "customer_id",
            "last_ts",
            rfm_ops.unit_recency(F.col("last_ts"), _as_of_column(as_of)).alias("recency"),
            F.col("frequency_count").cast("double").alias("frequency"),
            total_value(F.col("monetary_exact"), F.col("monetary_large")).alias("monetary"),
        )
        write_keyed_batch(out, table, ["customer_id"], batch_id)

    writer = running_state(records).writeStream.outputMode("update").foreachBatch(sink)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def start_segment_scoring(
    records: DataFrame,
    model: SegmentModel,
    table: str,
    checkpoint: str,
    as_of: str | None = rfm_ops.DEFAULT_AS_OF,
    index_sink: dict | None = None,
    index_base: str = SEGMENT_INDEX,
    write_time: str | None = None,
    predictions: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each customer's current segment as their sales stream in.

    Every micro-batch upserts (customer, R, F, M, cluster) into ``table``,
    sends cluster documents to the daily index when ``index_sink`` is given
    and writes ``(customer,cluster)`` text lines to ``predictions`` when a
    path is given.
    """
    spark = records.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        rfm = batch.select(
            "customer_id",
            rfm_ops.unit_recency(F.col("last_ts"), _as_of_column(as_of)).alias("recency"),
            F.col("frequency_count").cast("double").alias("frequency"),
            total_value(F.col("monetary_exact"), F.col("monetary_large")).alias("monetary"),
        )
        scored = model.assign(rfm, keep=["customer_id", "recency", "frequency", "monetary"]).drop("distance")
        scored = scored.persist()
        try:
            write_keyed_batch(scored, table, ["customer_id"], batch_id)
            if index_sink:
                when = batch_write_time(spark, table, batch_id, write_time)
                index = daily_index(index_base, timestamp_lit(when))
                doc_id = segment_document_id(F.col("customer_id"))
                docs = scored.select(
                    index.alias("index"),
                    doc_id.alias("doc_id"),
                    cluster_document(doc_id, F.col("customer_id"), F.col("cluster")).alias("doc"),
                )
                write_documents(docs, batch_size=10, **index_sink)
            if predictions:
                lines = scored.select(
                    F.concat(F.lit("("), integer_text(F.col("customer_id")), F.lit(","),
                             integer_text(F.col("cluster")), F.lit(")")).alias("value")
                )
                write_batch(lines, predictions, batch_id, fmt="text")
        finally:
            scored.unpersist()

    writer = running_state(records).writeStream.outputMode("update").foreachBatch(sink)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def start_topic_rejects(records: DataFrame, rejects: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Quarantine undecodable or invalid records with their reason (append-only file sink)."""
    bad = parse_topic_values(records).where(~F.col("valid")).select(*TOPIC_KEY, "produced_at", "line", "reason")
    return (
        bad.writeStream.format("parquet")
        .option("path", rejects)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def event_features(records: DataFrame, as_of: str | None = rfm_ops.DEFAULT_AS_OF) -> DataFrame:
    """Legacy per-event features: day of year, unit recency, line value."""
    sales = valid_transactions(records)
    return sales.select(
        "partition",
        "offset",
        "customer_id",
        F.dayofyear("ts").alias("day_of_year"),
        rfm_ops.unit_recency(F.col("ts"), _as_of_column(as_of)).alias("unit_recency"),
        rfm_ops.unit_monetary(F.col("quantity"), F.col("unit_price")).alias("unit_monetary"),
    )


def per_event_segments(records: DataFrame, hashed_model, as_of: str | None = rfm_ops.DEFAULT_AS_OF) -> DataFrame:
    """Literal streaming mode: a segment for each single sale from its hashed event features.

    ``hashed_model`` is a fitted ``pyspark.ml`` pipeline whose input is the
    ``terms`` array (see :func:`basketlens.plans.segmentation.fit_hashed_segments`).
    """
    feats = event_features(records, as_of)
    terms = F.array(
        F.col("day_of_year").cast("double"),
        F.when(F.col("unit_recency") == 0, F.lit(0.0)).otherwise(F.col("unit_recency")),
        F.when(F.col("unit_monetary") == 0, F.lit(0.0)).otherwise(F.col("unit_monetary")),
    )
    scored = hashed_model.transform(feats.withColumn("terms", terms))
    return scored.select(
        "partition", "offset", "customer_id", "day_of_year", "unit_recency", "unit_monetary",
        F.col("prediction").cast("int").alias("cluster"),
    )


def start_to_table(df: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder (exactly-once file sink)."""
    return (
        df.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )

