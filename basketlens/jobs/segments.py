"""Segment scoring, audiences, migration, churn labels and cluster documents.

These reports apply the saved segmentation model (the ``segment_model``
table: centres in standardized space plus the scaler) to customer profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import spend, timestamp_lit
from basketlens.operators import rfm as rfm_ops
from basketlens.operators.audiences import audience_members as members_of
from basketlens.operators.audiences import segment_profile
from basketlens.operators.centroids import SegmentModel, load_segment_model, wssse
from basketlens.operators.churn import DEFAULT_CUTOFF, DEFAULT_HORIZON_DAYS
from basketlens.operators.churn import churn_labels as labels_of
from basketlens.operators.trim import bounds_dict, rfm_bounds as bounds_of, trim_outliers
from basketlens.session import ensure_utc, materialize
from basketlens.sinks.documents import SEGMENT_INDEX, cluster_document, daily_index, random_id, segment_document_id
from basketlens.sources.tables import read_purchases, read_table
from basketlens.sources.topic import decode_topic_records as decode

AS_OF = rfm_ops.DEFAULT_AS_OF
MIGRATION_FROM = "2020-07-01 00:00:00"


def saved_segment_model(spark: SparkSession, tables_dir: str) -> SegmentModel:
    return load_segment_model(read_table(spark, tables_dir, "segment_model"))


def _assigned(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    ensure_utc(spark)
    model = saved_segment_model(spark, tables_dir)
    profiles = rfm_ops.customer_rfm(read_purchases(spark, tables_dir), as_of)
    return model.assign(profiles)


def kmeans_assign(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Nearest saved segment and its distance for every customer."""
    return _assigned(spark, tables_dir, as_of).select("customer_id", "cluster", "distance")


def kmeans_wssse(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Within-set sum of squared errors of the saved model over the kept customers."""
    ensure_utc(spark)
    model = saved_segment_model(spark, tables_dir)
    profiles = materialize(rfm_ops.customer_rfm(read_purchases(spark, tables_dir), as_of))
    kept = trim_outliers(profiles, bounds_dict(bounds_of(profiles)))
    return wssse(model, kept)


def segment_audiences(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Size, mean R, F, M and audience flags of each segment."""
    return segment_profile(_assigned(spark, tables_dir, as_of))


def audience_members(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers of the loyal, infrequent and small-basket segments."""
    assigned = materialize(_assigned(spark, tables_dir, as_of))
    return members_of(assigned, segment_profile(assigned))


def segment_migration(
    spark: SparkSession, tables_dir: str, start: str = MIGRATION_FROM, end: str = AS_OF
) -> DataFrame:
    """Customer counts per (segment at ``start``, segment at ``end``).

    Both profiles come from one conditional aggregation, so the sales are
    shuffled once.
    """
    ensure_utc(spark)
    model = saved_segment_model(spark, tables_dir)
    sales = read_purchases(spark, tables_dir).where(F.col("ts") < timestamp_lit(end))
    early = F.col("ts") < timestamp_lit(start)
    state = sales.groupBy("customer_id").agg(
        F.max(F.when(early, F.col("ts"))).alias("last_ts_a"),
        F.count_if(early).alias("n_a"),
        spend(F.when(early, F.col("quantity")), F.col("unit_price")).alias("m_a"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency_count"),
        spend(F.col("quantity"), F.col("unit_price")).alias("monetary"),
    )
    recency_a = rfm_ops.unit_recency(F.col("last_ts_a"), start)
    recency_b = rfm_ops.unit_recency(F.col("last_ts"), end)
    both = state.select(
        F.when(
            F.col("n_a") > 0,
            model.cluster_of(recency_a, F.col("n_a").cast("double"), F.col("m_a").cast("double")),
        ).alias("from_cluster"),
        model.cluster_of(
            recency_b, F.col("frequency_count").cast("double"), F.col("monetary")
        ).alias("to_cluster"),
    )
    return both.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("customers"))


def churn_labels(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, horizon_days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Churn label and pre-cutoff RFM of every customer seen before the cutoff."""
    ensure_utc(spark)
    return labels_of(read_purchases(spark, tables_dir), cutoff, horizon_days)


def churn_rate_by_segment(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, horizon_days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Share of each segment's customers (at the cutoff) who churned."""
    model = saved_segment_model(spark, tables_dir)
    labels = churn_labels(spark, tables_dir, cutoff, horizon_days)
    return (
        model.assign(labels, keep=["customer_id", "label"])
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("label").cast("bigint").alias("churned"))
        .select("cluster", "customers", "churned", (F.col("churned") / F.col("customers")).alias("churn_rate"))
    )


def cluster_documents(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, ids: str = "stable") -> DataFrame:
    """Each customer's segment as a compact JSON document with string values.

    ``ids="stable"`` derives the document id from the customer, so reruns
    replace documents; ``ids="uuid"`` gives random ids as the legacy writer
    did (a rerun then adds documents).
    """
    if ids not in ("stable", "uuid"):
        raise ValueError("ids must be 'stable' or 'uuid'")
    assigned = _assigned(spark, tables_dir, as_of)
    doc_id = segment_document_id(F.col("customer_id")) if ids == "stable" else random_id()
    return assigned.select(
        "customer_id",
        "cluster",
        doc_id.alias("doc_id"),
        cluster_document(doc_id, F.col("customer_id"), F.col("cluster")).alias("doc"),
    )


def route_daily_index(
    spark: SparkSession, tables_dir: str, base: str = SEGMENT_INDEX, rolling: bool = True
) -> DataFrame:
    """Daily index of each decoded topic record, by the UTC date it was produced."""
    ensure_utc(spark)
    records = decode(read_table(spark, tables_dir, "topic_records"))
    return records.select("partition", "offset", daily_index(base, F.col("produced_at"), rolling).alias("index"))


def decode_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, de-duplicated sales of the captured transaction topic."""
    ensure_utc(spark)
    return decode(read_table(spark, tables_dir, "topic_records"))
