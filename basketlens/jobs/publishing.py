"""Publishing reports: documents sent to the search index in bulk.

Registered runs use the file transport in a fresh folder below the shared
folder; production callers pass ``transport="http"`` and the index URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import timestamp_lit
from basketlens.jobs.segments import cluster_documents, kmeans_assign
from basketlens.plans.recommendation import DEFAULT_WRITE_TIME
from basketlens.plans.recommendation import publish_recommendations as publish_top_n
from basketlens.session import materialize, run_dir
from basketlens.sinks.bulk import read_file_index, write_documents
from basketlens.sinks.documents import SEGMENT_INDEX, cluster_document, daily_index, segment_document_id
from basketlens.sources.tables import read_table


def _file_sink(spark: SparkSession, name: str) -> dict:
    return {"transport": "file", "path": run_dir(spark, name)}


def bulk_index_sink(spark: SparkSession, tables_dir: str, batch_size: int = 10,
                    sink_options: dict | None = None) -> DataFrame:
    """Send every cluster document to the (non-rolling) process index; the index content after the run."""
    sink = sink_options or _file_sink(spark, "segment-index")
    docs = cluster_documents(spark, tables_dir).select(
        F.lit(SEGMENT_INDEX).alias("index"), "doc_id", "doc"
    )
    write_documents(docs, batch_size=batch_size, **sink)
    if sink.get("transport") != "file":
        return docs
    content = read_file_index(spark, sink["path"])
    parsed = F.from_json("doc", "id string, customerId string, cluster string")
    return content.select(
        "index",
        "doc_id",
        parsed["customerId"].cast("bigint").alias("customer_id"),
        parsed["cluster"].cast("int").alias("cluster"),
    )


def publish_segments(spark: SparkSession, tables_dir: str, write_time: str = DEFAULT_WRITE_TIME,
                     batch_size: int = 10, sink_options: dict | None = None) -> DataFrame:
    """Every customer's current segment, sent to that day's process index."""
    sink = sink_options or _file_sink(spark, "segment-index")
    index = daily_index(SEGMENT_INDEX, timestamp_lit(write_time))
    assigned = kmeans_assign(spark, tables_dir).select("customer_id", "cluster", index.alias("index"))
    doc_id = segment_document_id(F.col("customer_id"))
    docs = materialize(assigned.select(
        "customer_id", "cluster", "index", doc_id.alias("doc_id"),
        cluster_document(doc_id, F.col("customer_id"), F.col("cluster")).alias("doc"),
    ))
    write_documents(docs.select("index", "doc_id", "doc"), batch_size=batch_size, **sink)
    return docs.select("customer_id", "cluster", "index", "doc_id")


def publish_recommendations(spark: SparkSession, tables_dir: str, write_time: str = DEFAULT_WRITE_TIME,
                            n: int = 10, batch_size: int = 10, sink_options: dict | None = None) -> DataFrame:
    """Every customer's top products, sent to that day's recommendations index."""
    sink = sink_options or _file_sink(spark, "recommendation-index")
    cf = read_table(spark, tables_dir, "customer_factors")
    pf = read_table(spark, tables_dir, "product_factors")
    return publish_top_n(cf, pf, sink, n=n, write_time=write_time, batch_size=batch_size)
