"""Search-index documents and index routing.

Documents are compact JSON whose values are all JSON strings, built with
``to_json(struct(...))`` so key order follows the struct and escaping is the
JVM's.  Document ids are derived from the document's key, so a rerun (or a
replayed micro-batch) writes the same ids and replaces rather than adds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.functions.columns import double_text, integer_text

SEGMENT_INDEX = "idx-kmeans-process-output"
RATING_INDEX = "idx-collab-process-output"


def stable_id(namespace: str, *parts: Column) -> Column:
    """A deterministic document id from a namespace and key columns."""
    return F.sha2(F.concat_ws("\u001f", F.lit(namespace), *[p.cast("string") for p in parts]), 256)


def segment_document_id(customer_id: Column) -> Column:
    """The id of a customer's segment document, the same from batch jobs and streams: an index holds one per customer."""
    return stable_id("segment", customer_id)


def random_id() -> Column:
    """A random UUID per row (the legacy ids; not replay-safe)."""
    return F.expr("uuid()")


def cluster_document(doc_id: Column, customer_id: Column, cluster: Column) -> Column:
    """``{"id":"..","customerId":"..","cluster":".."}``."""
    return F.to_json(
        F.struct(
            doc_id.alias("id"),
            integer_text(customer_id).alias("customerId"),
            integer_text(cluster).alias("cluster"),
        )
    )


def rating_document(customer_id: Column, sku: Column, rating: Column) -> Column:
    """``{"customerId":"..","sku":"..","rating":".."}`` with the rating as shortest decimal text."""
    return F.to_json(
        F.struct(
            integer_text(customer_id).alias("customerId"),
            integer_text(sku).alias("sku"),
            double_text(rating).alias("rating"),
        )
    )


def daily_index(base: str, write_time: Column, rolling: bool = True) -> Column:
    """``base-yyyy.MM.dd`` by the UTC date of writing, or ``base`` when not rolling."""
    if not rolling:
        return F.lit(base)
    return F.concat(F.lit(base + "-"), F.date_format(write_time, "yyyy.MM.dd"))
