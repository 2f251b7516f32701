"""Special offers for customers who have just come to be at risk of leaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import timestamp_lit
from basketlens.operators.factors import fold_in_customers, top_n_products
from basketlens.session import materialize
from basketlens.sinks.bulk import write_documents
from basketlens.sinks.documents import daily_index, stable_id

OFFER_INDEX = "idx-churn-offers"


def newly_at_risk(current: DataFrame, previous: DataFrame, at_risk: float = 0.5) -> DataFrame:
    """(customer_id, probability) of customers at or above ``at_risk`` who were below it, or unknown, in the run before.

    Both tables have one row per customer with their ``probability`` of churn.
    """
    before = previous.filter(F.col("probability") >= at_risk).select("customer_id")
    return current.filter(F.col("probability") >= at_risk).join(before, "customer_id", "left_anti").select("customer_id", "probability")


def churn_offers(customers: DataFrame, sales: DataFrame, customer_factors: DataFrame, product_factors: DataFrame, sink_options: dict, write_time: str) -> DataFrame:
    """Sends one offer per row of ``customers`` (customer_id, probability); returns them with the product offered.

    The product is the one recommended most to the customer: by the recommender's
    factors, or, for those whom it does not know, by factors from their own
    ``sales``.  It is null for customers who have neither.  Only these customers
    are scored.  An offer's document is named by customer within the index of the
    run's day, so a rerun replaces the offers of that day.
    """
    customers = materialize(customers)
    known = customer_factors.select("customer_id", F.col("features").cast("array<double>").alias("features")).join(customers, "customer_id", "left_semi")
    unknown = sales.join(customers, "customer_id", "left_semi").join(customer_factors, "customer_id", "left_anti")
    factors = materialize(known.unionByName(fold_in_customers(unknown, product_factors)))
    best = top_n_products(factors, product_factors, 1).select("customer_id", F.col("sku").alias("product"))
    offers = materialize(customers.join(best, "customer_id", "left"))
    document = F.struct(F.col("customer_id").cast("string").alias("customerId"), F.format_number("probability", 6).alias("probability"), F.col("product").cast("string").alias("product"))
    docs = offers.select(
        daily_index(OFFER_INDEX, timestamp_lit(write_time)).alias("index"),
        stable_id("churn-offer", F.col("customer_id")).alias("doc_id"),
        F.to_json(document).alias("doc"),
    )
    write_documents(docs, batch_size=1000, **sink_options)
    return offers
