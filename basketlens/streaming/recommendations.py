"""Streaming recommendations: a customer's products are renewed as soon as they buy something.

What each customer has bought is kept in a table split by customer.  A
micro-batch adds its sales to the parts it touches and gives its customers new
factors and products; nothing is retrained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import timestamp_lit
from basketlens.operators.factors import fold_in_customers, top_n_products
from basketlens.plans.keyed_table import PARTS, KeyedTable
from basketlens.sinks.bulk import write_documents
from basketlens.sinks.documents import RATING_INDEX, daily_index, rating_document, stable_id
from basketlens.streaming.common import batch_committed, batch_write_time, read_keyed, write_keyed_batch
from basketlens.streaming.topic import valid_transactions


def _per_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id", "sku").agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))


class BoughtProducts:
    """The total quantity of each product that each customer has bought."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.table = KeyedTable(spark, root, "customer_id", "customer_id bigint, sku bigint, quantity bigint", parts)

    def add(self, sales: DataFrame, change: str) -> bool:
        """Count ``sales`` in; returns False if that was done under the same name before."""
        return self.table.update(_per_product(sales), change, _per_product)

    def of(self, customers: DataFrame) -> DataFrame:
        return self.table.read_keys(customers)


def _documents(lists: DataFrame, write_time: str) -> DataFrame:
    """One document per customer and rank, so that a new list takes the place of the whole old one."""
    rows = lists.select("customer_id", F.inline("products"))
    return rows.select(
        daily_index(RATING_INDEX, timestamp_lit(write_time)).alias("index"),
        stable_id("live-recommendation", F.col("customer_id"), F.col("rank")).alias("doc_id"),
        rating_document(F.col("customer_id"), F.col("sku"), F.col("score")).alias("doc"),
    )


def start_recommendations(
    records: DataFrame,
    bought: BoughtProducts,
    product_factors: DataFrame,
    table: str,
    checkpoint: str,
    n: int = 10,
    index_sink: dict | None = None,
    write_time: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the ``n`` best products of every customer with live sales current in a keyed table.

    ``bought`` starts with the sales that the topic does not hold and goes on with
    the live ones.  A customer's list is stored as one row, so it is replaced as a
    whole; it is empty for those who have no product of ``product_factors`` left
    after returns.  A replayed micro-batch counts no sale twice.  Documents go to
    the day's recommendations index when ``index_sink`` is given; an empty list
    sends none, so the earlier documents of that day stay.
    """
    spark = records.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(spark, table, batch_id):
            return
        batch = batch.select("customer_id", "sku", "quantity").persist()
        try:
            bought.add(batch, f"batch {batch_id}")
            customers = batch.select("customer_id").distinct()
            factors = fold_in_customers(bought.of(customers), product_factors).persist()
            top = top_n_products(factors, product_factors, n)
            lists = top.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("rank", "sku", "score"))).alias("products"))
            none = F.array().cast("array<struct<rank:int,sku:bigint,score:double>>")
            lists = customers.join(lists, "customer_id", "left").withColumn("products", F.coalesce("products", none)).persist()
            try:
                if index_sink:
                    write_documents(_documents(lists, batch_write_time(spark, table, batch_id, write_time)), batch_size=1000, **index_sink)
                write_keyed_batch(lists, table, ["customer_id"], batch_id)
            finally:
                lists.unpersist()
                factors.unpersist()
        finally:
            batch.unpersist()

    writer = valid_transactions(records).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_recommendations(spark: SparkSession, table: str) -> DataFrame:
    """The current products of every customer: customer_id, rank, sku, score."""
    return read_keyed(spark, table, ["customer_id"]).select("customer_id", F.inline("products"))
