"""A stored per-customer RFM state kept current by upserts.

The snapshot holds the order-independent state (latest sale, row count, exact
spend) per customer.  An increment of newly received sales is reduced to the
same state per customer and merged by customer: new customers are inserted,
known ones updated, and parts of the table without any of them stay unread.
Because the states add up in any order, the merged snapshot equals one pass
over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import rfm as rfm_ops
from basketlens.plans.keyed_table import PARTS, KeyedTable

STATE_SCHEMA = "customer_id bigint, last_ts timestamp, frequency_count bigint, monetary_exact decimal(38,12), monetary_large double"


class RfmSnapshot:
    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.table = KeyedTable(spark, root, "customer_id", STATE_SCHEMA, parts)

    def state(self, customers: DataFrame | None = None) -> DataFrame:
        """The state of every customer, or of those in ``customers``."""
        return self.table.read() if customers is None else self.table.read_keys(customers)

    def create(self, sales: DataFrame, snapshot_id: str) -> None:
        """Store the state of a first batch of sales; a snapshot that is there already stays as it is."""
        if not self.table.written:
            self.upsert(sales, snapshot_id)

    def upsert(self, sales: DataFrame, increment_id: str) -> bool:
        """Merge newly received sales; returns False when ``increment_id`` was applied before."""
        return self.add(rfm_ops.rfm_state(sales), increment_id)

    def add(self, state: DataFrame, increment_id: str) -> bool:
        """:meth:`upsert` with sales that are already summed per customer."""
        return self.table.update(state, increment_id, rfm_ops.merge_states)

    def profiles(self, as_of=rfm_ops.DEFAULT_AS_OF) -> DataFrame:
        """The current state as profiles (with the latest sale time)."""
        return rfm_ops.rfm_from_state(self.state(), as_of, keep_last_ts=True)
