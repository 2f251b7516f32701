"""Recency / frequency / monetary profiles.

All profiles come from one ``groupBy(customer_id)`` whose aggregates are
order-independent (max, count, exact decimal sum), so Spark combines them
map-side before the shuffle: a customer holding a large share of all sales
costs one partial row per input partition, not a hot reducer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import line_value_exact, line_value_large, spend, total_value, whole_days

DEFAULT_AS_OF = "2021-01-01 00:00:00"
RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]
#: Columns of a state that add up.
STATE_SUMS = ("frequency_count", "monetary_exact", "monetary_large")

AsOf = str | datetime | Column


def unit_recency(ts: Column, as_of: AsOf) -> Column:
    """Whole days from a sale to ``as_of``, truncated toward zero, as a double."""
    return whole_days(ts, as_of).cast("double")


def unit_monetary(quantity: Column, unit_price: Column) -> Column:
    """Line value quantity x unit price, cents kept, negative for returns."""
    return quantity.cast("double") * unit_price


def transaction_units(sales: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Each sale reduced to (customer, time, unit recency, unit monetary)."""
    return sales.select(
        "customer_id",
        "ts",
        unit_recency(F.col("ts"), as_of).alias("unit_recency"),
        unit_monetary(F.col("quantity"), F.col("unit_price")).alias("unit_monetary"),
    )


def rfm_state(sales: DataFrame, extra_group: list[str] | None = None) -> DataFrame:
    """Order-independent per-customer state: latest sale, row count, exact spend.

    ``monetary_exact`` is a decimal so that states can be merged (snapshots,
    streams) and still equal one pass over all rows.  ``monetary_large`` sums
    the sales whose price is too large for that, as doubles.
    """
    keys = ["customer_id"] + (extra_group or [])
    return sales.groupBy(*keys).agg(
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency_count"),
        F.sum(line_value_exact(F.col("quantity"), F.col("unit_price"))).alias("monetary_exact"),
        F.sum(line_value_large(F.col("quantity"), F.col("unit_price"))).alias("monetary_large"),
    )


def merge_states(states: DataFrame, extra_group: list[str] | None = None) -> DataFrame:
    """One state per customer from the rows of several, given as a union.

    They are summed, not added: adding two decimals of this size would round them.
    """
    return states.groupBy("customer_id", *(extra_group or [])).agg(F.max("last_ts").alias("last_ts"), *(F.sum(c).alias(c) for c in STATE_SUMS))


def running_state(states: DataFrame, order: str) -> DataFrame:
    """Every row's state together with those of the customer's rows before it, in the order of a column."""
    so_far = Window.partitionBy("customer_id").orderBy(order)
    return states.withColumns({"last_ts": F.max("last_ts").over(so_far), **{c: F.sum(c).over(so_far) for c in STATE_SUMS}})


def rfm_from_state(state: DataFrame, as_of: AsOf = DEFAULT_AS_OF, keep_last_ts: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Profiles from per-customer state, with the columns ``keep``."""
    cols = [
        "customer_id",
        unit_recency(F.col("last_ts"), as_of).alias("recency"),
        F.col("frequency_count").cast("double").alias("frequency"),
        total_value(F.col("monetary_exact"), F.col("monetary_large")).alias("monetary"),
    ]
    if keep_last_ts:
        cols.insert(1, "last_ts")
    return state.select(*cols, *keep)


def customer_rfm(sales: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One (recency, frequency, monetary) profile per customer.

    recency: whole days from the latest sale to ``as_of`` (the least unit
    recency); frequency: sale rows, repeats and returns included; monetary:
    exact sum of quantity x price, rounded once to double.
    """
    return rfm_from_state(rfm_state(sales), as_of)


def customer_recency(sales: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        unit_recency(F.max("ts"), as_of).alias("recency")
    )


def customer_frequency(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("frequency"))


def customer_monetary(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        spend(F.col("quantity"), F.col("unit_price")).alias("monetary")
    )


def customer_rfm_literal(sales: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The legacy literal profile.

    Recency is the least of (sale - as_of) in whole days, so past sales are
    negative and the oldest sale wins; prices are truncated to whole units
    before multiplying.  Truncation is monotone, so the least per-row value
    is the value of the earliest sale.
    """
    return sales.groupBy("customer_id").agg(
        whole_days(as_of, F.min("ts")).cast("double").alias("recency"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        # The remainder has the sign of the price, so this truncates toward zero at any size.
        spend(F.col("quantity"), F.col("unit_price") - F.col("unit_price") % 1).alias("monetary"),
    )
