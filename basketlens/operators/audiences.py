"""Segment profiles and marketing audiences.

The per-cluster profile has at most one row per centre, so picking the
loyal, infrequent and small-basket clusters is a window over a table of a
handful of rows; the member lists join that tiny table (broadcast) to the
customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIENCES = ("loyal", "infrequent", "small_basket")


def segment_profile(assigned: DataFrame) -> DataFrame:
    """Size, mean R, F, M and audience flags per cluster with customers.

    ``assigned`` has customer_id, recency, frequency, monetary and cluster.
    Each flag is true on exactly one cluster; ties go to the smaller cluster.
    """
    prof = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
    )
    basket = F.col("mean_monetary") / F.col("mean_frequency")
    return prof.select(
        "cluster",
        "customers",
        "mean_recency",
        "mean_frequency",
        "mean_monetary",
        _first(F.col("mean_frequency").desc()).alias("is_loyal"),
        _first(F.col("mean_frequency").asc()).alias("is_infrequent"),
        _first(basket.asc_nulls_last()).alias("is_small_basket"),
    )


def _first(*order):
    """True on the first row by ``order``, ties broken by the smaller cluster."""
    return F.row_number().over(Window.orderBy(*order, F.col("cluster"))) == 1


def audience_members(assigned: DataFrame, profile: DataFrame) -> DataFrame:
    """(audience, customer_id, cluster) for every flagged cluster's customers."""
    flags = profile.select(
        "cluster",
        F.explode(
            F.array(
                *[F.when(F.col(f"is_{a}"), F.lit(a)) for a in AUDIENCES]
            )
        ).alias("audience"),
    ).where(F.col("audience").isNotNull())
    # At most one row per audience: a bounded broadcast.
    return assigned.join(F.broadcast(flags), "cluster", "inner").select("audience", "customer_id", "cluster")
