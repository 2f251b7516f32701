"""Implicit ratings and their reproducible train / test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_BUCKETS = 1_000_000


def implicit_ratings(interactions: DataFrame, rating: str = "quantity") -> DataFrame:
    """One rating per (customer, product): total quantity over its lines.

    Repeats add up and returns subtract, so a rating may be 0 or negative.
    ``rating="zero"`` reproduces the legacy job, which rated every
    pair 0.0.
    """
    if rating not in ("quantity", "zero"):
        raise ValueError("rating must be 'quantity' or 'zero'")
    value = F.sum("quantity").cast("double") if rating == "quantity" else F.lit(0.0)
    out = interactions.groupBy("customer_id", "sku").agg(value.alias("rating"))
    return out


def split_side(customer_id, sku, seed: int = 42, test_share: float = 0.2):
    """'test' or 'train' from a hash of the pair and the seed.

    The side depends only on the pair and the seed, never on partitioning or
    row order, so reruns and restarts agree.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), customer_id, sku), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < F.lit(int(round(test_share * SPLIT_BUCKETS))), F.lit("test")).otherwise(F.lit("train"))


def split_ratings(ratings: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Every rating with its side; about ``test_share`` of pairs are 'test'."""
    return ratings.select("*", split_side(F.col("customer_id"), F.col("sku"), seed, test_share).alias("side"))
