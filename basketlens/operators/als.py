"""Fitting factor models with alternating least squares (``pyspark.ml``).

The default is implicit feedback (Hu, Koren and Volinsky, 2008): the rating
is a confidence, not a score to reproduce.  The legacy explicit
fit stays available.  MLlib's ALS keeps ids as 32-bit integers, so ids are
range-checked first and the job fails with a clear message instead of an
overflow deep in the fit.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1




def check_id_range(ratings: DataFrame) -> int:
    """Fail unless all ids fit in 32 bits; returns the number of ratings."""
    row = ratings.agg(
        F.min("customer_id").alias("c0"), F.max("customer_id").alias("c1"),
        F.min("sku").alias("s0"), F.max("sku").alias("s1"), F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    if row["n"] == 0:
        raise ValueError("no ratings to fit a factor model on")
    for name, lo, hi in (("customer_id", row["c0"], row["c1"]), ("sku", row["s0"], row["s1"])):
        if lo < INT32_MIN or hi > INT32_MAX:
            raise ValueError(f"{name} values must fit in 32 bits for ALS; found range [{lo}, {hi}]")
    return int(row["n"])


def fit_als(
    ratings: DataFrame,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.01,
    implicit: bool = True,
    alpha: float = 1.0,
    seed: int = 42,
    blocks: int = 10,
):
    """Fit an ``ALSModel`` on (customer_id, sku, rating).

    ``blocks`` is the number of customer and of product blocks.  The factors
    depend on it, so it is fixed rather than taken from the cluster or the data;
    raise it for data of which a tenth does not fit an executor.
    """
    from pyspark.ml.recommendation import ALS

    check_id_range(ratings)
    data = ratings.select(
        F.col("customer_id").cast("int").alias("customer_id"),
        F.col("sku").cast("int").alias("sku"),
        F.col("rating").cast("float").alias("rating"),
    )
    als = ALS(
        userCol="customer_id",
        itemCol="sku",
        ratingCol="rating",
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        implicitPrefs=implicit,
        alpha=alpha,
        seed=seed,
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    return als.fit(data)


def factor_rows(model) -> DataFrame:
    """The model's factors as (kind, id, features) rows."""
    users = model.userFactors.select(
        F.lit("customer").alias("kind"), F.col("id").cast("bigint").alias("id"),
        F.col("features").cast("array<float>").alias("features"),
    )
    items = model.itemFactors.select(
        F.lit("product").alias("kind"), F.col("id").cast("bigint").alias("id"),
        F.col("features").cast("array<float>").alias("features"),
    )
    return users.unionByName(items)


def customer_factor_table(model) -> DataFrame:
    return model.userFactors.select(F.col("id").cast("bigint").alias("customer_id"), "features")


def product_factor_table(model) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias("sku"), "features")
