"""Products that the same customers buy, counted exactly from the sales.

Pairs of products are counted within each customer's basket.  A basket of b
products has b * b / 2 pairs, so the very largest ones (a guest account may have
bought the whole catalogue) are kept out of the pairs: each is one bit beside
every product, and what two products share through them is read off those bits.
The other baskets are cut into slices, so that a large one is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import materialize

#: Products of one basket that a task pairs with the whole basket.
SLICE = 256


def _bits(mask: str, largest: int) -> Column:
    """The numbers of the bits that are set."""
    return F.filter(F.sequence(F.lit(0), F.lit(largest - 1)), lambda i: F.expr(mask).bitwiseAND(F.call_function("shiftleft", F.lit(1), i)) != 0)


def _basket_pairs(bought: DataFrame) -> DataFrame:
    """(sku, other_sku) once for every customer who bought both, with sku < other_sku."""
    slices = F.ceil(F.count(F.lit(1)) / SLICE).cast("int")
    sized = bought.join(bought.groupBy("customer_id").agg(slices.alias("slices")).filter("slices > 1"), "customer_id", "left")
    sized = sized.withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = sized.select("customer_id", "sku", F.pmod(F.xxhash64("sku"), "slices").cast("int").alias("slice"))
    every = sized.select("customer_id", F.col("sku").alias("other_sku"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    return own.join(every, ["customer_id", "slice"]).filter("sku < other_sku").select("sku", "other_sku")


def also_bought(sales: DataFrame, n: int = 10, largest: int = 4) -> DataFrame:
    """The ``n`` products most typically bought by a product's buyers: sku, rank, other_sku, both, similarity.

    ``sales`` has (customer_id, sku), repeats allowed.  ``both`` counts customers
    who bought both products, ``similarity`` is its share in those who bought at
    least one.  Equal similarities go to the smaller other_sku.  Products
    without a common buyer are not listed; without sales there are no rows.

    The ``largest`` baskets (at most 8) are kept out of the pairs.  Products that
    share buyers only through them compete by their number of buyers alone, so of
    those with the same bits, the ``n`` + 1 with the fewest buyers suffice.
    """
    if not 1 <= largest <= 8:
        raise ValueError("1 to 8 of the largest baskets can be kept out of the pairs")
    bought = materialize(sales.select("customer_id", "sku").distinct())
    sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("size"))
    top = [r.customer_id for r in sizes.orderBy(F.desc("size"), "customer_id").limit(largest).collect()]
    bit = F.lit(0)
    for i, customer in enumerate(top):
        bit = F.when(F.col("customer_id") == customer, 1 << i).otherwise(bit)
    products = materialize(bought.groupBy("sku").agg(F.count(F.lit(1)).alias("buyers"), F.bit_or(bit).alias("mask")))

    # Fewer than 2^largest sets of bits with n + 1 products each: small, whatever the number of sales.
    fewest = F.row_number().over(Window.partitionBy("mask").orderBy("buyers", "sku"))
    fewest = products.filter("mask <> 0").withColumn("place", fewest).filter(F.col("place") <= n + 1)
    fewest = fewest.select(F.col("sku").alias("other"), F.explode(_bits("mask", largest)).alias("bit"))
    through_largest = products.select("sku", F.explode(_bits("mask", largest)).alias("bit")).join(F.broadcast(fewest), "bit").filter("sku <> other")
    through_largest = through_largest.select(F.least("sku", "other").alias("sku"), F.greatest("sku", "other").alias("other_sku"), F.lit(0).alias("one"))

    pairs = _basket_pairs(bought.filter(~F.col("customer_id").isin(top))).withColumn("one", F.lit(1)).unionByName(through_largest)
    pairs = pairs.groupBy("sku", "other_sku").agg(F.sum("one").alias("both"))
    first = products.select("sku", F.col("buyers").alias("buyers_a"), F.col("mask").alias("mask_a"))
    second = products.select(F.col("sku").alias("other_sku"), F.col("buyers").alias("buyers_b"), F.col("mask").alias("mask_b"))
    both = F.col("both") + F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
    pairs = pairs.join(first, "sku").join(second, "other_sku").withColumn("both", both)
    pairs = pairs.withColumn("similarity", F.col("both") / (F.col("buyers_a") + F.col("buyers_b") - F.col("both")))

    ways = F.explode(F.array(F.struct("sku", "other_sku"), F.struct(F.col("other_sku").alias("sku"), F.col("sku").alias("other_sku"))))
    listed = pairs.select(ways.alias("way"), "both", "similarity").select("way.*", "both", "similarity")
    rank = F.row_number().over(Window.partitionBy("sku").orderBy(F.desc("similarity"), "other_sku"))
    return listed.withColumn("rank", rank).filter(F.col("rank") <= n).select("sku", "rank", "other_sku", "both", "similarity")
