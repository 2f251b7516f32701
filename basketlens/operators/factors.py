"""Scoring with exported matrix-factorisation factors.

Factor tables are ``(customer_id | sku, features ARRAY<FLOAT>)``.  A score is
the dot product of a customer's and a product's factors, multiplied and
summed in double in index order.

* Pair scoring is two equi-joins.  Adaptive execution broadcasts a factor
  table only when its measured size is under the broadcast threshold and
  splits skewed join keys (the guest account) otherwise.
* Top-N over the whole catalogue is blocked: products are cut into blocks of
  about ``PRODUCT_BLOCK`` (one block for most catalogues) and customers into
  blocks of at least ``BLOCK`` and at least a product block's size, so the
  product data shipped with each task is no larger than its customers and no
  task scores more than a fixed number of pairs.  A task scans its products in
  chunks with a running top-N, longest factors first, stops when no other
  product can be among the best, and emits N rows per customer.  No customer x
  product pair is ever materialised as a row.
* Similar products are the top-N of the catalogue against itself, on factors
  of length 1.
* Customers without factors get those that fit their own purchases best, with
  the product factors held fixed.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import dot_double

BLOCK = 4096
#: Products per block, and customers where there are as many: a task scores about the square of it at most.
PRODUCT_BLOCK = 50_000
#: Products with the longest factors that every customer is scored with before others are passed over.
FIRST_PRODUCTS = 1024


def score_pairs(pairs: DataFrame, customer_factors: DataFrame, product_factors: DataFrame) -> DataFrame:
    """Score (customer_id, sku) rows; unknown ids drop out, repeated rows stay."""
    cf = customer_factors.select("customer_id", F.col("features").alias("cf"))
    pf = product_factors.select("sku", F.col("features").alias("pf"))
    joined = pairs.join(cf, "customer_id", "inner").join(pf, "sku", "inner")
    return joined.select("customer_id", "sku", dot_double(F.col("cf"), F.col("pf")).alias("rating"))


def holdout_metrics(holdout: DataFrame, customer_factors: DataFrame, product_factors: DataFrame) -> DataFrame:
    """Coverage, RMSE and MAE of factor scores against held-out ratings.

    ``holdout`` has one row per (customer_id, sku) with ``rating``.
    """
    cf = customer_factors.select("customer_id", F.col("features").alias("cf"))
    pf = product_factors.select("sku", F.col("features").alias("pf"))
    joined = holdout.join(cf, "customer_id", "left").join(pf, "sku", "left")
    scored = F.col("cf").isNotNull() & F.col("pf").isNotNull()
    err = F.when(scored, dot_double(F.col("cf"), F.col("pf")) - F.col("rating"))
    agg = joined.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(scored).alias("scored_pairs"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    )
    return agg.select(
        "pairs",
        "scored_pairs",
        F.when(F.col("pairs") > 0, F.col("scored_pairs") / F.col("pairs")).alias("coverage"),
        F.sqrt("mse").alias("rmse"),
        "mae",
    )


def _ranked(rows: np.ndarray, scores: np.ndarray, skus: np.ndarray, take: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, rank from 0) of each row's ``take`` best entries, by score and then by the smaller sku."""
    order = np.lexsort((skus, -scores, rows))
    rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    return order[rank < take], rank[rank < take]


def _best_products(cmat: np.ndarray, skus: np.ndarray, pmat: np.ndarray, by_sku: np.ndarray, take: int, chunk: int, left_out: tuple[np.ndarray, np.ndarray], least: np.ndarray):
    """(customer row, rank from 0, sku, score) of each customer's ``take`` best products.

    ``left_out`` holds the (customer rows, product rows) that are not ranked, and
    ``least`` a score for each customer below which no product is wanted.
    Products come with the longest factors first; ``by_sku`` has their rows in
    the order of their skus.  No score exceeds the product
    of both lengths, so a customer is done once that is below their ``take``-th
    best score.  A matrix product finds the entries that may be among the best;
    only those are summed again in index order, as a dot product in SQL, and ranked.
    """
    rows, rank, best_s, best_k = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    lengths, p_lengths = np.sqrt((cmat**2).sum(axis=1)), np.sqrt((pmat**2).sum(axis=1))
    some = cmat.any(axis=1)
    p0, p1 = 0, min(chunk, FIRST_PRODUCTS)
    while p0 < len(skus):
        pm = pmat[p0:p1]
        rounding = 1e-13 * cmat.shape[1] * lengths * p_lengths[p0]
        open_rows = np.flatnonzero(some & (lengths * p_lengths[p0] + rounding >= least))
        if not len(open_rows):
            break
        rough = cmat[open_rows] @ pm.T
        place = np.full(len(cmat), -1)
        place[open_rows] = np.arange(len(open_rows))
        here = (left_out[1] >= p0) & (left_out[1] < p1) & (place[left_out[0]] >= 0)
        rough[place[left_out[0][here]], left_out[1][here] - p0] = -np.inf
        if len(pm) > take and p0 == 0:
            least[open_rows] = np.maximum(np.partition(rough, len(pm) - take, axis=1)[:, len(pm) - take], least[open_rows])
        # In one dimension: np.nonzero on two takes longer than the matrix product.
        r, c = np.divmod(np.flatnonzero(rough >= (least - rounding)[open_rows, None]), len(pm))
        r = open_rows[r]
        scores = np.zeros(len(r))
        for d in range(cmat.shape[1]):
            scores += cmat[r, d] * pm[c, d]
        rows, best_s, best_k = np.append(rows, r), np.append(best_s, scores), np.append(best_k, skus[p0 + c])
        keep, rank = _ranked(rows, best_s, best_k, take)
        rows, best_s, best_k = rows[keep], best_s[keep], best_k[keep]
        full = rank == take - 1
        least[rows[full]] = best_s[full]
        p0, p1 = p1, p1 + chunk
    for row in np.flatnonzero(~some):  # all scores are 0, so the smallest skus are the best
        own = left_out[1][left_out[0] == row]
        first = by_sku[: take + len(own)]
        first = first[~np.isin(first, own)][:take]
        rows, rank = np.append(rows, np.full(len(first), row)), np.append(rank, np.arange(len(first)))
        best_s, best_k = np.append(best_s, np.zeros(len(first))), np.append(best_k, skus[first])
    return rows, rank, best_k, best_s


def _least_wanted(cmat: np.ndarray, bought: np.ndarray, n_bought: np.ndarray, n: int, leading: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """A score for each customer that their ``n`` best products reach, from some products of the whole catalogue.

    ``leading`` has the skus in order and the factors of those products, and
    ``bought`` the skus that are not ranked, ``n_bought`` for each customer.
    """
    lowest = np.finfo(np.float64).min  # above the -inf of those left out
    if leading is None or len(leading[0]) < n:
        return np.full(len(cmat), lowest)
    skus, pmat = leading
    scores = cmat @ pmat.T
    first, end = np.searchsorted(skus, bought), np.searchsorted(skus, bought, "right")
    for row, a, b in zip(*(x[end > first] for x in (np.repeat(np.arange(len(cmat)), n_bought), first, end))):
        scores[row, a:b] = -np.inf
    rounding = 1e-13 * cmat.shape[1] * np.sqrt((cmat**2).sum(axis=1) * (pmat**2).sum(axis=1).max())
    return np.maximum(np.partition(scores, len(skus) - n, axis=1)[:, len(skus) - n] - rounding, lowest)


def _top_n_block(n: int, customer_chunk: int = 256, product_chunk: int = 8192, leading: tuple[np.ndarray, np.ndarray] | None = None):
    """Score pairs of a customer and a product block; keep each customer's best ``n``.

    With the ``leading`` products of the whole catalogue, those that cannot be
    among a customer's best of all blocks are passed over.  Memory is bounded by
    the chunk sizes, not by the catalogue.
    """

    def run(batches):
        for pdf in batches:
            for cids, cflat, bought, n_bought, skus, pflat in zip(*(pdf[c] for c in ("cids", "cflat", "bought", "n_bought", "skus", "pflat"))):
                cids = np.asarray(cids, dtype=np.int64)
                skus = np.asarray(skus, dtype=np.int64)
                cmat = np.asarray(cflat, dtype=np.float64).reshape(len(cids), -1)
                pmat = np.asarray(pflat, dtype=np.float64).reshape(len(skus), -1)
                order = np.argsort(skus)
                skus, pmat = skus[order], pmat[order]
                bought = np.asarray(bought, dtype=np.int64)
                column = np.minimum(np.searchsorted(skus, bought), len(skus) - 1)
                known = skus[column] == bought
                longest = np.argsort(-(pmat**2).sum(axis=1), kind="stable")
                by_sku = np.argsort(longest)
                skus, pmat, column = skus[longest], pmat[longest], by_sku[column]
                n_bought = np.asarray(n_bought, dtype=np.int64)
                ends = np.append(0, np.cumsum(n_bought))
                row, column = np.repeat(np.arange(len(cids)), n_bought)[known], column[known]
                for c0 in range(0, len(cids), customer_chunk):
                    own = slice(*np.searchsorted(row, [c0, c0 + customer_chunk]))
                    left_out = row[own] - c0, column[own]
                    some = slice(c0, c0 + customer_chunk)
                    least = _least_wanted(cmat[some], bought[ends[c0] : ends[min(some.stop, len(cids))]], n_bought[some], n, leading)
                    rows, rank, best, scores = _best_products(cmat[some], skus, pmat, by_sku, min(n, len(skus)), product_chunk, left_out, least)
                    yield pd.DataFrame(
                        {"customer_id": cids[c0 + rows], "rank": (rank + 1).astype(np.int32), "sku": best, "score": scores}
                    )

    return run


def _longest_factors(product_factors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(skus in order, factors) of the ``FIRST_PRODUCTS`` products with the longest factors."""
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    finite = product_factors.select("sku", "features", length.alias("length")).filter(F.col("length") < float("inf"))
    rows = sorted((r.sku, r.features) for r in finite.orderBy(F.desc("length"), "sku").limit(FIRST_PRODUCTS).collect())
    return np.array([sku for sku, _ in rows], np.int64), np.array([x for _, x in rows], np.float64)


def top_n_products(
    customer_factors: DataFrame,
    product_factors: DataFrame,
    n: int = 10,
    block: int = BLOCK,
    product_block: int = PRODUCT_BLOCK,
    without: DataFrame | None = None,
) -> DataFrame:
    """The ``n`` best products of every customer: customer_id, rank, sku, score.

    ``without`` has (customer_id, sku) pairs that are not recommended, such as
    past purchases; those of one customer are at most the catalogue.
    Rank 1 is the highest score; equal scores go to the smaller sku.
    Products are cut into blocks of about ``product_block`` (one block for most
    catalogues) and customers into blocks of ``block``, or of a product block's
    size if that is more.  Each pair of blocks is one task of bounded work that
    emits ``n`` rows per customer; several product blocks are merged per customer.
    Then a block emits only what may be among the best of the whole catalogue.
    """
    n_cust = customer_factors.count()
    n_prod = product_factors.count()
    spark = customer_factors.sparkSession
    if n_cust == 0 or n_prod == 0:
        return spark.createDataFrame([], "customer_id bigint, rank int, sku bigint, score double")
    pb = max(1, math.ceil(n_prod / product_block))
    # A customer block at least as large as a product block (up to the cap)
    # keeps the product data shipped per task no larger than its customers.
    block = max(block, min(math.ceil(n_prod / pb), product_block))
    cb = max(1, math.ceil(n_cust / block))
    if without is None:
        customers = customer_factors.withColumn("bought", F.array().cast("array<bigint>"))
    else:
        bought = without.groupBy("customer_id").agg(F.collect_set("sku").alias("bought"))
        customers = customer_factors.join(bought, "customer_id", "left").withColumn("bought", F.coalesce("bought", F.array().cast("array<bigint>")))
    cblocks = customers.groupBy(F.pmod(F.xxhash64("customer_id"), F.lit(cb)).alias("cb")).agg(
        F.collect_list(F.struct("customer_id", "features", "bought")).alias("rows")
    ).select(
        "cb",
        F.transform("rows", lambda r: r["customer_id"]).alias("cids"),
        F.flatten(F.transform("rows", lambda r: r["features"])).alias("cflat"),
        F.flatten(F.transform("rows", lambda r: r["bought"])).alias("bought"),
        F.transform("rows", lambda r: F.size(r["bought"])).alias("n_bought"),
    )
    pblocks = product_factors.groupBy(F.pmod(F.xxhash64("sku"), F.lit(pb)).alias("pb")).agg(
        F.collect_list(F.struct("sku", "features")).alias("rows")
    ).select(
        "pb",
        F.transform("rows", lambda r: r["sku"]).alias("skus"),
        F.flatten(F.transform("rows", lambda r: r["features"])).alias("pflat"),
    )
    # The product is between block lists (cb x pb rows, pb usually 1); no
    # customer x product pair is ever a row.
    block_pairs = cblocks.crossJoin(pblocks).repartition(cb * pb)
    # The task code needs only NumPy and pandas; ship it by value so
    # executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    score = _top_n_block(n, leading=_longest_factors(product_factors)) if pb > 1 else _top_n_block(n)
    cands = block_pairs.mapInPandas(score, "customer_id bigint, rank int, sku bigint, score double")
    if pb == 1:
        # One product block: each customer's rows come from one task, already ranked.
        return cands
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("sku").asc())
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("customer_id", F.col("rank").cast("int").alias("rank"), "sku", "score")


def catalogue_coverage(top: DataFrame, product_factors: DataFrame, sales: DataFrame) -> DataFrame:
    """How much of the catalogue the recommendations reach, and its sales weight.

    ``top`` has (customer_id, sku); ``sales`` has (sku, quantity).  One row:
    products with factors, products recommended to anyone, their share of the
    catalogue, and the share of units sold that falls on recommended products.
    """
    recommended = top.select("sku").distinct().withColumn("rec", F.lit(True))
    catalogue = product_factors.select("sku").distinct().withColumn("in_catalogue", F.lit(True))
    units = sales.groupBy("sku").agg(F.sum("quantity").alias("units"))
    per_product = units.join(catalogue, "sku", "full_outer").join(recommended, "sku", "left")
    agg = per_product.agg(
        F.count_if(F.col("in_catalogue").isNotNull()).alias("catalogue_products"),
        F.count_if(F.col("rec").isNotNull()).alias("recommended_products"),
        F.sum(F.coalesce("units", F.lit(0))).alias("units_sold"),
        F.sum(F.when(F.col("rec").isNotNull(), F.col("units")).otherwise(F.lit(0))).alias("units_recommended"),
    )
    return agg.select(
        "catalogue_products",
        "recommended_products",
        (F.col("recommended_products") / F.col("catalogue_products")).alias("catalogue_share"),
        F.when(F.col("units_sold") != 0, F.col("units_recommended") / F.col("units_sold")).alias("sales_share"),
    )


def similar_products(product_factors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` other products whose factors point most nearly the same way: sku, rank, similar_sku, similarity.

    Equal similarities go to the smaller similar_sku.  Products whose factors
    are all 0 have no direction; they get no row and are never listed.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    unit = product_factors.withColumn("_length", length).filter("_length > 0")
    unit = unit.select("sku", F.transform("features", lambda x: x.cast("double") / F.col("_length")).alias("features"))
    # A product is among its own best; one more is kept to make up for it.
    top = top_n_products(unit.withColumnRenamed("sku", "customer_id"), unit, n + 1).filter("customer_id <> sku")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    top = top.withColumn("rank", rank).filter(F.col("rank") <= n)
    return top.select(F.col("customer_id").alias("sku"), "rank", F.col("sku").alias("similar_sku"), F.col("score").alias("similarity"))


def fold_in_customers(sales: DataFrame, product_factors: DataFrame, reg: float = 0.01) -> DataFrame:
    """Factors (customer_id, features) of the customers in ``sales``, with the product factors held fixed.

    This is one half-step of implicit-feedback least squares.  With r units of a
    product bought in total, a customer's factors x minimise ``reg * n * |x|^2``
    plus, over all products y, ``(1 + |r|) * (w - x.y)^2``, where w is 1 for
    r > 0 and else 0, and n counts the products with r > 0.  Customers with no
    such product get no row.

    All sums are combined before the shuffle; each customer is then one small
    system of equations.
    """
    first = product_factors.select(F.size("features")).first()
    if first is None:
        return sales.sparkSession.createDataFrame([], "customer_id bigint, features array<double>")
    size = first[0]
    y = [F.element_at("features", i + 1).cast("double") for i in range(size)]
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    common = product_factors.agg(*[F.sum(y[i] * y[j]) for i, j in upper]).first()

    bought = sales.groupBy("customer_id", "sku").agg(F.sum("quantity").alias("r")).filter("r <> 0").join(product_factors, "sku")
    sums = bought.groupBy("customer_id").agg(
        F.count_if(F.col("r") > 0).alias("n"),
        F.array(*[F.sum(F.abs("r") * y[i] * y[j]) for i, j in upper]).alias("weighted"),
        F.array(*[F.sum(F.when(F.col("r") > 0, (1 + F.col("r")) * v).otherwise(0.0)) for v in y]).alias("wanted"),
    )

    def solve(batches):
        rows, columns = np.array(upper).T
        for pdf in batches:
            if len(pdf):
                left = np.zeros((len(pdf), size, size))
                left[:, rows, columns] = left[:, columns, rows] = np.stack(pdf["weighted"]) + np.array(common)
                left += reg * pdf["n"].to_numpy()[:, None, None] * np.eye(size)
                found = np.linalg.solve(left, np.stack(pdf["wanted"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({"customer_id": pdf["customer_id"], "features": list(found)})

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return sums.filter("n > 0").mapInPandas(solve, "customer_id bigint, features array<double>")
