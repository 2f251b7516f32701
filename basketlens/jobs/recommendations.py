"""Reports that apply the exported factor model (customer and product factors)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import timestamp_lit
from basketlens.jobs.segments import audience_members
from basketlens.operators import co_purchases, factors
from basketlens.operators.churn import DEFAULT_CUTOFF, churn_labels
from basketlens.operators.factors import catalogue_coverage, holdout_metrics, score_pairs, top_n_products
from basketlens.operators.rfm import DEFAULT_AS_OF
from basketlens.plans import offers
from basketlens.plans.churn import score_churn_risk
from basketlens.plans.recommendation import campaign_messages
from basketlens.session import ensure_utc, materialize, run_dir
from basketlens.sources.tables import read_purchases, read_table

HOLDOUT_FROM = "2020-07-01 00:00:00"


def _factors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "customer_factors"), read_table(spark, tables_dir, "product_factors")


def als_score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every sold (customer, product) row that both factor tables know."""
    ensure_utc(spark)
    cf, pf = _factors(spark, tables_dir)
    sales = read_purchases(spark, tables_dir).select("customer_id", "sku")
    return score_pairs(sales, cf, pf)


def als_holdout_metrics(spark: SparkSession, tables_dir: str, since: str = HOLDOUT_FROM) -> DataFrame:
    """Coverage and error of the factor scores against quantities bought since ``since``."""
    ensure_utc(spark)
    cf, pf = _factors(spark, tables_dir)
    holdout = (
        read_purchases(spark, tables_dir)
        .where(F.col("ts") >= timestamp_lit(since))
        .groupBy("customer_id", "sku")
        .agg(F.sum("quantity").cast("double").alias("rating"))
    )
    return holdout_metrics(holdout, cf, pf)


def recommend_top_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-scoring products of every customer with factors."""
    cf, pf = _factors(spark, tables_dir)
    return top_n_products(cf, pf, n)


def recommendation_coverage(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Share of the catalogue in anyone's top ``n``, and the share of units sold on those products."""
    cf, pf = _factors(spark, tables_dir)
    top = top_n_products(cf, pf, n).select("customer_id", "sku")
    sales = read_purchases(spark, tables_dir).select("sku", "quantity")
    return catalogue_coverage(top, pf, sales)


def similar_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products most similar to each product, for its page in the shop."""
    return factors.similar_products(read_table(spark, tables_dir, "product_factors"), n)


def _new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of the customers that the saved recommender does not know, from their own purchases."""
    cf, pf = _factors(spark, tables_dir)
    sales = read_purchases(spark, tables_dir).join(cf.select("customer_id"), "customer_id", "left_anti")
    return materialize(factors.fold_in_customers(sales, pf))


def recommend_new_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best products of every customer who joined after the recommender was trained."""
    return top_n_products(_new_customers(spark, tables_dir), read_table(spark, tables_dir, "product_factors"), n)


def email_campaign_messages(spark: SparkSession, tables_dir: str, n: int = 10, sink_options: dict | None = None) -> DataFrame:
    """One message per customer in a marketing audience, with the products recommended to them."""
    cf, pf = _factors(spark, tables_dir)
    known = cf.select("customer_id", F.col("features").cast("array<double>").alias("features"))
    sink = sink_options or {"transport": "file", "path": run_dir(spark, "campaign-messages")}
    return campaign_messages(audience_members(spark, tables_dir), known.union(_new_customers(spark, tables_dir)), pf, sink, n)


def also_bought(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products that a product's buyers most typically also buy, straight from the sales."""
    return co_purchases.also_bought(read_purchases(spark, tables_dir).filter("quantity > 0"), n)


def churn_offers(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, previous: str = "2020-12-01 00:00:00",
                 model_location: str | None = None, sink_options: dict | None = None) -> DataFrame:
    """One offer per customer who came to be at risk of leaving since the ``previous`` run.

    The churn model is the one saved at ``model_location``; without a location,
    one is trained first.
    """
    sales = read_purchases(spark, tables_dir)
    where = model_location or run_dir(spark, "churn-model")
    labels = None if model_location else churn_labels(sales, DEFAULT_CUTOFF)
    before = score_churn_risk(spark, sales, where, previous, labels, retrain=not model_location)
    customers = offers.newly_at_risk(score_churn_risk(spark, sales, where, as_of), before)
    sink = sink_options or {"transport": "file", "path": run_dir(spark, "churn-offers")}
    return offers.churn_offers(customers, sales, *_factors(spark, tables_dir), sink, as_of)
