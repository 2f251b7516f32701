"""Per-sale units, customer profiles, percentiles, bounds and features.

Every function takes ``(spark, tables_dir)`` plus keyword parameters with the
shop's defaults, reads the stored tables it needs and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import double_text, integer_text, iso_millis_text, line_value_exact, line_value_large, total_value
from basketlens.operators import rfm as rfm_ops
from basketlens.operators.features import fit_scaler, hashed_features
from basketlens.operators.percentiles import exact_percentiles
from basketlens.operators.trim import bounds_dict, rfm_bounds as bounds_of, trim_outliers
from basketlens.session import ensure_utc, materialize
from basketlens.sources.tables import read_purchases

AS_OF = rfm_ops.DEFAULT_AS_OF


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_purchases(spark, tables_dir)


def unit_recency(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Whole days from each sale to ``as_of``, truncated toward zero."""
    return _sales(spark, tables_dir).select(
        "customer_id", "ts", rfm_ops.unit_recency(F.col("ts"), as_of).alias("unit_recency")
    )


def unit_monetary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line value of each sale: quantity x unit price."""
    return _sales(spark, tables_dir).select(
        "customer_id",
        "sku",
        "quantity",
        "unit_price",
        rfm_ops.unit_monetary(F.col("quantity"), F.col("unit_price")).alias("unit_monetary"),
    )


def transaction_units(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each sale as (customer, time, unit recency, unit monetary)."""
    return rfm_ops.transaction_units(_sales(spark, tables_dir), as_of)


def transaction_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text key ``customer_sku-price-quantity_date`` of each sale."""
    key = F.concat(
        integer_text(F.col("customer_id")),
        F.lit("_"),
        integer_text(F.col("sku")),
        F.lit("-"),
        double_text(F.col("unit_price")),
        F.lit("-"),
        integer_text(F.col("quantity")),
        F.lit("_"),
        iso_millis_text(F.col("ts")),
    )
    return _sales(spark, tables_dir).select("customer_id", "sku", key.alias("txn_key"))


def customer_recency(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Whole days from each customer's latest sale to ``as_of``."""
    return rfm_ops.customer_recency(_sales(spark, tables_dir), as_of)


def customer_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of sale rows per customer, repeats and returns included."""
    return rfm_ops.customer_frequency(_sales(spark, tables_dir))


def customer_monetary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total spend per customer, returns subtracting."""
    return rfm_ops.customer_monetary(_sales(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One recency / frequency / monetary profile per customer."""
    return rfm_ops.customer_rfm(_sales(spark, tables_dir), as_of)


def customer_rfm_literal(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The profile under the legacy literal rules."""
    return rfm_ops.customer_rfm_literal(_sales(spark, tables_dir), as_of)


def percentile_nist(spark: SparkSession, tables_dir: str, ps: tuple[float, ...] = (5.0, 50.0, 95.0)) -> DataFrame:
    """Exact type-6 percentiles of quantity and unit price over all sales."""
    sales = _sales(spark, tables_dir)
    long = sales.select(
        F.explode(
            F.array(
                F.struct(F.lit("quantity").alias("metric"), F.col("quantity").cast("double").alias("value")),
                F.struct(F.lit("unit_price").alias("metric"), F.col("unit_price").alias("value")),
            )
        ).alias("mv")
    ).select("mv.metric", "mv.value")
    return exact_percentiles(long, list(ps))


def _profiles(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    return rfm_ops.customer_rfm(_sales(spark, tables_dir), as_of)


def rfm_bounds(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Exact 5th and 95th percentiles of each metric over all profiles."""
    profiles = _profiles(spark, tables_dir, as_of).persist()
    try:
        return _collected_bounds(profiles, True)
    finally:
        profiles.unpersist()


def _collected_bounds(profiles: DataFrame, exact: bool) -> DataFrame:
    bounds = bounds_dict(bounds_of(profiles, exact=exact))
    spark = profiles.sparkSession
    return spark.createDataFrame(
        [(m, lo, hi) for m, (lo, hi) in sorted(bounds.items())], "metric string, p5 double, p95 double"
    )


def rfm_bounds_approx(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate 5th and 95th percentiles, one aggregation pass."""
    return bounds_of(_profiles(spark, tables_dir, as_of), exact=False)


def trimmed_profiles(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, inclusive: bool = False):
    """(all profiles, kept profiles); the profiles are materialized once."""
    profiles = materialize(_profiles(spark, tables_dir, as_of))
    bounds = bounds_dict(bounds_of(profiles, exact=True))
    return profiles, trim_outliers(profiles, bounds, inclusive)


def rfm_trim_outliers(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers strictly inside the 5th and 95th percentiles on all metrics."""
    _, kept = trimmed_profiles(spark, tables_dir, as_of)
    return kept


def rfm_trim_inclusive(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers within the bounds, bounds included."""
    _, kept = trimmed_profiles(spark, tables_dir, as_of, inclusive=True)
    return kept


def rfm_features(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Standardized profiles of all customers, scaled by the kept customers."""
    profiles, kept = trimmed_profiles(spark, tables_dir, as_of)
    scaler = fit_scaler(kept)
    return scaler.standardize(profiles).select("customer_id", "z_recency", "z_frequency", "z_monetary")


def rfm_hashed_features(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The legacy hashed feature vector of each kept customer."""
    _, kept = trimmed_profiles(spark, tables_dir, as_of)
    return hashed_features(kept)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month, and for how much."""
    month = F.trunc("ts", "month").alias("month")
    value = (F.col("quantity"), F.col("unit_price"))
    active = _sales(spark, tables_dir).groupBy("customer_id", month).agg(F.sum(line_value_exact(*value)).alias("exact"), F.sum(line_value_large(*value)).alias("large"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    months = active.groupBy("cohort", "month").agg(F.count("*").alias("customers"), total_value(F.sum("exact"), F.sum("large")).alias("revenue"))
    members = F.first("customers").over(Window.partitionBy("cohort").orderBy("month"))
    later = F.months_between("month", "cohort").cast("int")
    return months.select("cohort", later.alias("months_later"), "customers", (F.col("customers") / members).alias("retention"), "revenue")
