"""Readers for the shop's stored tables.

Tables are Parquet files named ``<name>.parquet`` in one folder.  Readers
select the needed columns as early as possible so Parquet reads only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PURCHASE_COLUMNS = ["customer_id", "sku", "quantity", "ts", "unit_price"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table.

    All times of the shop are UTC, so the session computes in UTC from here on.
    """
    from basketlens.session import ensure_utc

    ensure_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def valid_purchase(df: DataFrame | None = None) -> Column:
    """A purchase row is usable when no sale field is null and the price is a number."""
    cond = F.lit(True)
    for name in PURCHASE_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond & ~F.isnan(F.col("unit_price"))


def valid_purchases(purchases: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Purchase rows with every sale field present and a numeric price.

    Equal rows stay: a sale has no id, so repeats are separate sales.
    """
    cols = PURCHASE_COLUMNS + [c for c in (extra or []) if c not in PURCHASE_COLUMNS]
    return purchases.select(*cols).where(valid_purchase())


def read_purchases(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Valid purchases of a tables folder."""
    return valid_purchases(read_table(spark, tables_dir, "purchases"), extra)
