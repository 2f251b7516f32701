"""Decoding of transaction topic records (Kafka source shape).

A record is ``key, value (binary), topic, partition, offset, timestamp, ...``.
The value must be UTF-8 text holding one JSON transaction; the key is not
used.  A topic position ``(topic, partition, offset)`` is one sale, so
repeated captures of a position count once, while equal values at different
offsets are separate sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import spread
from basketlens.sources.formats import parse_json_transactions

TOPIC_KEY = ["topic", "partition", "offset"]
DECODED_COLUMNS = TOPIC_KEY + ["customer_id", "sku", "quantity", "ts", "unit_price", "produced_at"]


def parse_topic_values(records: DataFrame) -> DataFrame:
    """Decode every record: typed fields, ``valid`` and ``reason`` (no dedup)."""
    text = F.col("value").cast("string")
    staged = records.select(
        *TOPIC_KEY,
        F.col("timestamp").alias("produced_at"),
        F.when(F.col("value").isNotNull() & F.is_valid_utf8(text), text).alias("line"),
        F.col("value").isNull().alias("_tombstone"),
        (F.col("value").isNotNull() & ~F.is_valid_utf8(text)).alias("_bad_utf8"),
    )
    parsed = parse_json_transactions(staged, value="line")
    reason = (
        F.when(F.col("_tombstone"), F.lit("tombstone (null value)"))
        .when(F.col("_bad_utf8"), F.lit("value is not valid UTF-8"))
        .otherwise(F.col("reason"))
    )
    return parsed.select(
        *TOPIC_KEY,
        "customer_id",
        "sku",
        "quantity",
        "ts",
        "unit_price",
        "produced_at",
        "line",
        # A null line (tombstone, bad UTF-8) never parses, so the cheap flag covers it.
        F.col("valid").alias("valid"),
        reason.alias("reason"),
    )


def decode_topic_records(records: DataFrame) -> DataFrame:
    """Valid sales of a batch of records, one row per topic position.

    Parsing is narrow; only the small typed columns of valid rows reach the
    de-duplicating shuffle.
    """
    return (
        parse_topic_values(spread(records))
        .where("valid")
        .select(*DECODED_COLUMNS)
        .dropDuplicates(TOPIC_KEY)
    )
