"""Streams over the transaction topic.

The source is Kafka in production (:func:`read_kafka`) or a folder of
captured records with the same columns (:func:`read_captured`).  A topic
position counts once.  Kafka hands out each position once and the query's
checkpoint holds the next one, so nothing else is remembered.  Captures may
repeat a position; their reader therefore de-duplicates on (topic, partition,
offset) in the query's state, which grows with the capture.  A stream that
remembers intervals of offsets instead (:mod:`basketlens.streaming.offsets`)
needs memory only for gaps.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.sources.topic import DECODED_COLUMNS, TOPIC_KEY, parse_topic_values
from basketlens.streaming.common import ANY_AGE, write_batch
from basketlens.streaming.offsets import SeenOffsets

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = "transactions",
               starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to the transaction topic (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def read_captured(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, repeats: bool = False) -> DataFrame:
    """Captured topic records stored as Parquet files, read as a stream.

    Each topic position comes once, or with ``repeats`` as often as it was captured.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path) if repeats else reader.parquet(path).dropDuplicates(TOPIC_KEY)


def valid_transactions(records: DataFrame) -> DataFrame:
    """Valid sales of the stream (typed columns only)."""
    return parse_topic_values(records).where("valid").select(*DECODED_COLUMNS)


def start_topic_transactions(
    records: DataFrame,
    output: str,
    checkpoint: str,
    rejects: str | None = None,
    trigger: dict | None = None,
    seen: SeenOffsets | None = None,
) -> StreamingQuery:
    """Decode the topic into a table of sales; undecodable records go to ``rejects``.

    ``records`` may repeat positions if ``seen`` remembers them from batch to batch.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = batch
        if seen and seen.table.written:  # else its records would be read and parsed for every look at them
            parsed.persist(StorageLevel.DISK_ONLY)
        batch = (seen.fresh(parsed) if seen else parsed).persist()
        try:
            write_batch(batch.where("valid").select(*DECODED_COLUMNS), output, batch_id)
            if rejects:
                bad = batch.where(~F.col("valid")).select(*TOPIC_KEY, "produced_at", "line", "reason")
                write_batch(bad, rejects, batch_id)
            if seen:  # last, so that a batch cut off before finds the same positions new again
                seen.add(batch, f"batch {batch_id}")
        finally:
            batch.unpersist()
            parsed.unpersist()

    writer = parse_topic_values(records).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
