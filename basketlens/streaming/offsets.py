"""Which topic positions were seen, remembered as intervals of offsets.

A topic partition that arrives without gaps is one interval, however many
records it has, so the memory grows with the gaps and not with the records.
Offsets are cut into blocks, so that a partition with a large share of all
records is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.plans.keyed_table import KeyedTable
from basketlens.session import materialize
from basketlens.sources.topic import TOPIC_KEY, parse_topic_values

#: Offsets of a block.
BLOCK = 1 << 20
INTERVALS = "block string, topic string, partition int, first bigint, last bigint, day date"
COUNTS = "topic string, partition int, day date, records bigint, valid bigint, rejected bigint, repeats bigint"


def _block() -> Column:
    return F.concat_ws("/", "topic", "partition", F.floor(F.col("offset") / BLOCK))


def _joined(rows: DataFrame) -> DataFrame:
    """Intervals of a block that touch or overlap as one; ``day`` is that of its first position."""
    by_first = Window.partitionBy("block").orderBy("first", "last")
    reach = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_new", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    rows = rows.withColumn("_island", F.sum("_new").over(by_first.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("block", "topic", "partition", "_island").agg(
        F.min_by("day", "first").alias("day"), F.min("first").alias("first"), F.max("last").alias("last")
    )


class SeenOffsets:
    """The positions that earlier batches of a stream had."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, "block", INTERVALS)

    def fresh(self, records: DataFrame) -> DataFrame:
        """One row of each position that is new; ``records`` has :data:`TOPIC_KEY`.

        ``records`` are looked through twice once there are earlier positions.
        """
        rows = records.dropDuplicates(TOPIC_KEY)
        if not self.table.written:
            return rows
        rows = rows.withColumn("block", _block())
        known = self.table.read_keys(rows).select("block", F.col("first").alias("offset"), F.col("last").alias("_last"))
        # Intervals sort before the positions that they hold.
        order = Window.partitionBy("block").orderBy("offset", F.col("_last").isNull())
        both = rows.unionByName(known, allowMissingColumns=True).withColumn("_reach", F.max("_last").over(order))
        return both.filter("_last IS NULL AND (_reach IS NULL OR _reach < offset)").drop("block", "_last", "_reach")

    def add(self, positions: DataFrame, change: str) -> bool:
        """Remember positions (:data:`TOPIC_KEY` and ``produced_at``); a change of a known name adds nothing."""
        by_offset = Window.partitionBy("block").orderBy("offset")
        rows = positions.select(*TOPIC_KEY, F.to_date("produced_at").alias("day"), _block().alias("block"))
        runs = rows.withColumn("_run", F.col("offset") - F.row_number().over(by_offset))
        runs = runs.groupBy("block", "topic", "partition", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.min_by("day", "offset").alias("day"))
        return self.table.update(runs, change, _joined)

    def missing(self) -> DataFrame:
        """(topic, partition, day, missing): offsets skipped just before the positions of a day."""
        before = F.lag("last").over(Window.partitionBy("topic", "partition").orderBy("first"))
        gaps = self.table.read().withColumn("missing", F.coalesce(F.col("first") - before - 1, F.lit(0)))
        return gaps.groupBy("topic", "partition", "day").agg(F.sum("missing").alias("missing"))


def _counts_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/counts", "day", COUNTS)


def start_topic_audit(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count good, rejected and repeated records of a topic by partition and day; :func:`topic_audit` reads the result.

    ``records`` may repeat positions, in one batch or over several.
    """
    spark = records.sparkSession
    seen, counts = SeenOffsets(spark, f"{root}/seen"), _counts_table(spark, root)
    group = ["topic", "partition", "day"]

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*group).agg(*(F.sum(c).alias(c) for c in ("records", "valid", "rejected", "repeats")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_topic_values(batch).select(*TOPIC_KEY, "produced_at", "valid"))
        fresh = materialize(seen.fresh(parsed))
        one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        day = F.to_date("produced_at").alias("day")
        good = F.col("valid").cast("bigint")
        first = fresh.select("topic", "partition", day, one.alias("records"), good.alias("valid"), (one - good).alias("rejected"), (-one).alias("repeats"))
        every = parsed.select("topic", "partition", day, none.alias("records"), none.alias("valid"), none.alias("rejected"), one.alias("repeats"))
        # The counts come first: a batch cut off between the two steps finds the same positions new again.
        counts.update(merged(first.unionByName(every)), f"batch {batch_id}", merged)
        seen.add(fresh, f"batch {batch_id}")

    writer = records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def topic_audit(spark: SparkSession, root: str) -> DataFrame:
    """(topic, partition, day, records, valid, rejected, repeats, missing) of all that the audit stream has read."""
    missing = SeenOffsets(spark, f"{root}/seen").missing()
    rows = _counts_table(spark, root).read().join(missing, ["topic", "partition", "day"], "left")
    return rows.withColumn("missing", F.coalesce("missing", F.lit(0)).cast("bigint"))
