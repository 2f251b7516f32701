"""Streams over landed CSV files: live transactions and their ratings.

New files of a task folder are picked up oldest first (by modification
time); the file source's checkpoint records the files already read, so a
restart neither loses nor repeats a file.  Each micro-batch is parsed once,
split into valid and rejected lines, and written per batch (see
:mod:`basketlens.streaming.common`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import dot_double, double_text, integer_text, timestamp_lit
from basketlens.sinks.bulk import write_documents
from basketlens.sinks.documents import RATING_INDEX, daily_index, rating_document, stable_id
from basketlens.sources.formats import parse_csv_transactions
from basketlens.sources.landing import folder_prefix, in_folder
from basketlens.session import qualify
from basketlens.streaming.common import ANY_AGE, batch_write_time, read_batches, write_batch

TXN = ["customer_id", "sku", "quantity", "ts", "unit_price", "path"]


def read_landing_stream(
    spark: SparkSession, root: str, task: str = "Recommendations", phase: str = "Process",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of new files in one task folder, with their file path, as a stream."""
    bucket = qualify(spark, root)
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder_prefix(task, phase, bucket))
    return lines.select(F.col("_metadata.file_path").alias("path"), "value").where(
        in_folder(F.col("path"), task, phase, bucket)
    )


def start_file_transactions(
    lines: DataFrame, output: str, checkpoint: str, rejects: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Typed transactions of every valid CSV line; bad lines are quarantined with their path."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_csv_transactions(batch).persist()
        try:
            write_batch(parsed.where("valid").select(*TXN), output, batch_id)
            if rejects:
                write_batch(parsed.where(~F.col("valid")).select("path", "value", "reason"), rejects, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def rating_line(customer_id, sku, rating):
    """``Rating(<customer>,<sku>,<rating>)`` text."""
    return F.concat(
        F.lit("Rating("), integer_text(customer_id), F.lit(","), integer_text(sku), F.lit(","),
        double_text(rating), F.lit(")"),
    )


def start_rating_scoring(
    lines: DataFrame,
    customer_factors: DataFrame,
    product_factors: DataFrame,
    checkpoint: str,
    predictions: str | None = None,
    scored_table: str | None = None,
    rejects: str | None = None,
    index_sink: dict | None = None,
    index_base: str = RATING_INDEX,
    write_time: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score every new sale's (customer, product) pair and publish the ratings.

    Per micro-batch: rejected lines to ``rejects``; ``Rating(c,s,r)`` text to
    ``predictions`` (only when a path is given); scored rows to
    ``scored_table``; rating documents to the daily index.
    """
    spark = lines.sparkSession
    factors_c, factors_p = customer_factors, product_factors
    outputs = sum(map(bool, (predictions, scored_table, index_sink)))  # a single one needs no cache

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_csv_transactions(batch).persist()
        try:
            if rejects:
                write_batch(parsed.where(~F.col("valid")).select("path", "value", "reason"), rejects, batch_id)
            valid = parsed.where("valid").select("path", "value", "customer_id", "sku")
            scored = _score_with_ids(valid, factors_c, factors_p)
            if outputs > 1:
                scored.persist()
            try:
                if predictions:
                    out = scored.select(rating_line(F.col("customer_id"), F.col("sku"), F.col("rating")).alias("value"))
                    write_batch(out, predictions, batch_id, fmt="text")
                if scored_table:
                    write_batch(scored.select("customer_id", "sku", "rating"), scored_table, batch_id)
                if index_sink:
                    when = batch_write_time(spark, checkpoint, batch_id, write_time)
                    docs = scored.select(
                        daily_index(index_base, timestamp_lit(when)).alias("index"),
                        "doc_id",
                        rating_document(F.col("customer_id"), F.col("sku"), F.col("rating")).alias("doc"),
                    )
                    write_documents(docs, batch_size=10, **index_sink)
            finally:
                scored.unpersist()
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


COPIES_PER_CHUNK = 100_000


def _score_with_ids(valid: DataFrame, customer_factors: DataFrame, product_factors: DataFrame) -> DataFrame:
    """Score valid lines; each keeps an id from its file, text and ordinal among equal lines.

    Equal lines of a file are counted first (combined map-side), scored once,
    and expanded back to one row per line.  A line repeated very often is
    expanded in chunks of ``COPIES_PER_CHUNK`` spread over tasks, so no group
    of copies lands in a single task.
    """
    copies = valid.groupBy("path", "value", "customer_id", "sku").agg(F.count(F.lit(1)).alias("copies"))
    cf = customer_factors.select("customer_id", F.col("features").alias("cf"))
    pf = product_factors.select("sku", F.col("features").alias("pf"))
    scored = copies.join(cf, "customer_id", "inner").join(pf, "sku", "inner").select(
        "path", "value", "customer_id", "sku", "copies", dot_double(F.col("cf"), F.col("pf")).alias("rating")
    )
    chunk = F.lit(COPIES_PER_CHUNK)
    chunks = scored.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / chunk).cast("int"))).alias("_chunk")
    )
    spread_out = chunks.repartition("path", "value", "_chunk")
    first = F.col("_chunk") * chunk + 1
    last = F.least((F.col("_chunk") + 1) * chunk, F.col("copies"))
    rows = spread_out.select("*", F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("_n"))
    return rows.select(
        "customer_id",
        "sku",
        "rating",
        stable_id("rating", F.col("path"), F.col("value"), F.col("_n")).alias("doc_id"),
    )


def read_rating_lines(spark: SparkSession, predictions: str) -> DataFrame:
    """Parse ``Rating(c,s,r)`` lines written by the stream back into columns."""
    raw = read_batches(spark, predictions, schema="value string, batch_id int", fmt="text")
    pattern = r"^Rating\((-?[0-9]+),(-?[0-9]+),(.*)\)$"
    return raw.select(
        "value",
        F.regexp_extract("value", pattern, 1).cast("bigint").alias("customer_id"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("sku"),
        F.regexp_extract("value", pattern, 3).cast("double").alias("rating"),
    )
