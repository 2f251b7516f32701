"""Segments of live customers under models that are retrained while the stream runs.

Every micro-batch looks up which models are saved and since when each holds,
and writes that down, so a batch that is replayed uses the same ones.  A sale
belongs to the model in force when it was produced.  The sales of each customer
and model are summed in a keyed table, of which a batch reads and writes only
the parts with its customers; all results follow from these sums, in whatever
order and batches the sales arrive.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import timestamp_lit, to_micros
from basketlens.operators import rfm as rfm_ops
from basketlens.operators.centroids import load_segment_model
from basketlens.plans.keyed_table import KeyedTable
from basketlens.plans.snapshot import STATE_SCHEMA, RfmSnapshot
from basketlens.session import list_names, materialize, read_text_file, versions, write_text_file
from basketlens.sinks.bulk import write_documents
from basketlens.sinks.documents import SEGMENT_INDEX, cluster_document, daily_index, segment_document_id
from basketlens.streaming.common import batch_write_time, write_keyed_batch
from basketlens.streaming.topic import valid_transactions

#: Key of the result table.
KEY = ["model", "customer_id"]


def models_of_batch(spark: SparkSession, location: str, table: str, batch_id: int) -> tuple[list[list], int]:
    """([microseconds since 1970, folder] of the models saved when the batch was first tried, how many of them the batch before knew)."""
    found = versions(spark, location)
    if not found:
        raise FileNotFoundError(f"no segment model at {location}")
    folder = f"{table}/_models"
    write_text_file(spark, f"{folder}/{batch_id:012d}.json", json.dumps(found))
    earlier = [name for name in list_names(spark, folder) if name < f"{batch_id:012d}"][-1:]
    models, *before = (json.loads(read_text_file(spark, f"{folder}/{name}")) for name in [f"{batch_id:012d}.json", *earlier])
    return models, len(before[0]) if before else len(models)


def start_retrained_scoring(
    records: DataFrame,
    history: RfmSnapshot,
    model_location: str,
    table: str,
    checkpoint: str,
    as_of: str | None = None,
    index_sink: dict | None = None,
    write_time: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the segments of all customers with live sales current, by model, in a keyed table.

    Models are numbered from 1 in the order of their times.  The profile of a
    customer under a model covers their history and all live sales up to the end
    of that model; recency counts to the next takeover, under the last model to
    ``as_of`` or to the current time.  The segment under a customer's latest model
    goes to the process index of the day when ``index_sink`` is given.
    """
    spark = records.sparkSession
    states = KeyedTable(spark, f"{table}/_sales", "customer_id", f"{STATE_SCHEMA}, model int")

    def sink(batch: DataFrame, batch_id: int) -> None:
        models, known = models_of_batch(spark, model_location, table, batch_id)
        number = sum(((F.col("produced_at") >= F.timestamp_micros(F.lit(since))).cast("int") for since, _ in models[1:]), F.lit(1))
        fresh = materialize(rfm_ops.rfm_state(batch.withColumn("model", number), ["model"]))
        states.update(fresh, f"batch {batch_id}", lambda rows: rfm_ops.merge_states(rows, ["model"]))

        if len(models) > known:  # the last model has ended, so all its customers get their final recency
            rows = states.read(session=batch.sparkSession).join(fresh.select("customer_id").distinct().withColumn("changed", F.lit(True)), "customer_id", "left")
            wanted = F.col("changed") | (F.col("model") >= known)
        else:
            rows, wanted = states.read_keys(fresh), F.lit(True)
        past = history.state(rows).withColumn("model", F.lit(0))
        rows = rfm_ops.running_state(rows.unionByName(past, allowMissingColumns=True), "model")
        rows = rows.withColumn("latest", F.col("model") == F.max("model").over(Window.partitionBy("customer_id")))
        rows = materialize(rows.filter((F.col("model") > 0) & wanted))

        scored = None
        for n in sorted(r[0] for r in rows.select("model").distinct().collect()):
            end = F.timestamp_micros(F.lit(models[n][0])) if n < len(models) else timestamp_lit(as_of) if as_of else F.current_timestamp()
            model = load_segment_model(spark.read.parquet(f"{models[n - 1][1]}/centers"))
            profiles = rfm_ops.rfm_from_state(rows.filter(F.col("model") == n), end, keep=("latest",))
            part = model.assign(profiles).select(F.lit(n).alias("model"), *rfm_ops.RFM_COLUMNS, "cluster", "latest")
            scored = part if scored is None else scored.unionByName(part)
        if scored is None:
            return
        scored = materialize(scored)
        write_keyed_batch(scored.drop("latest"), table, KEY, batch_id)
        if index_sink:
            index = daily_index(SEGMENT_INDEX, timestamp_lit(batch_write_time(spark, table, batch_id, write_time)))
            doc_id = segment_document_id(F.col("customer_id"))
            document = cluster_document(doc_id, F.col("customer_id"), F.col("cluster"))
            write_documents(scored.filter("latest").select(index.alias("index"), doc_id.alias("doc_id"), document.alias("doc")), batch_size=10, **index_sink)

    writer = valid_transactions(records).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
