"""Streaming churn risk: stored history carried forward with the transaction topic.

The stream's state is the running profile of each customer's live sales.  A
micro-batch adds the history of the customers it changed and scores them with
a saved model; nothing is fitted inside the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.churn import with_churn_probability
from basketlens.operators.rfm import DEFAULT_AS_OF, merge_states, rfm_from_state
from basketlens.plans.churn import publish_at_risk
from basketlens.plans.snapshot import RfmSnapshot
from basketlens.streaming.common import batch_write_time, write_keyed_batch
from basketlens.streaming.segments import running_state


def start_churn_scoring(
    records: DataFrame,
    history: RfmSnapshot,
    model,
    table: str,
    checkpoint: str,
    as_of: str | None = DEFAULT_AS_OF,
    at_risk: float = 0.5,
    index_sink: dict | None = None,
    write_time: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the churn risk of every customer with live sales current in a keyed table.

    ``history`` holds the state of stored sales that the topic does not hold; a
    micro-batch reads only the parts of it with customers of the batch.  Those
    without history are scored on their live sales.  Without ``as_of``, recency counts to the current time.
    Customers with a probability of ``at_risk`` or more go to the churn index of
    the day when ``index_sink`` is given.
    """
    spark = records.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            profiles = rfm_from_state(merge_states(batch.unionByName(history.state(batch))), as_of or F.current_timestamp())
            scored = with_churn_probability(model, profiles).withColumn("at_risk", F.col("probability") >= at_risk).persist()
            try:
                write_keyed_batch(scored, table, ["customer_id"], batch_id)
                if index_sink:
                    publish_at_risk(scored.where("at_risk"), index_sink, batch_write_time(spark, table, batch_id, write_time))
            finally:
                scored.unpersist()
        finally:
            batch.unpersist()

    writer = running_state(records).writeStream.outputMode("update").foreachBatch(sink)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
