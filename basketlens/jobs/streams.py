"""Streaming reports over the captured transaction topic.

Each report runs its stream to completion over the stored capture
(``availableNow``), with its checkpoint and outputs in a fresh folder below
the shared folder, and returns the stream's final output read back.  In
production the same ``start_*`` functions run on a Kafka source with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import timestamp_lit
from basketlens.operators import rfm as rfm_ops
from basketlens.operators.churn import churn_labels
from basketlens.operators.trim import bounds_dict, rfm_bounds, trim_outliers
from basketlens.plans.churn import churn_prediction, load_churn_model
from basketlens.plans.segmentation import fit_hashed_segments, load_hashed_segments, refresh_segments, save_centers
from basketlens.plans.snapshot import RfmSnapshot
from basketlens.session import ensure_utc, materialize, run_dir
from basketlens.sources.tables import read_purchases, read_table
from basketlens.streaming import aging, recommendations, retrained
from basketlens.streaming import churn as churn_stream
from basketlens.streaming import segments as seg_stream
from basketlens.streaming import topic as topic_stream
from basketlens.streaming.common import read_batches, read_keyed
from basketlens.streaming.offsets import SeenOffsets, start_topic_audit, topic_audit
from basketlens.jobs.segments import saved_segment_model

AS_OF = rfm_ops.DEFAULT_AS_OF
#: Sales received earlier are history, later ones come from the topic.
LIVE_SINCE = "2020-11-02 00:00:00"


def topic_capture_path(tables_dir: str) -> str:
    """A pattern matching exactly the stored capture file (the file source needs a folder or pattern)."""
    return f"{tables_dir.rstrip('/')}/topic_records.parque[t]"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return topic_stream.read_captured(spark, topic_capture_path(tables_dir))


def stream_topic_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded, de-duplicated sales of the topic stream."""
    ensure_utc(spark)
    out, rejects, ck = run_dir(spark, "topic-sales"), run_dir(spark, "topic-rejects"), run_dir(spark, "topic-ck")
    records = topic_stream.read_captured(spark, topic_capture_path(tables_dir), repeats=True)
    topic_stream.start_topic_transactions(records, out, ck, rejects, seen=SeenOffsets(spark, run_dir(spark, "topic-seen"))).awaitTermination()
    return read_batches(spark, out).drop("batch_id")


def stream_event_features(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stateless legacy per-sale features: day of year, unit recency, line value."""
    out, ck = run_dir(spark, "event-features"), run_dir(spark, "event-features-ck")
    feats = seg_stream.event_features(_records(spark, tables_dir), as_of)
    seg_stream.start_to_table(feats, out, ck).awaitTermination()
    return spark.read.parquet(out)


def stream_running_rfm(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each customer's running RFM, upserted per micro-batch; the keyed table at the end."""
    table, ck = run_dir(spark, "running-rfm"), run_dir(spark, "running-rfm-ck")
    seg_stream.start_running_rfm(_records(spark, tables_dir), table, ck, as_of).awaitTermination()
    return read_keyed(spark, table, ["customer_id"]).select("customer_id", "last_ts", "recency", "frequency", "monetary")


def stream_segment_scoring(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Current segment of every customer of the topic stream, by the saved model."""
    model = saved_segment_model(spark, tables_dir)
    table, ck = run_dir(spark, "segment-table"), run_dir(spark, "segment-ck")
    index = {"transport": "file", "path": run_dir(spark, "segment-index")}
    records = _records(spark, tables_dir)
    rejects = seg_stream.start_topic_rejects(records, run_dir(spark, "segment-rejects"), run_dir(spark, "segment-rejects-ck"))
    scoring = seg_stream.start_segment_scoring(
        records, model, table, ck, as_of, index_sink=index, write_time="2021-01-01 23:59:59",
        predictions=run_dir(spark, "segment-predictions"),
    )
    scoring.awaitTermination()
    rejects.awaitTermination()
    return read_keyed(spark, table, ["customer_id"]).select("customer_id", "recency", "frequency", "monetary", "cluster")


def stream_segment_per_event(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, k: int = 5,
                             model_location: str | None = None) -> DataFrame:
    """Literal per-sale segments from hashed event features, by the model saved at ``model_location``.

    Without a location, a model of ``k`` segments is fitted to the purchases first.
    """
    if model_location:
        model = load_hashed_segments(spark, model_location)
    else:
        profiles = materialize(rfm_ops.customer_rfm(read_purchases(spark, tables_dir), as_of))
        model, _, _ = fit_hashed_segments(trim_outliers(profiles, bounds_dict(rfm_bounds(profiles))), range(k, k + 1))
    out, ck = run_dir(spark, "per-event"), run_dir(spark, "per-event-ck")
    scored = seg_stream.per_event_segments(_records(spark, tables_dir), model, as_of)
    seg_stream.start_to_table(scored, out, ck).awaitTermination()
    return spark.read.parquet(out)


def _history(spark: SparkSession, sales: DataFrame) -> RfmSnapshot:
    """The stored state of the sales that were received before the topic's records."""
    history = RfmSnapshot(spark, run_dir(spark, "history"))
    history.create(sales, "history")
    return history


def _received_before(spark: SparkSession, tables_dir: str, moment: str) -> DataFrame:
    return read_purchases(spark, tables_dir, ["received_at"]).where(F.col("received_at") < timestamp_lit(moment)).drop("received_at")


def stream_churn_scoring(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, live_since: str = LIVE_SINCE,
                         cutoff: str = "2020-05-01 00:00:00", model_location: str | None = None) -> DataFrame:
    """Churn risk of every customer of the topic stream, over their live sales and those received before ``live_since``.

    The model is the one saved at ``model_location``; without a location, one is
    trained on the history first.  Customers at risk go to the churn index.
    """
    sales = _received_before(spark, tables_dir, live_since)
    if not model_location:
        model_location = run_dir(spark, "churn-model")
        churn_prediction(spark, churn_labels(sales, cutoff), model_location)
    model = load_churn_model(spark, model_location)
    records = _records(spark, tables_dir)
    rejects = seg_stream.start_topic_rejects(records, run_dir(spark, "churn-rejects"), run_dir(spark, "churn-rejects-ck"))
    table, index = run_dir(spark, "churn-table"), {"transport": "file", "path": run_dir(spark, "churn-index")}
    history = _history(spark, sales)
    scoring = churn_stream.start_churn_scoring(
        records, history, model, table, run_dir(spark, "churn-ck"), as_of, index_sink=index, write_time=as_of
    )
    scoring.awaitTermination()
    rejects.awaitTermination()
    return read_keyed(spark, table, ["customer_id"])


def stream_retrained_segments(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, live_since: str = LIVE_SINCE,
                              takeovers: tuple[str, ...] = ("2020-11-16 00:00:00", "2020-12-16 00:00:00")) -> DataFrame:
    """Segments of all customers of the topic stream, each sale under the model in force when it was produced.

    The saved model is number 1.  At each of ``takeovers`` a model retrained on the
    sales received by then takes over, starting from the centres of the one before.
    """
    location = run_dir(spark, "segment-models")
    save_centers(spark, saved_segment_model(spark, tables_dir), location, live_since)
    for moment in takeovers:
        refresh_segments(spark, _received_before(spark, tables_dir, moment), location, moment, moment, keep_without_customers=True)
    records = _records(spark, tables_dir)
    rejects = seg_stream.start_topic_rejects(records, run_dir(spark, "retrained-rejects"), run_dir(spark, "retrained-rejects-ck"))
    table, index = run_dir(spark, "retrained-segments"), {"transport": "file", "path": run_dir(spark, "segment-index")}
    history = _history(spark, _received_before(spark, tables_dir, live_since))
    scoring = retrained.start_retrained_scoring(records, history, location, table, run_dir(spark, "retrained-ck"), as_of, index, write_time=as_of)
    scoring.awaitTermination()
    rejects.awaitTermination()
    return read_keyed(spark, table, retrained.KEY)


def stream_segment_changes(spark: SparkSession, tables_dir: str, first: str = "2020-11-02", until: str = "2021-01-01") -> DataFrame:
    """Every customer's changes of segment from midnight to midnight, also those of customers who stopped buying."""
    records = _records(spark, tables_dir)
    rejects = seg_stream.start_topic_rejects(records, run_dir(spark, "changes-rejects"), run_dir(spark, "changes-rejects-ck"))
    root, index = run_dir(spark, "segment-changes"), {"transport": "file", "path": run_dir(spark, "segment-index")}
    history = _history(spark, _received_before(spark, tables_dir, LIVE_SINCE))
    model = saved_segment_model(spark, tables_dir)
    aging.start_segment_changes(records, history, model, root, run_dir(spark, "changes-ck"), first, until, index, write_time=AS_OF).awaitTermination()
    rejects.awaitTermination()
    return aging.read_changes(aging.changes_table(spark, root))


def stream_topic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, rejected, repeated and missing records of the topic, by partition and day."""
    ensure_utc(spark)
    records, root = topic_stream.read_captured(spark, topic_capture_path(tables_dir), repeats=True), run_dir(spark, "topic-audit")
    start_topic_audit(records, root, run_dir(spark, "topic-audit-ck")).awaitTermination()
    return topic_audit(spark, root)


def stream_recommendations(spark: SparkSession, tables_dir: str, live_since: str = LIVE_SINCE, n: int = 10) -> DataFrame:
    """The ``n`` best products of every customer of the topic stream, renewed with each purchase."""
    records = _records(spark, tables_dir)
    rejects = seg_stream.start_topic_rejects(records, run_dir(spark, "products-rejects"), run_dir(spark, "products-rejects-ck"))
    bought = recommendations.BoughtProducts(spark, run_dir(spark, "bought-products"))
    bought.add(_received_before(spark, tables_dir, live_since), "history")
    table, index = run_dir(spark, "live-products"), {"transport": "file", "path": run_dir(spark, "products-index")}
    products = read_table(spark, tables_dir, "product_factors")
    recommendations.start_recommendations(records, bought, products, table, run_dir(spark, "products-ck"), n, index, write_time=AS_OF).awaitTermination()
    rejects.awaitTermination()
    return recommendations.read_recommendations(spark, table)
