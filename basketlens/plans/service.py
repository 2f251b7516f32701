"""The service entry point: obtain both models, then start both streams.

Models come from train-or-load (retrain and replace when asked, otherwise
load the saved one).  The segment stream reads the transaction topic and
the rating stream the Recommendations/Process folder; they are independent
queries with their own checkpoints, so either can stop and restart without
the other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.als import customer_factor_table, product_factor_table
from basketlens.plans import recommendation as rec_plan
from basketlens.plans import segmentation as seg_plan
from basketlens.sources.landing import read_landed_files
from basketlens.streaming import ratings as rating_stream
from basketlens.streaming import segments as seg_stream
from basketlens.session import qualify


@dataclass
class ServiceOutputs:
    """Where the service keeps its checkpoints and outputs (one shared folder)."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def run_service(
    spark: SparkSession,
    landing_root: str,
    topic_records: DataFrame,
    segment_model_location: str,
    factor_model_location: str,
    outputs: ServiceOutputs,
    retrain_segments: bool = False,
    retrain_recommender: bool = False,
    index_sink: dict | None = None,
    write_time: str | None = None,
    as_of: str | None = None,
    trigger: dict | None = None,
    predictions: str | None = None,
) -> dict[str, StreamingQuery]:
    """Start the segment and rating streams; returns the running queries by name.

    ``topic_records`` is a streaming DataFrame of topic records (Kafka or a
    captured folder).  ``as_of=None`` measures recency against the clock.
    Predictions are also written as text lines below the folder ``predictions``, if given.
    """
    bucket = qualify(spark, landing_root)
    seg_lines = read_landed_files(spark, landing_root, "KMeans", "Training") if retrain_segments else None
    seg_plan.segments_train_or_load(
        spark, seg_lines, segment_model_location, retrain=retrain_segments,
        on_error="quarantine", rejects_path=outputs.path("segment-training-rejects"), bucket=bucket,
    )
    segment_model = seg_plan.load_saved_model(spark, segment_model_location)

    rec_lines = read_landed_files(spark, landing_root, "Recommendations", "Training") if retrain_recommender else None
    rec_plan.recommender_train_or_load(
        spark, rec_lines, factor_model_location, retrain=retrain_recommender,
        rejects_path=outputs.path("rating-training-rejects"), bucket=bucket,
    )
    factors = rec_plan.load_factor_model(spark, factor_model_location)

    segment_text, rating_text = (f"{predictions.rstrip('/')}/{name}" if predictions else None for name in ("segments", "ratings"))
    queries = {
        "segment_rejects": seg_stream.start_topic_rejects(
            topic_records, outputs.path("topic-rejects"), outputs.path("checkpoints/topic-rejects"), trigger
        ),
        "segment_scoring": seg_stream.start_segment_scoring(
            topic_records, segment_model, outputs.path("segments"), outputs.path("checkpoints/segments"),
            as_of=as_of, index_sink=index_sink, write_time=write_time,
            predictions=segment_text, trigger=trigger,
        ),
        "rating_scoring": rating_stream.start_rating_scoring(
            rating_stream.read_landing_stream(spark, landing_root, "Recommendations", "Process"),
            customer_factor_table(factors), product_factor_table(factors),
            outputs.path("checkpoints/ratings"), predictions=rating_text,
            scored_table=outputs.path("ratings"), rejects=outputs.path("rating-rejects"),
            index_sink=index_sink, write_time=write_time, trigger=trigger,
        ),
    }
    return queries
