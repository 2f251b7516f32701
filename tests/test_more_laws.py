"""More laws on the sf0.01 tables: publishing, train-or-load, churn, event streams."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlens.jobs import profiles, publishing, recommendations, segments, streams, training
from basketlens.plans import recommendation as rec_plan
from basketlens.session import run_dir
from basketlens.sources.tables import read_table
from frames import assert_same_rows


def test_route_daily_index_matches_produce_day(spark, sf001):
    routed = segments.route_daily_index(spark, sf001).toPandas()
    decoded = segments.decode_topic_records(spark, sf001).toPandas()
    days = pd.to_datetime(decoded["produced_at"], utc=True).dt.strftime("%Y.%m.%d")
    expected = pd.DataFrame({
        "partition": decoded["partition"], "offset": decoded["offset"],
        "index": "idx-kmeans-process-output-" + days,
    })
    assert_same_rows(routed, expected)
    fixed = segments.route_daily_index(spark, sf001, rolling=False)
    assert fixed.select("index").distinct().collect()[0]["index"] == "idx-kmeans-process-output"


def test_publishing_reports(spark, sf001):
    segs = publishing.publish_segments(spark, sf001)
    assert segs.count() == profiles.customer_rfm(spark, sf001).count()
    assert segs.select("doc_id").distinct().count() == segs.count()
    assert {r["index"] for r in segs.select("index").distinct().collect()} == {"idx-kmeans-process-output-2021.01.01"}
    again = publishing.publish_segments(spark, sf001)
    assert segs.join(again, ["customer_id", "doc_id"]).count() == segs.count()
    recs = publishing.publish_recommendations(spark, sf001)
    top = recommendations.recommend_top_n(spark, sf001)
    assert recs.count() == top.count()
    assert recs.select("customer_id", "sku").distinct().count() == recs.count()
    assert {r["index"] for r in recs.select("index").distinct().collect()} == {"idx-collab-process-output-2021.01.01"}


def test_recommender_train_or_load(spark, sf001):
    lines = read_table(spark, sf001, "landed_lines")
    where = run_dir(spark, "test-factors")
    with pytest.raises(ValueError):
        rec_plan.recommender_train_or_load(spark, lines, None, retrain=True)
    with pytest.raises(FileNotFoundError):
        rec_plan.recommender_train_or_load(spark, lines, where, retrain=False).count()
    trained = rec_plan.recommender_train_or_load(spark, lines, where, retrain=True).toPandas()
    loaded = rec_plan.recommender_train_or_load(spark, lines, where, retrain=False).toPandas()
    assert_same_rows(loaded, trained)
    # A failed retrain (no usable lines) leaves the saved model in use.
    empty = lines.where(F.lit(False))
    with pytest.raises(Exception):
        rec_plan.recommender_train_or_load(spark, empty, where, retrain=True)
    assert_same_rows(rec_plan.recommender_train_or_load(spark, lines, where).toPandas(), trained)


def test_held_out_churn_model(spark, sf001):
    labels = segments.churn_labels(spark, sf001)
    scored = training.train_churn_model(spark, sf001)
    assert scored.count() == labels.count()
    assert scored.join(labels, ["customer_id", "label"]).count() == labels.count()
    both = scored.join(labels, ["customer_id", "label"])
    same = both.groupBy("recency", "frequency", "monetary").agg(F.countDistinct("probability").alias("n"))
    assert same.where("n > 1").count() == 0
    evaluation = {r["evaluated_on"]: r for r in training.churn_holdout_evaluation(spark, sf001).collect()}
    assert evaluation["training"]["customers"] + evaluation["holdout"]["customers"] == labels.count()


def test_event_features_equal_batch(spark, sf001):
    from basketlens.operators.rfm import unit_monetary, unit_recency

    decoded = segments.decode_topic_records(spark, sf001)
    batch = decoded.select(
        "partition", "offset", "customer_id", F.dayofyear("ts").alias("day_of_year"),
        unit_recency(F.col("ts"), "2021-01-01 00:00:00").alias("unit_recency"),
        unit_monetary(F.col("quantity"), F.col("unit_price")).alias("unit_monetary"),
    )
    assert_same_rows(streams.stream_event_features(spark, sf001).toPandas(), batch.toPandas())
    per_event = streams.stream_segment_per_event(spark, sf001)
    assert per_event.count() == decoded.count()
    assert per_event.where("cluster < 0 OR cluster > 4").count() == 0


def test_segment_model_drift(spark, sf001):
    rows = training.segment_model_drift(spark, sf001).collect()
    assert sum(r["customers"] for r in rows) == profiles.customer_rfm(spark, sf001).count()
    saved = {r["cluster"] for r in read_table(spark, sf001, "segment_model").collect()}
    for r in rows:
        assert r["saved_cluster"] in saved
        assert r["centre_shift"] >= 0 and 0.0 <= r["moved_share"] <= 1.0
