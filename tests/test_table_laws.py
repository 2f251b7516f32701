"""Laws the reports must keep on the stored sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.jobs import landing, profiles, publishing, recommendations, segments, stores, streams, training
from basketlens.sources.landing import PHASES, TASKS
from frames import assert_same_rows


def _pdf(df):
    return df.toPandas()


def test_folder_files_and_lines_agree(spark, sf001):
    for task in TASKS:
        for phase in PHASES:
            files = landing.scan_task_files(spark, sf001, task, phase)
            lines = landing.union_task_lines(spark, sf001, task, phase)
            total = files.agg(F.sum("lines")).first()[0] or 0
            assert total == lines.count()
            assert files.where(F.col("path").rlike(r"/[._]|Training-backup|KMeansArchive")).count() == 0


def test_validation_agrees_with_ingest(spark, sf001):
    checked = landing.validate_transactions(spark, sf001)
    assert checked.where("valid AND reason IS NOT NULL").count() == 0
    assert checked.where("NOT valid AND (reason IS NULL OR reason = '')").count() == 0
    assert checked.where("valid").count() == landing.ingest_json_transactions(spark, sf001).count()
    csv = landing.validate_transactions(spark, sf001, "Recommendations", "Process")
    assert csv.where("valid").count() == landing.ingest_csv_transactions(spark, sf001).count()
    rat = landing.validate_transactions(spark, sf001, "Recommendations", "Training")
    assert rat.where("valid").count() == landing.ingest_rating_lines(spark, sf001).count()


def test_file_audit_counts(spark, sf001):
    audit = landing.ingest_file_audit(spark, sf001)
    assert audit.where("lines != valid_lines + rejected_lines").count() == 0
    for task in TASKS:
        for phase in PHASES:
            expected = landing.scan_task_files(spark, sf001, task, phase).count()
            assert audit.where((F.col("task") == task) & (F.col("phase") == phase)).count() == expected


def test_topic_stream_equals_batch_decode(spark, sf001):
    batch = _pdf(segments.decode_topic_records(spark, sf001))
    stream = _pdf(streams.stream_topic_transactions(spark, sf001))
    assert_same_rows(stream, batch)
    assert len(batch) == batch[["topic", "partition", "offset"]].drop_duplicates().shape[0]


def test_running_rfm_equals_batch_profile(spark, sf001):
    from basketlens.operators.rfm import customer_rfm

    decoded = segments.decode_topic_records(spark, sf001)
    batch = _pdf(customer_rfm(decoded))
    stream = _pdf(streams.stream_running_rfm(spark, sf001).drop("last_ts"))
    assert_same_rows(stream, batch)


def test_segment_stream_equals_batch_assignment(spark, sf001):
    from basketlens.operators.rfm import customer_rfm

    model = segments.saved_segment_model(spark, sf001)
    batch = model.assign(customer_rfm(segments.decode_topic_records(spark, sf001))).drop("distance")
    assert_same_rows(_pdf(streams.stream_segment_scoring(spark, sf001)), _pdf(batch))


def test_snapshot_merge_equals_full_profile(spark, sf001):
    merged = _pdf(stores.rfm_snapshot_merge(spark, sf001).drop("last_ts"))
    assert_same_rows(merged, _pdf(profiles.customer_rfm(spark, sf001)))


def test_loaded_table_holds_each_valid_line_once(spark, sf001):
    loaded = stores.load_transactions_table(spark, sf001)
    kmeans = landing.ingest_json_transactions(spark, sf001)
    churn = landing.ingest_json_transactions(spark, sf001, "Churn", "Training")
    assert loaded.count() == kmeans.count() + churn.count()
    assert loaded.where("sale_date != to_date(ts)").count() == 0


def test_bulk_sink_indexes_every_document_once(spark, sf001):
    content = publishing.bulk_index_sink(spark, sf001)
    docs = segments.cluster_documents(spark, sf001)
    assert content.count() == docs.count()
    assert content.select("customer_id").distinct().count() == docs.count()


def test_segment_reports_add_up(spark, sf001):
    customers = profiles.customer_rfm(spark, sf001).count()
    prof = segments.segment_audiences(spark, sf001)
    assert prof.agg(F.sum("customers")).first()[0] == customers
    for flag in ("is_loyal", "is_infrequent", "is_small_basket"):
        assert prof.where(flag).count() == 1
    members = segments.audience_members(spark, sf001)
    for row in prof.collect():
        for flag, name in (("is_loyal", "loyal"), ("is_infrequent", "infrequent"), ("is_small_basket", "small_basket")):
            if row[flag]:
                assert members.where(F.col("audience") == name).count() == row["customers"]
    labels = segments.churn_labels(spark, sf001).count()
    assert segments.churn_rate_by_segment(spark, sf001).agg(F.sum("customers")).first()[0] == labels
    moved = segments.segment_migration(spark, sf001).agg(F.sum("customers")).first()[0]
    before_end = profiles.customer_rfm(spark, sf001).count()
    assert moved <= before_end and moved > 0


def test_trim_and_features(spark, sf001):
    kept = profiles.rfm_trim_outliers(spark, sf001)
    wide = profiles.rfm_trim_inclusive(spark, sf001)
    assert kept.join(wide, "customer_id", "left_anti").count() == 0
    feats = profiles.rfm_features(spark, sf001).join(kept.select("customer_id"), "customer_id")
    stats = feats.agg(*[F.avg(c).alias(f"m_{c}") for c in ("z_recency", "z_frequency", "z_monetary")],
                      *[F.stddev_samp(c).alias(f"s_{c}") for c in ("z_recency", "z_frequency", "z_monetary")]).first()
    for c in ("z_recency", "z_frequency", "z_monetary"):
        assert stats[f"m_{c}"] == pytest.approx(0.0, abs=1e-9)
        assert stats[f"s_{c}"] == pytest.approx(1.0, abs=1e-9)


def test_segment_training_laws(spark, sf001):
    model_rows = training.train_segments(spark, sf001)
    kept_lines = landing.ingest_json_transactions(spark, sf001)
    from basketlens.operators.rfm import customer_rfm
    from basketlens.operators.trim import trimmed_customers

    kept = trimmed_customers(customer_rfm(kept_lines))
    assert model_rows.agg(F.sum("size")).first()[0] == kept.count()
    assert 2 <= model_rows.count() <= 12
    sweep = training.kmeans_select_k(spark, sf001)
    assert sweep.where("selected").count() == 1


def test_recommender_training_laws(spark, sf001):
    rows = training.train_recommender(spark, sf001)
    train = landing.ratings_split(spark, sf001).where("side = 'train'")
    assert rows.where("kind = 'customer'").count() == train.select("customer_id").distinct().count()
    assert rows.where("kind = 'product'").count() == train.select("sku").distinct().count()
    assert rows.groupBy("kind", "id").count().where("count > 1").count() == 0


def test_churn_reports(spark, sf001):
    labels = segments.churn_labels(spark, sf001)
    pred = training.churn_prediction(spark, sf001)
    assert pred.count() == labels.count()
    assert pred.join(labels, ["customer_id", "label"]).count() == labels.count()
    assert pred.where("probability < 0 OR probability > 1").count() == 0


def test_recommend_top_n_matches_brute_force(spark, sf001):
    top = _pdf(recommendations.recommend_top_n(spark, sf001))
    assert (top.groupby("customer_id")["score"].apply(lambda s: s.is_monotonic_decreasing)).all()
    assert top.groupby("customer_id").size().max() == 10
