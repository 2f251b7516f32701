"""Similar products, new customers, campaign messages, churn risk and the hashed segment model, by their laws."""

import numpy as np
import pytest

from basketlens.jobs import recommendations, segments, streams, training
from basketlens.operators.factors import fold_in_customers, similar_products
from basketlens.session import run_dir


def test_similar_products_ignore_length_and_zero_factors(spark):
    rows = [(1, [1.0, 0.0]), (2, [5.0, 0.0]), (3, [0.0, 2.0]), (4, [0.0, 0.0]), (5, [1.0, 1.0])]
    found = similar_products(spark.createDataFrame(rows, "sku bigint, features array<float>"), n=2).orderBy("sku", "rank").collect()
    assert [(r.sku, r.similar_sku) for r in found] == [(1, 2), (1, 5), (2, 1), (2, 5), (3, 5), (3, 1), (5, 1), (5, 2)]


def test_new_customers_get_the_least_squares_factors(spark):
    rng = np.random.default_rng(1)
    y = rng.normal(size=(30, 4)).astype(np.float32)
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(y)], "sku bigint, features array<float>")
    sales = [(1, 3, 2), (1, 3, 1), (1, 7, 1), (1, 9, -2), (2, 5, -1), (3, 999, 4), (4, 2, 1), (4, 2, -1)]
    found = fold_in_customers(spark.createDataFrame(sales, "customer_id bigint, sku bigint, quantity int"), factors).collect()
    bought = np.zeros(30)
    bought[[3, 7, 9]] = 3, 1, -2
    weight = np.sqrt(np.append(1 + abs(bought), [0.01 * 2] * 4))
    full = np.vstack([y.astype(float), np.eye(4)])
    want = np.linalg.lstsq(full * weight[:, None], np.append(bought > 0, np.zeros(4)) * weight, rcond=None)[0]
    assert [r.customer_id for r in found] == [1]
    assert np.allclose(found[0].features, want)
    assert fold_in_customers(spark.createDataFrame(sales, "customer_id bigint, sku bigint, quantity int"), factors.limit(0)).count() == 0


def test_campaign_messages_reach_every_member_once(spark, sf0001):
    messages = recommendations.email_campaign_messages(spark, sf0001).collect()
    members = {(r.customer_id, r.audience) for r in segments.audience_members(spark, sf0001).collect()}
    assert {(m.customer_id, a) for m in messages for a in m.audiences} == members
    assert len({m.customer_id for m in messages}) == len(messages)
    top = {(r.customer_id, r.rank): r.sku for report in (recommendations.recommend_top_n, recommendations.recommend_new_customers) for r in report(spark, sf0001).collect()}
    for m in messages:
        assert m.products == [top[m.customer_id, i] for i in range(1, 11) if (m.customer_id, i) in top]


def test_churn_risk_of_a_reloaded_model(spark, sf0001):
    where = run_dir(spark, "churn-risk-test")
    with pytest.raises(FileNotFoundError):
        training.score_churn_risk(spark, sf0001, where, retrain=False)
    first = training.score_churn_risk(spark, sf0001, where).collect()
    assert sorted(first) == sorted(training.score_churn_risk(spark, sf0001, where, retrain=False).collect())
    odds = np.array([np.log(r.probability / (1 - r.probability)) for r in first])
    metrics = np.array([[r.recency, r.frequency, r.monetary, 1] for r in first])
    assert np.allclose(metrics @ np.linalg.lstsq(metrics, odds, rcond=None)[0], odds, atol=1e-6)


def test_hashed_segments_are_saved_for_the_event_stream(spark, sf001):
    where = run_dir(spark, "hashed-test")
    rows = training.train_hashed_segments(spark, sf001, where).collect()
    assert all(min(r.weights) > 0 and abs(sum(r.weights) - 3) < 1e-9 and r.indices == sorted(r.indices) for r in rows)
    events = streams.stream_segment_per_event(spark, sf001, model_location=where)
    assert events.count() > 0 and {r.cluster for r in events.select("cluster").distinct().collect()} <= {r.cluster for r in rows}
