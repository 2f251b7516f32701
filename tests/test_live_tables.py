"""Keyed stream tables and live churn risk."""

import numpy as np

from basketlens.jobs import streams
from basketlens.operators import rfm
from basketlens.session import list_names, run_dir
from basketlens.sources.tables import read_purchases
from basketlens.streaming import common


def test_compaction_keeps_the_latest_rows(spark, monkeypatch):
    monkeypatch.setattr(common, "COMPACT_EVERY", 3)
    table = run_dir(spark, "keyed")
    want = {}
    for batch in range(8):
        rows = [(k, batch * 10 + k) for k in range(batch % 4 + 1)]
        want |= dict(rows)
        for _ in range(2):  # a replay changes nothing
            common.write_keyed_batch(spark.createDataFrame(rows, "k int, v int"), table, ["k"], batch)
        assert {r.k: r.v for r in common.read_keyed(spark, table, ["k"]).collect()} == want
    assert list_names(spark, f"{table}/_compact/_commits") == ["batch-2.txt", "batch-5.txt"]
    assert all("batch_id=0" not in f for f in common.read_keyed(spark, table, ["k"]).inputFiles())


def test_live_churn_risk_covers_history_and_live_sales(spark, sf0001):
    found = {r.customer_id: r for r in streams.stream_churn_scoring(spark, sf0001).collect()}
    history = read_purchases(spark, sf0001, ["received_at"]).where("received_at < timestamp '2020-11-02'").drop("received_at")
    live = streams.stream_topic_transactions(spark, sf0001)
    both = history.unionByName(live.select(history.columns))
    want = rfm.customer_rfm(both.join(live.select("customer_id").distinct(), "customer_id", "left_semi")).collect()
    assert {r.customer_id: (r.recency, r.frequency, r.monetary) for r in want} == {k: (r.recency, r.frequency, r.monetary) for k, r in found.items()}
    odds = np.array([np.log(r.probability / (1 - r.probability)) for r in found.values()])
    metrics = np.array([[r.recency, r.frequency, r.monetary, 1] for r in found.values()])
    assert np.allclose(metrics @ np.linalg.lstsq(metrics, odds, rcond=None)[0], odds, atol=1e-6)
    assert all(r.at_risk == (r.probability >= 0.5) for r in found.values())
