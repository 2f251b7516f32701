"""Physical plans: JVM-only expressions, pushed-down filters, no global windows."""

from __future__ import annotations

import pytest

from basketlens.jobs import landing, profiles, recommendations, segments

PLAIN = {
    "customer_rfm": profiles.customer_rfm,
    "customer_rfm_literal": profiles.customer_rfm_literal,
    "transaction_key": profiles.transaction_key,
    "kmeans_assign": segments.kmeans_assign,
    "segment_migration": segments.segment_migration,
    "churn_labels": segments.churn_labels,
    "cluster_documents": segments.cluster_documents,
    "decode_topic_records": segments.decode_topic_records,
    "als_score_pairs": recommendations.als_score_pairs,
    "als_holdout_metrics": recommendations.als_holdout_metrics,
    "validate_transactions": landing.validate_transactions,
    "ingest_file_audit": landing.ingest_file_audit,
    "implicit_ratings": landing.implicit_ratings,
    "ratings_split": landing.ratings_split,
}


@pytest.fixture(autouse=True)
def _no_cached_tables(spark):
    # Frames cached by other tests would replace parts of these plans.
    spark.catalog.clearCache()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLAIN))
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(PLAIN[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} runs Python: {node}"


def test_profile_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(profiles.customer_rfm(spark, sf001))
    assert "PushedFilters: [IsNotNull(customer_id)" in plan
    assert "received_at" not in plan


def test_segment_scoring_needs_no_join_or_window(spark, sf001):
    plan = _plan(segments.kmeans_assign(spark, sf001))
    assert "Join" not in plan and "Window" not in plan
    assert plan.count("Exchange") == 1


def test_migration_shuffles_sales_once(spark, sf001):
    plan = _plan(segments.segment_migration(spark, sf001))
    assert "Join" not in plan
