"""Models on planted data: K-Means blobs, ALS taste groups, factor scoring, churn."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basketlens.operators.als import customer_factor_table, factor_rows, fit_als, product_factor_table
from basketlens.operators.centroids import SegmentModel
from basketlens.operators.churn import area_under_roc, churn_scores, fit_churn_model
from basketlens.operators.factors import catalogue_coverage, holdout_metrics, score_pairs, top_n_products
from basketlens.operators.features import Scaler
from basketlens.operators.ratings import split_ratings

CENTRES = [(10.0, 2.0, 100.0), (100.0, 10.0, 1000.0), (300.0, 30.0, 5000.0)]


@pytest.fixture(scope="module")
def blobs(spark):
    rows, cid = [], 0
    for r, f, m in CENTRES:
        for dr, df in ((1, 0), (-1, 0), (0, 1), (0, -1)):
            rows.append((cid, r + dr, f + df, m))
            cid += 1
    return spark.createDataFrame(rows, "customer_id long, recency double, frequency double, monetary double")


def _vectors(df):
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=["recency", "frequency", "monetary"], outputCol="features").transform(df)


def test_assign_ties_go_to_smaller_cluster(spark):
    model = SegmentModel((0, 1), ((1.0, 0.0, 0.0), (-1.0, 0.0, 0.0)), Scaler((0.0, 0.0, 0.0), (1.0, 1.0, 1.0)))
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0)], "customer_id long, recency double, frequency double, monetary double")
    row = model.assign(df).first()
    assert row["cluster"] == 0 and row["distance"] == pytest.approx(1.0)


@pytest.fixture(scope="module")
def factors(spark):
    cf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 2.0])], "customer_id long, features array<float>")
    pf = spark.createDataFrame([(100, [2.0, 1.0]), (101, [0.0, 3.0])], "sku long, features array<float>")
    return cf, pf


def test_fixed_factor_scores(spark, factors):
    cf, pf = factors
    pairs = spark.createDataFrame([(1, 100), (1, 101), (2, 100), (2, 101), (9, 100), (2, 101)], "customer_id long, sku long")
    got = sorted((r["customer_id"], r["sku"], r["rating"]) for r in score_pairs(pairs, cf, pf).collect())
    assert got == [(1, 100, 2.0), (1, 101, 0.0), (2, 100, 3.0), (2, 101, 6.0), (2, 101, 6.0)]


def test_top_n_ranks_by_score_then_sku(spark, factors):
    cf, pf = factors
    extra = spark.createDataFrame([(99, [2.0, 1.0])], "sku long, features array<float>")
    top = top_n_products(cf, pf.unionByName(extra), n=2, block=1)
    got = sorted((r["customer_id"], r["rank"], r["sku"], r["score"]) for r in top.collect())
    assert got == [(1, 1, 99, 2.0), (1, 2, 100, 2.0), (2, 1, 101, 6.0), (2, 2, 99, 3.0)]


def test_holdout_metrics(spark, factors):
    cf, pf = factors
    hold = spark.createDataFrame([(1, 100, 3.0), (2, 101, 6.0), (9, 100, 1.0)], "customer_id long, sku long, rating double")
    row = holdout_metrics(hold, cf, pf).first()
    assert (row["pairs"], row["scored_pairs"]) == (3, 2)
    assert row["coverage"] == pytest.approx(2 / 3)
    assert row["rmse"] == pytest.approx(math.sqrt(0.5)) and row["mae"] == pytest.approx(0.5)


def test_split_is_keyed_and_complete(spark):
    pairs = spark.range(20000).select(
        (F.col("id") % 997).alias("customer_id"), F.col("id").alias("sku"), F.lit(1.0).alias("rating")
    )
    a = split_ratings(pairs).persist()
    b = split_ratings(pairs.repartition(7).orderBy(F.rand(3)))
    share = a.where("side = 'test'").count() / 20000
    assert abs(share - 0.2) <= 0.01
    diff = a.join(b, ["customer_id", "sku"]).where(a.side != b.side).count()
    assert diff == 0


def test_implicit_als_recovers_taste_groups(spark):
    rows, held = [], {}
    for c in range(40):
        group = c // 20
        products = list(range(100 * (group + 1), 100 * (group + 1) + 10))
        held[c] = products[c % 10]
        rows += [(c, p, 3.0) for p in products if p != held[c]]
    train = spark.createDataFrame(rows, "customer_id long, sku long, rating double")
    model = fit_als(train, rank=2, max_iter=15, reg=0.01, implicit=True, seed=42)
    scores = score_pairs(
        spark.createDataFrame([(c, p) for c in range(40) for p in list(range(100, 110)) + list(range(200, 210))],
                              "customer_id long, sku long"),
        customer_factor_table(model), product_factor_table(model),
    ).collect()
    by = {(r["customer_id"], r["sku"]): r["rating"] for r in scores}
    wins = 0
    for c in range(40):
        other = range(200, 210) if c < 20 else range(100, 110)
        wins += all(by[(c, held[c])] > by[(c, p)] for p in other)
    assert wins == 40
    rows_out = factor_rows(model)
    assert rows_out.where("kind = 'customer'").count() == 40
    assert rows_out.where(F.exists("features", lambda x: F.isnan(x))).count() == 0


def test_als_rejects_ids_beyond_32_bits(spark):
    big = spark.createDataFrame([(2**40, 1, 1.0)], "customer_id long, sku long, rating double")
    with pytest.raises(ValueError, match="32 bits"):
        fit_als(big)


def test_churn_model_is_logistic_in_one_score(spark):
    rows = [(i, float(i % 50), float(1 + i % 7), float(10 * (i % 13)), int(i % 50 > 25)) for i in range(400)]
    labels = spark.createDataFrame(rows, "customer_id long, recency double, frequency double, monetary double, label int")
    model = fit_churn_model(labels)
    scores = churn_scores(model, labels).collect()
    probs = [r["probability"] for r in scores]
    assert all(0.0 <= p <= 1.0 for p in probs)
    base = sum(r[4] for r in rows) / len(rows)
    loss = -sum(math.log(max(1e-12, p if r["label"] else 1 - p)) for p, r in zip(probs, scores)) / len(rows)
    base_loss = -(base * math.log(base) + (1 - base) * math.log(1 - base))
    assert loss <= base_loss + 1e-9
    assert area_under_roc(churn_scores(model, labels)) > 0.5
    assert all(r["predicted"] == int(r["probability"] >= 0.5) for r in scores)


def test_catalogue_coverage(spark, factors):
    cf, pf = factors
    top = top_n_products(cf, pf, n=1)
    sales = spark.createDataFrame([(100, 3), (101, 1), (555, 4)], "sku long, quantity int")
    row = catalogue_coverage(top.select("customer_id", "sku"), pf, sales).first()
    assert (row["catalogue_products"], row["recommended_products"]) == (2, 2)
    assert row["catalogue_share"] == 1.0 and row["sales_share"] == pytest.approx(0.5)


def test_churn_evaluation_has_both_sides(spark):
    from basketlens.plans.churn import evaluate_churn_model

    rows = [(i, float(i % 50), float(1 + i % 7), float(10 * (i % 13)), int(i % 50 > 25)) for i in range(400)]
    labels = spark.createDataFrame(rows, "customer_id long, recency double, frequency double, monetary double, label int")
    got = {r["evaluated_on"]: r for r in evaluate_churn_model(labels).collect()}
    assert set(got) == {"training", "holdout"}
    assert got["training"]["customers"] + got["holdout"]["customers"] == 400
    assert 0.5 < got["holdout"]["area_under_roc"] <= 1.0


def test_top_n_matches_brute_force_across_blocks_and_chunks(spark):
    import numpy as np

    from basketlens.operators import factors as fx

    rng = np.random.default_rng(5)
    # Made-up factors; a few products repeat a vector so that ties occur.
    cust = [(int(i), rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(60)]
    prod = [(int(1000 + j), rng.integers(-3, 4, 4).astype(float).tolist()) for j in range(150)]
    prod += [(int(2000 + j), prod[j][1]) for j in range(20)]
    cf = spark.createDataFrame(cust, "customer_id long, features array<float>")
    pf = spark.createDataFrame(prod, "sku long, features array<float>")
    expected = []
    for c, cv in cust:
        scored = sorted(((-float(np.dot(cv, pv)), s) for s, pv in prod))
        expected += [(c, r + 1, s, -v) for r, (v, s) in enumerate(scored[:10])]
    for block, pblock in ((7, 40), (4096, 1_000_000)):
        got = sorted(tuple(r) for r in fx.top_n_products(cf, pf, 10, block, pblock).collect())
        assert got == sorted(expected)
    original = fx._top_n_block
    try:
        fx._top_n_block = lambda n: original(n, customer_chunk=5, product_chunk=13)
        got = sorted(tuple(r) for r in fx.top_n_products(cf, pf, 10).collect())
    finally:
        fx._top_n_block = original
    assert got == sorted(expected)
