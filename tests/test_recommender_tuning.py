"""Top products without past purchases, and the choice of the recommender's settings."""

import numpy as np
import pandas as pd
import pytest

from basketlens.jobs import landing, training
from basketlens.operators import factors
from basketlens.operators.als import customer_factor_table, product_factor_table
from basketlens.operators.factors import top_n_products
from basketlens.plans.recommendation import load_factor_model
from basketlens.session import run_dir


@pytest.mark.parametrize("product_block", [50, 7])
def test_past_purchases_are_left_out(spark, product_block):
    rng = np.random.default_rng(3)
    x, y = rng.integers(-2, 3, (20, 3)), rng.integers(-2, 3, (40, 3))  # small numbers, so that many scores tie
    bought = {(c, p) for c in range(15) for p in rng.integers(0, 45, 3 * c)} | {(0, p) for p in range(38)}
    frame = lambda rows, key: spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(rows)], f"{key} bigint, features array<float>")
    pairs = spark.createDataFrame([(int(c), int(p)) for c, p in bought], "customer_id bigint, sku bigint")
    found = top_n_products(frame(x, "customer_id"), frame(y, "sku"), 5, product_block=product_block, without=pairs.union(pairs)).collect()
    want = set()
    for c in range(20):
        ranked = sorted((-int(x[c] @ y[p]), p) for p in range(40) if (c, p) not in bought)[:5]
        want |= {(c, i + 1, p, -s) for i, (s, p) in enumerate(ranked)}
    assert {(r.customer_id, r["rank"], r.sku, r.score) for r in found} == want and len(found) == len(want)


def test_products_that_cannot_be_among_the_best_are_passed_over(monkeypatch):
    rng = np.random.default_rng(5)
    skus = rng.permutation(6000)
    x = rng.normal(size=(30, 4)).astype(np.float32)
    x[7] = 0  # all products tie at 0
    y = (rng.normal(size=(6000, 4)) / (1 + skus[:, None] % 997) ** 2).astype(np.float32)
    bought = [set(rng.choice(6000, 5 * c, replace=False).tolist()) | {0, 2} for c in range(30)]
    chunks, ranked = [], factors._ranked
    monkeypatch.setattr(factors, "_ranked", lambda *a: chunks.append(1) or ranked(*a))
    blocks = pd.DataFrame({
        "cids": [np.arange(30)], "cflat": [x.ravel()], "bought": [np.array([p for b in bought for p in b])],
        "n_bought": [np.array([len(b) for b in bought])], "skus": [skus], "pflat": [y.ravel()],
    })
    found = pd.concat(factors._top_n_block(10, product_chunk=100)([blocks]))
    scores = sum(x[:, d, None].astype(float) * y[:, d].astype(float) for d in range(4))
    for c in range(30):
        want = sorted((-scores[c, i], p) for i, p in enumerate(skus.tolist()) if p not in bought[c])[:10]
        got = found[found.customer_id == c].sort_values("rank")
        assert list(zip(-got.score, got.sku)) == want and list(got["rank"]) == list(range(1, 11))
    assert len(chunks) < 30  # of 60


def test_blocks_emit_little_beyond_the_best_of_the_whole_catalogue(spark, monkeypatch):
    monkeypatch.setattr(factors, "FIRST_PRODUCTS", 200)
    rng = np.random.default_rng(6)
    skus = rng.permutation(4000)
    x, y = rng.normal(size=(30, 4)), rng.normal(size=(4000, 4)) / (1 + skus[:, None] % 97)
    x[7] = 0  # all products tie at 0
    length = (y**2).sum(axis=1)
    bought = [set(skus[np.argsort(-length)[: 6 * c]].tolist()) for c in range(30)]  # up to 174 of the 200 leading products
    catalogue = spark.createDataFrame([(int(s), v.tolist()) for s, v in zip(skus, y)] + [(9999, [float("nan")] * 4)], "sku bigint, features array<double>")
    leading = factors._longest_factors(catalogue)
    assert set(leading[0].tolist()) == set(skus[np.argsort(-length)[:200]].tolist())
    customers = {"cids": [np.arange(30)], "cflat": [x.ravel()], "bought": [np.array([p for b in bought for p in b])], "n_bought": [np.array([len(b) for b in bought])]}
    blocks = [pd.DataFrame(customers | {"skus": [skus[b::8]], "pflat": [y[b::8].ravel()]}) for b in range(8)]
    found = pd.concat(factors._top_n_block(10, customer_chunk=7, leading=leading)(blocks))
    scores = sum(x[:, d, None] * y[:, d] for d in range(4))
    for c in range(30):
        want = sorted((-scores[c, i], p) for i, p in enumerate(skus.tolist()) if p not in bought[c])[:10]
        got = found[found.customer_id == c]
        assert sorted(zip(-got.score, got.sku))[:10] == want
    assert len(found) < 30 * 10 * 8 / 2


def test_settings_are_chosen_by_held_out_purchases(spark, sf0001):
    where = run_dir(spark, "tuning")
    rows = training.tune_recommender(spark, sf0001, where).collect()
    assert [(r["rank"], r.regularization) for r in rows] == [(k, g) for k in (5, 10, 20) for g in (0.01, 0.1)]
    split = landing.ratings_split(spark, sf0001).collect()
    train = {(r.customer_id, r.sku) for r in split if r.side == "train"}
    wanted = {(r.customer_id, r.sku) for r in split if r.side == "test" and r.rating > 0}
    customers = {c for c, _ in wanted} & {c for c, _ in train}
    assert {r.customers for r in rows} == {len(customers)}
    assert all(r.precision == r.hits / (10 * r.customers) for r in rows)
    chosen = max(rows, key=lambda r: (r.precision, -r["rank"], -r.regularization))
    assert [r for r in rows if r.selected] == [chosen]
    model = load_factor_model(spark, where)
    assert model.rank == chosen["rank"]
    x, y = ({r[0]: np.array(r[1], float) for r in table(model).collect()} for table in (customer_factor_table, product_factor_table))
    best = {c: sorted((-float(x[c] @ v), p) for p, v in y.items() if (c, p) not in train)[:10] for c in customers}
    assert sum((c, p) in wanted for c, top in best.items() for _, p in top) == chosen.hits
