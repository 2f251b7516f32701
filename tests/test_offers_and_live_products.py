"""Products bought together, offers against churn and live recommendations, against plain readings."""

from collections import defaultdict

import numpy as np

from basketlens.jobs import recommendations, streams
from basketlens.operators.co_purchases import also_bought
from basketlens.plans.offers import newly_at_risk
from basketlens.session import run_dir
from basketlens.sinks.bulk import read_file_index
from basketlens.sources.tables import read_purchases, read_table
from basketlens.streaming.recommendations import BoughtProducts


def _also_bought(sales, n):
    buyers = defaultdict(set)
    for customer, sku in sales:
        buyers[sku].add(customer)
    rows = []
    for a in buyers:
        shared = [(len(buyers[a] & buyers[b]), b) for b in buyers if b != a]
        best = sorted((-both / len(buyers[a] | buyers[b]), b, both) for both, b in shared if both)[:n]
        rows += [(a, i + 1, b, both, -s) for i, (s, b, both) in enumerate(best)]
    return sorted(rows)


def test_also_bought_with_whole_catalogue_baskets(spark):
    rng = np.random.default_rng(5)
    sales = [(int(c), int(s)) for c, s in zip(rng.integers(10, 60, 500), rng.zipf(1.3, 500) % 400)]
    sales += [(1, s) for s in range(700)] + [(2, s) for s in range(0, 900, 2)] + [(3, s) for s in range(300, 620)]  # the last one takes two slices
    sales += sales[:50] + [(99, 5000)]  # repeats, and a product that nobody else's basket has
    table = spark.createDataFrame(sales, "customer_id bigint, sku bigint")
    for n, largest in ((10, 1), (3, 2), (10, 8)):
        assert sorted(tuple(r) for r in also_bought(table, n, largest).collect()) == _also_bought(sales, n)
    assert also_bought(table.limit(0)).count() == 0


def test_only_new_risks_get_an_offer(spark):
    schema = "customer_id bigint, probability double"
    now = spark.createDataFrame([(1, 0.5), (2, 0.9), (3, 0.9), (4, 0.49)], schema)
    before = spark.createDataFrame([(1, 0.49), (2, 0.5), (4, 0.1), (5, 0.1)], schema)
    assert {r.customer_id for r in newly_at_risk(now, before).collect()} == {1, 3}


def test_offers_name_the_most_recommended_product(spark, sf0001):
    sink = {"transport": "file", "path": run_dir(spark, "offers-test")}
    offers = recommendations.churn_offers(spark, sf0001, sink_options=sink).collect()
    top = {r.customer_id: r.sku for report in (recommendations.recommend_top_n, recommendations.recommend_new_customers) for r in report(spark, sf0001, 1).collect()}
    assert offers and len({o.customer_id for o in offers}) == len(offers)
    assert all(o.probability >= 0.5 and o.product == top.get(o.customer_id) for o in offers)
    recommendations.churn_offers(spark, sf0001, sink_options=sink)
    assert read_file_index(spark, sink["path"]).count() == len(offers)


def test_live_products_equal_one_pass_over_all_sales(spark, sf0001):
    found = {(r.customer_id, r.rank): (r.sku, r.score) for r in streams.stream_recommendations(spark, sf0001).collect()}
    history = read_purchases(spark, sf0001, ["received_at"]).where(f"received_at < '{streams.LIVE_SINCE}'").toPandas()
    live = streams.stream_topic_transactions(spark, sf0001).toPandas()
    products = read_table(spark, sf0001, "product_factors").toPandas().sort_values("sku")
    y = np.stack(products["features"]).astype(float)
    want = {}
    for customer in live["customer_id"].unique():
        r = sum((t[t["customer_id"] == customer].groupby("sku")["quantity"].sum().reindex(products["sku"], fill_value=0) for t in (history, live))).to_numpy()
        if (r > 0).any():
            left = (y * (1 + abs(r))[:, None]).T @ y + 0.01 * (r > 0).sum() * np.eye(y.shape[1])
            scores = y @ np.linalg.solve(left, ((1 + r) * (r > 0)) @ y)
            want |= {(customer, i + 1): (products["sku"].iloc[at], scores[at]) for i, at in enumerate(np.argsort(-scores, kind="stable")[:10])}
    assert found.keys() == want.keys()
    assert np.allclose([found[k][1] for k in want], [want[k][1] for k in want])
    assert np.mean([found[k][0] == want[k][0] for k in want]) > 0.999


def test_a_replayed_batch_counts_no_sale_twice(spark):
    bought = BoughtProducts(spark, run_dir(spark, "bought-test"), parts=4)
    sales = spark.createDataFrame([(1, 7, 2), (1, 7, 1), (2, 7, 5), (1, 8, -1)], "customer_id bigint, sku bigint, quantity int")
    assert bought.add(sales, "batch 0") and not bought.add(sales, "batch 0")
    assert bought.add(sales.filter("sku = 7"), "batch 1")
    found = bought.of(spark.createDataFrame([(1,)], "customer_id bigint")).collect()
    assert sorted((r.customer_id, r.sku, r.quantity) for r in found) == [(1, 7, 6), (1, 8, -1)]
