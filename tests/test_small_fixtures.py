"""Small hand-made inputs with known answers (default and literal rules)."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.functions.columns import double_text, iso_millis_text, parse_basic_iso, whole_days
from basketlens.operators import rfm as rfm_ops
from basketlens.operators.churn import churn_labels
from basketlens.operators.features import hashed_features
from basketlens.operators.percentiles import approx_percentiles, exact_percentiles
from basketlens.operators.trim import trim_outliers
from basketlens.sinks.documents import cluster_document, daily_index, rating_document
from basketlens.sources.formats import parse_csv_transactions, parse_json_transactions, parse_rating_lines

AS_OF = "2020-07-10 12:00:00"

# Made-up sales for the tests: cents, a sale under a day before as_of across
# midnight, a duplicate row, an offset on a leap day, a return and a future sale.
SALES_LINES = [
    '{"customerId":1,"sku":100,"quantity":2,"date":"20200701T120000.000Z","unitPrice":9.99}',
    '{"customerId":1,"sku":101,"quantity":1,"date":"20200709T230000.000Z","unitPrice":25.50}',
    '{"customerId":1,"sku":101,"quantity":1,"date":"20200709T230000.000Z","unitPrice":25.50}',
    '{"customerId":2,"sku":100,"quantity":3,"date":"20200229T220000.000-0400","unitPrice":10.00}',
    '{"customerId":2,"sku":100,"quantity":-1,"date":"20200305T000000.000Z","unitPrice":10.00}',
    '{"customerId":3,"sku":102,"quantity":4,"date":"20200712T000000.000Z","unitPrice":0.75}',
]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


@pytest.fixture(scope="module")
def sales(spark):
    parsed = parse_json_transactions(_lines(spark, SALES_LINES))
    assert parsed.where(~F.col("valid")).count() == 0
    return parsed.select("customer_id", "sku", "quantity", "ts", "unit_price").persist()


def _by_customer(df):
    return {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in df.collect()}


def test_default_profile(spark, sales):
    got = _by_customer(rfm_ops.customer_rfm(sales, AS_OF))
    assert got[1] == (0.0, 3.0, pytest.approx(70.98))
    assert got[2] == (127.0, 2.0, pytest.approx(20.0))
    assert got[3] == (-1.0, 1.0, pytest.approx(3.0))


def test_literal_profile(spark, sales):
    got = _by_customer(rfm_ops.customer_rfm_literal(sales, AS_OF))
    assert got[1] == (-9.0, 3.0, 68.0)
    assert got[2] == (-131.0, 2.0, 20.0)
    assert got[3] == (1.0, 1.0, 0.0)


def test_profile_ignores_order_and_partitioning(spark, sales):
    a = _by_customer(rfm_ops.customer_rfm(sales.repartition(3).orderBy(F.rand(7)), AS_OF))
    b = _by_customer(rfm_ops.customer_rfm(sales.coalesce(1), AS_OF))
    assert a == b


def test_appending_a_copy_adds_one_sale(spark, sales):
    extra = sales.where("customer_id = 1 AND sku = 100")
    got = _by_customer(rfm_ops.customer_rfm(sales.unionByName(extra), AS_OF))
    assert got[1][1] == 4.0
    assert got[1][2] == pytest.approx(70.98 + 19.98)


def test_churn_labels_use_only_earlier_sales(spark, sales):
    got = {r["customer_id"]: r for r in churn_labels(sales, "2020-07-05 00:00:00", 30).collect()}
    assert set(got) == {1, 2}
    assert got[1]["label"] == 0 and got[2]["label"] == 1
    assert got[1]["frequency"] == 1.0 and got[1]["monetary"] == pytest.approx(19.98)
    assert got[1]["recency"] == 3.0


def test_transaction_key_and_units(spark, sales):
    first = sales.where("customer_id = 1 AND sku = 100")
    key = first.select(
        F.concat(
            F.col("customer_id").cast("string"), F.lit("_"), F.col("sku").cast("string"), F.lit("-"),
            double_text(F.col("unit_price")), F.lit("-"), F.col("quantity").cast("string"), F.lit("_"),
            iso_millis_text(F.col("ts")),
        ).alias("k")
    ).first()["k"]
    assert key == "1_100-9.99-2_2020-07-01T12:00:00.000Z"
    units = rfm_ops.transaction_units(sales, AS_OF).where("customer_id = 1").orderBy("ts").collect()
    assert [u["unit_recency"] for u in units] == [9.0, 0.0, 0.0]
    doy = sales.select(F.dayofyear("ts").alias("d")).orderBy("d").collect()
    assert [r["d"] for r in doy] == [61, 65, 183, 191, 191, 194]


def test_whole_days_truncate_toward_zero(spark):
    row = spark.range(1).select(
        whole_days(F.lit(datetime(2020, 7, 9, 23, tzinfo=timezone.utc)), "2020-07-10 01:00:00").alias("a"),
        whole_days(F.lit(datetime(2021, 1, 2, 12, tzinfo=timezone.utc)), "2021-01-01 00:00:00").alias("b"),
        whole_days(F.lit(datetime(2020, 1, 1, tzinfo=timezone.utc)), "2021-01-01 00:00:00").alias("c"),
    ).first()
    assert (row["a"], row["b"], row["c"]) == (0, -1, 366)


def test_date_rules(spark):
    texts = {
        "20200701T120000.000Z": "2020-07-01T12:00:00",
        "20200229T220000.000-0400": "2020-03-01T02:00:00",
        "20200701T120000.000-04": "2020-07-01T16:00:00",
        "20200701T120000.000-04:00": "2020-07-01T16:00:00",
        "20200701T120000.123456789+05:30": "2020-07-01T06:30:00.123456",
        "20200701T120000Z": None,
        "20200701T120000.000": None,
        "2020-07-01T12:00:00Z": None,
        "20200230T120000.000Z": None,
        "20200701T120000.12Z": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_basic_iso(F.col("t")).alias("ts"))
    got = {r["t"]: (r["ts"].replace(tzinfo=None).isoformat() if r["ts"] else None) for r in df.collect()}
    assert got == texts


def test_json_accepts_and_rejects(spark):
    accept = [
        '{"sku":100,"customerId":1,"unitPrice":10,"date":"20200701T120000.000Z","quantity":-2,"channel":"web"}',
        '{ "customerId": 1, "sku": 100, "quantity": 2, "date": "20200701T120000.000+02", "unitPrice": 9.99 }',
    ]
    reject = [
        '{"sku":100,"quantity":2,"date":"20200701T120000.000Z","unitPrice":9.99}',
        '{"customerId":null,"sku":100,"quantity":2,"date":"20200701T120000.000Z","unitPrice":9.99}',
        '{"customerId":1,"sku":100,"quantity":"1","date":"20200701T120000.000Z","unitPrice":9.99}',
        '{"customerId":1,"sku":100,"quantity":1.9,"date":"20200701T120000.000Z","unitPrice":9.99}',
        '{"customerId":1,"sku":100,"quantity":2,"date":"20200701T120000.000Z","unitPrice":"NaN"}',
        '{"customerId":"1","sku":100,"quantity":2,"date":"20200701T120000.000Z","unitPrice":9.99}',
        "[1]",
        "",
        '{"customerId":1,"sku":100,"quantity":2,"date":"20200701T1200',
        '{"customerId":1,"sku":100,"quantity":2,"date":"20200701T120000Z","unitPrice":9.99}',
    ]
    parsed = parse_json_transactions(_lines(spark, accept + reject)).collect()
    flags = {r["value"]: (r["valid"], r["reason"]) for r in parsed}
    for line in accept:
        assert flags[line] == (True, None), line
    for line in reject:
        assert flags[line][0] is False and flags[line][1], line
    first = [r for r in parsed if r["value"] == accept[0]][0]
    assert (first["customer_id"], first["quantity"], first["unit_price"]) == (1, -2, 10.0)


def test_csv_and_rating_lines(spark):
    csv = parse_csv_transactions(
        _lines(spark, [
            "1,100,2,20200701T120000.000Z,9.99",
            "1,100,2,20200701T120000.000Z",
            "1,100,2,20200701T120000.000Z,9.99,x",
            "customer,sku,quantity,date,unitPrice",
            "x1,100,2,20200701T120000.000Z,9.99",
            "",
        ])
    ).collect()
    assert [r["valid"] for r in csv] == [True, False, False, False, False, False]
    assert csv[0]["unit_price"] == 9.99
    ratings = parse_rating_lines(
        _lines(spark, ["1::100::2::20200701T120000.000Z::9.99", "1::100", "1", "a::100", "", "2::5::x"])
    ).collect()
    assert [(r["valid"], r["quantity"]) for r in ratings] == [
        (True, 2), (True, 1), (False, None), (False, None), (False, None), (True, 1)
    ]


PERCENTILE_CASES = [
    ([7.0], 7, 7, 7, 0),
    ([10.0, 20.0], 10, 15, 20, 0),
    ([float(i) for i in range(1, 11)], 1, 5.5, 10, 8),
    ([float(i) for i in range(1, 20)], 1, 10, 19, 17),
    ([float(i) for i in range(1, 21)], 1.05, 10.5, 19.95, 18),
    ([float(i) for i in range(1, 101)], 5.05, 50.5, 95.95, 90),
    ([1.0] * 30 + [float(i) for i in range(2, 12)], 1, 1, 9.95, 8),
]


@pytest.mark.parametrize("values,p5,p50,p95,inside", PERCENTILE_CASES)
def test_type6_percentiles(spark, values, p5, p50, p95, inside):
    df = spark.createDataFrame([("m", v) for v in values], "metric string, value double")
    got = {r["p"]: r["value"] for r in exact_percentiles(df, [5.0, 50.0, 95.0]).collect()}
    assert got[5.0] == pytest.approx(p5, abs=1e-9)
    assert got[50.0] == pytest.approx(p50, abs=1e-9)
    assert got[95.0] == pytest.approx(p95, abs=1e-9)
    assert sum(1 for v in values if got[5.0] < v < got[95.0]) == inside
    assert got[5.0] == pytest.approx(float(np.percentile(values, 5, method="weibull")), abs=1e-9)


def test_type6_with_many_buckets_matches_numpy(spark, monkeypatch):
    from basketlens.operators import percentiles

    monkeypatch.setattr(percentiles, "VALUES_PER_BUCKET", 50)
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(100, 30, 2000), 2).tolist() + [55.5] * 200
    other = rng.integers(0, 40, 700).astype(float).tolist()
    df = spark.createDataFrame(
        [("a", float(v)) for v in values] + [("b", v) for v in other], "metric string, value double"
    )
    got = {(r["metric"], r["p"]): r["value"] for r in exact_percentiles(df, [1.0, 5.0, 50.0, 95.0, 99.0]).collect()}
    for (metric, p), v in got.items():
        source = values if metric == "a" else other
        assert v == pytest.approx(float(np.percentile(source, p, method="weibull")), abs=1e-9)
    df = df.where("metric = 'a'")
    approx = {r["p"]: r["value"] for r in approx_percentiles(df, [5.0, 95.0]).collect()}
    ordered = sorted(values)
    for p, v in approx.items():
        n = p / 100 * (len(values) + 1)
        window = ordered[max(0, int(n - 0.01 * len(values) - 2)): int(n + 0.01 * len(values) + 2)]
        assert min(window) <= v <= max(window)


def test_trim_is_strict_or_inclusive(spark):
    rfm = spark.createDataFrame(
        [(i, float(i), float(i), float(i)) for i in range(1, 21)],
        "customer_id long, recency double, frequency double, monetary double",
    )
    bounds = {m: (1.05, 19.95) for m in ("recency", "frequency", "monetary")}
    assert trim_outliers(rfm, bounds).count() == 18
    exact = {m: (2.0, 19.0) for m in ("recency", "frequency", "monetary")}
    assert trim_outliers(rfm, exact).count() == 16
    assert trim_outliers(rfm, exact, inclusive=True).count() == 18


def test_hashed_features_match_known_buckets(spark):
    rfm = spark.createDataFrame(
        [(1, 3.0, 2.0, 50.0), (2, 2.0, 3.0, 50.0), (3, 2.0, 2.0, 50.01), (4, -0.0, 2.0, 50.0)],
        "customer_id long, recency double, frequency double, monetary double",
    )
    got = {r["customer_id"]: (list(r["indices"]), list(r["counts"])) for r in hashed_features(rfm).collect()}
    assert got[1] == ([543, 893, 934], [1.0, 1.0, 1.0])
    assert got[2] == got[1]
    assert got[3] == ([543, 788], [2.0, 1.0])
    zero = spark.createDataFrame([(5, 0.0, 2.0, 50.0)], rfm.schema)
    assert hashed_features(zero).first()["indices"] == got[4][0]


def test_documents_and_index_names(spark):
    row = spark.range(1).select(
        cluster_document(F.lit("a"), F.lit(1).cast("long"), F.lit(3)).alias("c"),
        rating_document(F.lit(1).cast("long"), F.lit(100).cast("long"), F.lit(2.0)).alias("r"),
        rating_document(F.lit(1).cast("long"), F.lit(100).cast("long"), F.lit(1.0e-4)).alias("small"),
        rating_document(F.lit(1).cast("long"), F.lit(100).cast("long"), F.lit(1.0e7)).alias("big"),
        rating_document(F.lit(1).cast("long"), F.lit(100).cast("long"), F.lit(0.002)).alias("milli"),
        daily_index("idx-test", F.lit(datetime(2020, 7, 10, 23, 59, 59, tzinfo=timezone.utc))).alias("rolling"),
        daily_index("idx-test", F.current_timestamp(), rolling=False).alias("fixed"),
        F.to_json(F.struct(F.lit("a").alias("id"))).alias("plain"),
    ).first()
    assert row["c"] == '{"id":"a","customerId":"1","cluster":"3"}'
    assert row["r"] == '{"customerId":"1","sku":"100","rating":"2.0"}'
    assert '"rating":"1.0E-4"' in row["small"] and '"rating":"1.0E7"' in row["big"]
    assert '"rating":"0.002"' in row["milli"]
    assert row["rolling"] == "idx-test-2020.07.10" and row["fixed"] == "idx-test"
    assert row["plain"] == '{"id":"a"}'


def test_double_text_round_trips(spark):
    values = [9.99, 10.0, 0.1, 1 / 3, 123456.789, 1e-4, 1e7, 2e-3, -5.5, 9999999.0]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text(F.col("v")).alias("t"))
    for r in df.collect():
        assert float(r["t"]) == r["v"]
        mantissa = r["t"].split("E")[0]
        assert "." in mantissa and not (mantissa.endswith("0") and not mantissa.endswith(".0"))
    assert math.isclose(float(df.where("v = 10.0").first()["t"]), 10.0)
