"""Inputs that are easy to get wrong: text around an object, line ends, huge prices, old files, row order.  All are made up."""

import os
import tempfile

from pyspark.sql import functions as F

from basketlens.operators import rfm
from basketlens.session import run_dir
from basketlens.sources.formats import parse_csv_transactions, parse_json_transactions, parse_rating_lines
from basketlens.streaming.ratings import read_landing_stream

SALE = '{"customerId":1,"sku":2,"quantity":3,"date":"20200701T120000.000Z","unitPrice":9.99}'


def valid(parse, spark, lines):
    rows = parse(spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, value string")).orderBy("i").collect()
    return [r.valid for r in rows]


def test_json_lines_hold_one_object_and_nothing_else(spark):
    good = [SALE, f"\t{SALE}", f" \r\n{SALE} \t"]
    bad = [f"{SALE} garbage", SALE + SALE, f"{SALE}}}", f"{SALE},{SALE}", f"[{SALE}]", "", None]
    assert valid(parse_json_transactions, spark, good + bad) == [True] * len(good) + [False] * len(bad)


def test_delimited_lines_end_at_their_last_character(spark):
    line = "1,2,3,20200701T120000.000Z,9.99"
    assert valid(parse_csv_transactions, spark, [line, line + "\r", line + "\n", line + "9" * 400]) == [True, False, False, True]
    assert valid(parse_csv_transactions, spark, ["1,2,3,20200701T120000.000Z," + "9" * 400]) == [False]
    assert valid(parse_rating_lines, spark, ["1::2", "1::2\r", "1::2\n"]) == [True, False, False]


def test_huge_prices_count(spark):
    sales = spark.createDataFrame([(1, 1, 0.1), (1, 2, 0.1), (2, 1, 2e14), (2, 1, 1.5), (3, 1, float("inf"))], "customer_id long, quantity int, unit_price double")
    sales = sales.withColumn("ts", F.lit("2020-01-01").cast("timestamp"))
    want = {1: 0.3, 2: 2e14 + 1.5, 3: float("inf")}
    assert {r.customer_id: r.monetary for r in rfm.customer_rfm(sales).collect()} == want
    assert {r.customer_id: r.monetary for r in rfm.customer_monetary(sales).collect()} == want


def test_files_with_old_dates_are_read(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    folder = f"{root}/Recommendations/Process/2020/01/01"
    os.makedirs(folder)
    out, state = run_dir(spark, "late"), run_dir(spark, "late-state")

    def land(name, age_days):
        path = f"{folder}/{name}"
        with open(path, "w") as file:
            file.write(name)
        when = os.stat(path).st_mtime - age_days * 86_400
        os.utime(path, (when, when))
        query = read_landing_stream(spark, root).writeStream.format("parquet").option("checkpointLocation", state)
        query.trigger(availableNow=True).start(out).awaitTermination()

    land("new.csv", 0)
    land("old.csv", 30)
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["new.csv", "old.csv"]
