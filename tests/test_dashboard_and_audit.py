"""Figures of the dashboard and of the topic audit against plain counts."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from basketlens.jobs import segments, stores, streams
from basketlens.plans.dashboard import SalesDashboard
from basketlens.session import run_dir
from basketlens.sinks.bulk import read_file_index
from basketlens.sources.tables import read_purchases
from basketlens.streaming.common import read_batches
from basketlens.streaming.offsets import SeenOffsets, start_topic_audit, topic_audit
from basketlens.streaming.topic import read_captured, start_topic_transactions

STARTS = {"day": lambda d: d, "month": lambda d: d.replace(day=1), "year": lambda d: d.replace(month=1, day=1)}


def test_dashboard_equals_plain_figures(spark, sf0001):
    sales = [(r.customer_id, r.d, r.v) for r in read_purchases(spark, sf0001).select("customer_id", F.to_date("ts").alias("d"), (F.col("quantity") * F.col("unit_price")).alias("v")).collect()]
    first, rows = {}, defaultdict(list)
    for customer, day, _ in sales:
        first[customer] = min(day, first.get(customer, day))
    for customer, day, value in sales:
        for grain, start in STARTS.items():
            rows[grain, start(day)].append((customer, value))
    new = Counter((grain, start(day)) for day in first.values() for grain, start in STARTS.items())
    found = {(r.grain, r.period_start): r for r in stores.sales_dashboard(spark, sf0001).collect()}
    assert set(found) == set(rows)
    for period, own in rows.items():
        r, values = found[period], sorted(v for _, v in own)
        assert (r.sales, r.customers, r.new_customers) == (len(own), len({c for c, _ in own}), new[period])
        assert r.revenue == pytest.approx(sum(values), abs=1e-6)
        for p, value in ((0.5, r.median_value), (0.95, r.p95_value)):
            rank, slack = p * (len(values) + 1), 0.01 * len(values) + 1
            near = [values[min(max(j, 1), len(values)) - 1] for j in (int(rank - slack), int(rank + slack) + 1)]
            assert near[0] <= value <= near[1]


def test_late_sales_renew_only_their_periods(spark):
    sale = lambda customer, day: (customer, 1, 1, datetime(*day), 5.0)
    frame = lambda *rows: spark.createDataFrame(rows, "customer_id bigint, sku bigint, quantity int, ts timestamp, unit_price double")
    board, index = SalesDashboard(spark, run_dir(spark, "board")), {"transport": "file", "path": run_dir(spark, "board-index")}
    board.add(frame(sale(1, (2020, 5, 3)), sale(2, (2020, 7, 1)), sale(3, (2019, 1, 1))), "a", index)
    late = frame(sale(1, (2020, 4, 30)))
    renewed = {(r.grain, r.period_start): r.new_customers for r in board.add(late, "b", index).collect()}
    year = date(2020, 1, 1)
    assert renewed == {("day", date(2020, 4, 30)): 1, ("month", date(2020, 4, 1)): 1, ("day", date(2020, 5, 3)): 0, ("month", date(2020, 5, 1)): 0, ("year", year): 2}
    board.add(late, "b", index)
    figures = board.figures().collect()
    assert {r.period_start: r.sales for r in figures if r.grain == "year"} == {year: 3, date(2019, 1, 1): 1}
    assert read_file_index(spark, index["path"]).count() == len(figures)


def plain_audit(records, valid):
    """``records``: (partition, offset, day) as captured; ``valid``: positions that decode."""
    captured = Counter((p, o) for p, o, _ in records)
    day_of = {(p, o): d for p, o, d in records}
    rows, before = defaultdict(lambda: [0] * 5), {}
    for p, o in sorted(captured):
        row = rows[p, day_of[p, o]]
        good = (p, o) in valid
        for i, n in enumerate((1, good, not good, captured[p, o] - 1, o - before.get(p, o - 1) - 1)):
            row[i] += n
        before[p] = o
    return {key: tuple(row) for key, row in rows.items()}


def result(frame):
    return {(r.partition, r.day): (r.records, r.valid, r.rejected, r.repeats, r.missing) for r in frame.collect()}


def test_topic_audit_equals_plain_counts(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    records = [tuple(r) for r in table.select("partition", "offset", F.to_date("timestamp")).collect()]
    valid = {(r.partition, r.offset) for r in segments.decode_topic_records(spark, sf0001).collect()}
    want = plain_audit(records, valid)
    assert result(streams.stream_topic_audit(spark, sf0001)) == want
    # In small pieces, with a restart: the second half lands after the first stream has ended.
    captured, root, ck = run_dir(spark, "captured"), run_dir(spark, "audit"), run_dir(spark, "audit-ck")
    late = F.pmod(F.xxhash64("offset"), F.lit(3)) == 0
    for part in (table.where(~late), table.where(late)):
        part.repartition(2).write.mode("append").parquet(captured)
        start_topic_audit(read_captured(spark, captured, 1, repeats=True), root, ck).awaitTermination()
    assert result(topic_audit(spark, root)) == want


def test_memory_of_positions_grows_with_gaps(spark, monkeypatch):
    monkeypatch.setattr("basketlens.streaming.offsets.BLOCK", 1000)
    rng, seen, known = random.Random(1), SeenOffsets(spark, run_dir(spark, "seen")), set()
    offsets = [o for o in range(3000) if o % 700]
    rng.shuffle(offsets)
    for i, part in enumerate((offsets[:1000], offsets[500:2000], offsets)):
        rows = spark.createDataFrame([("t", 0, o, datetime(2020, 1, 1) + timedelta(seconds=o)) for o in part + part[:5]], "topic string, partition int, offset bigint, produced_at timestamp")
        fresh = seen.fresh(rows)
        assert sorted(r.offset for r in fresh.collect()) == sorted(set(part) - known)
        assert seen.add(fresh, str(i)) and not seen.add(fresh, str(i))
        known |= set(part)
    # Gaps at 700, 1400, 2100 and 2800, and cuts at 1000 and 2000.
    assert seen.table.read().count() == 7
    assert seen.missing().agg(F.sum("missing")).first()[0] == 4


def test_topic_sales_read_each_record_once(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/topic_records.parquet").limit(900)
    captured, out, bad, ck = (run_dir(spark, f"once-{name}") for name in ("captured", "sales", "rejects", "ck"))
    table.coalesce(1).write.parquet(captured)
    table.filter("offset % 2 = 0").coalesce(1).write.mode("append").parquet(captured)  # seen before, or for the first time
    read = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(value):
        read.add(1)
        return value

    records = read_captured(spark, captured, 1, repeats=True).withColumn("value", counted("value"))
    start_topic_transactions(records, out, ck, bad, seen=SeenOffsets(spark, run_dir(spark, "once-seen"))).awaitTermination()
    assert read.value == spark.read.parquet(captured).count()
    positions = [(r.partition, r.offset) for part in (out, bad) for r in read_batches(spark, part).collect()]
    assert sorted(positions) == sorted({(r.partition, r.offset) for r in table.collect()})
