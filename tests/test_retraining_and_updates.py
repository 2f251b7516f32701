"""Retrained models in running streams, ageing segments, keyed tables and loads of new files only."""

import json
import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from basketlens.functions.columns import to_micros
from basketlens.jobs import profiles, segments, streams
from basketlens.operators import trim
from basketlens.plans import loading
from basketlens.plans.keyed_table import KeyedTable
from basketlens.session import run_dir
from basketlens.sources.tables import read_purchases
from basketlens.streaming import aging
from basketlens.streaming.common import read_keyed
from basketlens.streaming.topic import read_captured

DAY = 86_400_000_000


def newest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_an_update_reads_and_writes_only_touched_parts(spark):
    table = KeyedTable(spark, run_dir(spark, "keyed"), "k", "k bigint, v int", parts=256)
    assert table.update(spark.range(5000).select(F.col("id").alias("k"), F.lit(1).alias("v")), "first", newest)
    before = set(table.read().inputFiles())
    some = spark.range(0, 5000, 500).select(F.col("id").alias("k"), F.lit(2).alias("v"))
    assert len(table.read_keys(some).inputFiles()) <= 10 < len(before)
    assert table.update(some, "second", newest) and not table.update(some, "second", newest)
    after = set(table.read().inputFiles())
    assert len(before & after) >= len(before) - 10
    assert {r.k: r.v for r in table.read().collect()} == {k: 2 if k % 500 == 0 else 1 for k in range(5000)}
    reopened = KeyedTable(spark, table.root, "k", "k bigint, v int", parts=3)
    assert reopened.parts == 256 and reopened.has("second") and reopened.read().count() == 5000


def moved_centers(points, centers, rounds=20):
    """Plain K-Means steps."""
    before = None
    for _ in range(rounds):
        owner = [min(range(len(centers)), key=lambda c: (math.dist(p, centers[c]), c)) for p in points]
        own = [[p for p, o in zip(points, owner) if o == c] for c in range(len(centers))]
        centers = [tuple(sum(x) / len(x) for x in zip(*ps)) if ps else old for ps, old in zip(own, centers)]
        if owner == before:
            break
        before = owner
    return centers


def live_and_history(spark, tables_dir):
    """Per customer: [(produced at, sale time, value)] of all sales; those of the history were produced at 0."""
    sales = {}
    history = read_purchases(spark, tables_dir, ["received_at"]).where("received_at < timestamp '2020-11-02'").withColumn("produced_at", F.lit(0).cast("timestamp"))
    live = segments.decode_topic_records(spark, tables_dir)
    columns = ["customer_id", F.unix_micros("produced_at").alias("p"), F.unix_micros("ts").alias("t"), (F.col("quantity") * F.col("unit_price")).alias("v")]
    for r in history.select(*columns).union(live.select(*columns)).collect():
        sales.setdefault(r.customer_id, []).append((r.p, r.t, r.v))
    return sales


def profile(sales, as_of):
    return int((as_of - max(t for _, t, _ in sales)) / DAY), len(sales), sum(v for *_, v in sales)


def segment_of(model, values):
    z = [(v - m) / s for v, m, s in zip(values, model.scaler.mean, model.scaler.std)]
    return min(zip(model.clusters, model.centers), key=lambda c: (math.dist(z, c[1]), c[0]))[0]


def test_segments_of_retrained_models(spark, sf0001):
    found = {(r.model, r.customer_id): r for r in streams.stream_retrained_segments(spark, sf0001).collect()}
    ends = [to_micros(m) for m in ("2020-11-16", "2020-12-16", "2021-01-01")]
    want = {}
    for customer, sales in live_and_history(spark, sf0001).items():
        for number, end in enumerate(ends, 1):
            begin = ends[number - 2] if number > 1 else 1
            if any(begin <= p and (p < end or number == 3) for p, *_ in sales):
                want[number, customer] = profile([s for s in sales if s[0] < end or number == 3], end)
    assert set(found) == set(want)
    for key, (recency, frequency, monetary) in want.items():
        assert (found[key].recency, found[key].frequency) == (recency, frequency) and found[key].monetary == pytest.approx(monetary)
    saved = segments.saved_segment_model(spark, sf0001)
    assert all(row.cluster == segment_of(saved, (row.recency, row.frequency, row.monetary)) for (number, _), row in found.items() if number == 1)


def record(partition, offset, customer, produced):
    sale = {"customerId": customer, "sku": 1, "quantity": 1, "date": produced.strftime("%Y%m%dT%H%M%S.000Z"), "unitPrice": 5.0}
    return (b"1", json.dumps(sale).encode(), "transactions", partition, offset, produced, 0)


RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def test_segment_changes_from_midnight_to_midnight(spark, sf0001):
    found = {(r.customer_id, str(r.day)): (r.previous_cluster, r.cluster, r.idle) for r in streams.stream_segment_changes(spark, sf0001).collect()}
    model, want = segments.saved_segment_model(spark, sf0001), {}
    first = to_micros("2020-11-02")
    for customer, sales in live_and_history(spark, sf0001).items():
        before = None
        for midnight in range(first, first + 61 * DAY, DAY):
            seen = [s for s in sales if s[0] < midnight]
            if not seen:
                continue
            now = (segment_of(model, profile(seen, midnight)), len(seen))
            if before and before[0] != now[0]:
                day = datetime.fromtimestamp(midnight / 1e6, timezone.utc).date()
                want[customer, str(day)] = (before[0], now[0], before[1] == now[1])
            before = now
    assert found == want and any(idle for *_, idle in found.values())


def test_segment_changes_do_not_depend_on_batches_or_restarts(spark, sf0001):
    records, captured = spark.read.parquet(f"{sf0001}/topic_records.parquet"), run_dir(spark, "records")
    records.repartition(3).write.parquet(captured)
    model, history = segments.saved_segment_model(spark, sf0001), streams._history(spark, streams._received_before(spark, sf0001, streams.LIVE_SINCE))
    root, ck = run_dir(spark, "changes"), run_dir(spark, "changes-ck")
    for until in ("2020-12-01", "2021-01-01"):  # a restart a month later, with a late file
        aging.start_segment_changes(read_captured(spark, captured, 1), history, model, root, ck, "2020-11-02", until).awaitTermination()
        if until == "2020-12-01":
            spark.createDataFrame([record(99, 0, 77, datetime(2020, 11, 5))], RECORD).write.mode("append").parquet(captured)
    found = {tuple(r) for r in aging.read_changes(aging.changes_table(spark, root)).where("customer_id <> 77").collect()}
    assert found == {tuple(r) for r in streams.stream_segment_changes(spark, sf0001).where("customer_id <> 77").collect()}


def test_a_second_load_opens_no_old_file(spark, tmp_path, monkeypatch):
    line = '{"customerId":1,"sku":100,"quantity":2,"date":"20200701T120000.000Z","unitPrice":9.99}'
    folder = tmp_path / "KMeans/Training/2020/07/01"
    folder.mkdir(parents=True)
    (folder / "a [1].json").write_text(f"{line}\n{line}\n")
    (folder / "_hidden.json").write_text(line)
    opened = []
    read = loading.read_listed_files
    monkeypatch.setattr(loading, "read_listed_files", lambda spark, files: opened.append(len(files)) or read(spark, files))
    root = run_dir(spark, "loaded")
    assert loading.load_landed_files(spark, str(tmp_path), root)["valid_lines"] == 2
    assert loading.load_landed_files(spark, str(tmp_path), root)["files"] == 0
    (folder / "b.json").write_text(line)
    assert loading.load_landed_files(spark, str(tmp_path), root)["files"] == 1
    assert opened == [1, 0, 1] and loading.read_transactions(spark, root).count() == 3
