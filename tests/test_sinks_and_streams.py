"""Bulk index writer, snapshots, table loads and streams on small made-up inputs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from basketlens.operators.rfm import customer_rfm
from basketlens.plans.loading import load_transactions, read_rejects, read_transactions
from basketlens.plans.snapshot import RfmSnapshot
from basketlens.session import run_dir
from basketlens.sinks import bulk
from basketlens.sources.formats import parse_json_transactions
from basketlens.streaming import segments as seg_stream
from basketlens.streaming import topic as topic_stream
from basketlens.streaming.common import read_batches, read_keyed


def _docs(spark, n, index="idx"):
    return spark.range(n).coalesce(1).select(
        F.lit(index).alias("index"),
        F.col("id").cast("string").alias("doc_id"),
        F.to_json(F.struct(F.col("id").cast("string").alias("id"))).alias("doc"),
    )


def test_bulk_requests_are_bounded_and_flushed(spark):
    where = run_dir(spark, "test-index")
    bulk.write_documents(_docs(spark, 25), batch_size=10, transport="file", path=where)
    sizes = sorted(r["documents"] for r in bulk.read_file_requests(spark, where).collect())
    assert sizes == [5, 10, 10]
    bulk.write_documents(_docs(spark, 25), batch_size=10, transport="file", path=where)
    assert bulk.read_file_index(spark, where).count() == 25


def test_bulk_accepts_any_schema_and_rejects_bad_documents(spark):
    where = run_dir(spark, "test-index")
    rows = spark.range(3).select(F.lit("i").alias("index"), F.col("id").alias("doc_id"), (F.col("id") * 2).alias("x"))
    bulk.write_documents(rows, transport="file", path=where)
    docs = {r["doc_id"]: json.loads(r["doc"]) for r in bulk.read_file_index(spark, where).collect()}
    assert docs == {"0": {"x": 0}, "1": {"x": 2}, "2": {"x": 4}}
    bad = spark.createDataFrame([("i", "1", "not json")], "index string, doc_id string, doc string")
    with pytest.raises(Exception, match="not JSON"):
        bulk.write_documents(bad, transport="file", path=where)


def test_bulk_request_body_and_response_check():
    body = bulk.bulk_body([("idx", "a", '{"id":"a"}')], mapping_type="_doc").decode()
    assert body == '{"index":{"_index":"idx","_id":"a","_type":"_doc"}}\n{"id":"a"}\n'
    assert bulk.check_bulk_response({"errors": False, "items": [{"index": {"_id": "a", "status": 201}}]}) == 1
    with pytest.raises(RuntimeError, match="rejected"):
        bulk.check_bulk_response(
            {"errors": True, "items": [{"index": {"_id": "a", "status": 400, "error": {"type": "mapper"}}}]}
        )


# Made-up sales as JSON lines, in two deliveries: the second holds older sales.
FIRST = [
    '{"customerId":1,"sku":101,"quantity":1,"date":"20200709T230000.000Z","unitPrice":25.50}',
    '{"customerId":2,"sku":100,"quantity":3,"date":"20200229T220000.000-0400","unitPrice":10.00}',
    '{"customerId":2,"sku":100,"quantity":-1,"date":"20200305T000000.000Z","unitPrice":10.00}',
]
SECOND = [
    '{"customerId":1,"sku":100,"quantity":2,"date":"20200701T120000.000Z","unitPrice":9.99}',
    '{"customerId":1,"sku":101,"quantity":1,"date":"20200709T230000.000Z","unitPrice":25.50}',
    '{"customerId":3,"sku":102,"quantity":4,"date":"20200712T000000.000Z","unitPrice":0.75}',
    '{"customerId":3,"sku":102,"quantity":4,"date":"bad","unitPrice":0.75}',
]


def _records(spark, lines, start):
    rows = [(b"k", line.encode(), "transactions", 0, start + i, None, 0) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, topic_stream.RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp())


def test_topic_stream_over_two_batches_equals_batch_and_restarts(spark):
    folder = run_dir(spark, "test-topic")
    _records(spark, FIRST, 0).coalesce(1).write.parquet(f"{folder}/part=1")
    # The second file repeats the first record (a repeated capture).
    _records(spark, SECOND, 3).unionByName(_records(spark, FIRST[:1], 0)).coalesce(1).write.parquet(f"{folder}/part=2")
    source = topic_stream.read_captured(spark, f"{folder}/*", max_files_per_trigger=1)
    table, ck = run_dir(spark, "test-rfm"), run_dir(spark, "test-rfm-ck")
    seg_stream.start_running_rfm(source, table, ck, "2020-07-10 12:00:00").awaitTermination()
    batches = read_batches(spark, table).select("batch_id").distinct().count()
    assert batches == 2
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"])
           for r in read_keyed(spark, table, ["customer_id"]).collect()}
    assert got[1] == (0.0, 3.0, pytest.approx(70.98))
    assert got[2] == (127.0, 2.0, pytest.approx(20.0))
    assert got[3] == (-1.0, 1.0, pytest.approx(3.0))
    # A restart from the same checkpoint finds nothing new and adds no rows.
    seg_stream.start_running_rfm(
        topic_stream.read_captured(spark, f"{folder}/*"), table, ck, "2020-07-10 12:00:00"
    ).awaitTermination()
    assert read_batches(spark, table).count() == 3 + 1


def test_snapshot_upsert_is_idempotent(spark):
    lines = spark.createDataFrame([(v,) for v in FIRST + SECOND[:3]], "value string")
    sales = parse_json_transactions(lines).where("valid").select("customer_id", "sku", "quantity", "ts", "unit_price")
    snap = RfmSnapshot(spark, run_dir(spark, "test-snapshot"))
    snap.create(sales.where("customer_id = 2"), "first")
    assert snap.upsert(sales.where("customer_id != 2"), "second") is True
    assert snap.upsert(sales.where("customer_id != 2"), "second") is False
    merged = {r["customer_id"]: (r["frequency"], r["monetary"]) for r in snap.profiles("2020-07-10 12:00:00").collect()}
    full = {r["customer_id"]: (r["frequency"], r["monetary"]) for r in customer_rfm(sales, "2020-07-10 12:00:00").collect()}
    assert merged == full


def test_table_load_adds_each_file_once(spark):
    lines = spark.createDataFrame(
        [("s3a://shop-landing-zone/KMeans/Training/2020/07/01/a.json", v) for v in FIRST]
        + [("s3a://shop-landing-zone/Churn/Training/2020/07/02/b.json", v) for v in SECOND]
        + [("s3a://shop-landing-zone/KMeans/Training/_temporary/c.json", FIRST[0])],
        "path string, value string",
    )
    root = run_dir(spark, "test-load")
    first = load_transactions(spark, lines, root)
    second = load_transactions(spark, lines, root)
    assert first["files"] == 2 and second["files"] == 0
    table = read_transactions(spark, root)
    assert table.count() == 6
    assert table.where("task = 'Churn'").count() == 3
    assert read_rejects(spark, root).count() == 1


def test_bad_lines_fail_by_default_or_are_quarantined(spark):
    from basketlens.sources.formats import enforce

    lines = spark.createDataFrame([("p", v) for v in FIRST + SECOND], "path string, value string")
    with pytest.raises(Exception, match="invalid line"):
        enforce(parse_json_transactions(lines)).count()
    rejects = run_dir(spark, "test-rejects")
    kept = enforce(parse_json_transactions(lines), "quarantine", rejects)
    assert kept.count() == len(FIRST + SECOND) - 1
    bad = spark.read.parquet(rejects).collect()
    assert len(bad) == 1 and bad[0]["reason"].startswith("date")


def test_repeated_lines_keep_one_row_and_id_per_copy(spark, monkeypatch):
    from basketlens.streaming import ratings as rating_stream

    monkeypatch.setattr(rating_stream, "COPIES_PER_CHUNK", 3)
    cf = spark.createDataFrame([(1, [1.0, 2.0])], "customer_id long, features array<float>")
    pf = spark.createDataFrame([(100, [3.0, 0.5])], "sku long, features array<float>")
    # Made-up live lines: one line repeated seven times, one unknown product.
    lines = [("f.csv", "1,100,1,20200701T120000.000Z,2.5", 1, 100)] * 7 + [("f.csv", "1,999,1,20200701T120000.000Z,2.5", 1, 999)]
    valid = spark.createDataFrame(lines, "path string, value string, customer_id long, sku long")
    rows = rating_stream._score_with_ids(valid, cf, pf).collect()
    assert len(rows) == 7
    assert {r["rating"] for r in rows} == {4.0}
    assert len({r["doc_id"] for r in rows}) == 7


def test_partial_batch_output_is_ignored_and_replays_write_once(spark):
    from basketlens.streaming.common import write_batch

    table = run_dir(spark, "test-batches")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    # An attempt cut off before its commit marker (as after a crash).
    rows.limit(1).write.parquet(f"{table}/batch_id=0/attempt=cut-off")
    write_batch(rows, table, 0)
    write_batch(rows, table, 0)
    write_batch(rows.limit(1), table, 1)
    got = sorted((r["batch_id"], r["k"]) for r in read_batches(spark, table).collect())
    assert got == [(0, 1), (0, 2), (1, 1)]


def test_bulk_writer_as_a_streaming_sink(spark):
    folder, index = run_dir(spark, "test-doc-stream"), run_dir(spark, "test-stream-index")
    _docs(spark, 12).write.parquet(f"{folder}/a")
    _docs(spark, 30).where("CAST(doc_id AS INT) >= 12").write.parquet(f"{folder}/b")
    bulk.register(spark)
    stream = spark.readStream.schema("index string, doc_id string, doc string").option("maxFilesPerTrigger", 1).parquet(
        f"{folder}/*"
    )
    ck = run_dir(spark, "test-doc-stream-ck")
    for _ in range(2):
        query = (
            stream.writeStream.format(bulk.FORMAT).option("transport", "file").option("path", index)
            .option("batch_size", "10").option("checkpointLocation", ck).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    content = bulk.read_file_index(spark, index)
    assert content.count() == 30
    assert max(r["documents"] for r in bulk.read_file_requests(spark, index).collect()) <= 10
