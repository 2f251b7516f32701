"""Bulk writer for a search index, as a Spark Python data source.

Each task sends its partition's documents in bulk requests of at most
``batch_size`` documents, flushes the remainder at the end of the partition
and raises on any rejected item, which fails the task and the job.  Documents
carry an id, and the index replaces a document with the same id, so a rerun
or a replayed micro-batch leaves the index as it was: writes are idempotent
rather than appended.

Format name ``bulkindex``; batch (``df.write``) and streaming
(``df.writeStream``) writers both work on Arrow batches.

Options:

* ``transport``: ``http`` (the ``/_bulk`` endpoint of a search server at
  ``url``) or ``file`` (a folder ``path``, local or remote, that stands in for the index: each
  task writes its requests to one file, published by rename when the task
  ends);
* ``batch_size`` (default 5), ``index_column`` (default ``index``; or a fixed
  ``index``), ``id_column`` (default ``doc_id``), ``doc_column`` (default
  ``doc``: a JSON text; when the column is absent the other columns of the
  row form the document, so any schema is accepted), ``mapping_type``
  (optional ``_type`` for old servers), ``refresh`` (default ``true``: once
  all tasks have sent their documents, the written indexes are refreshed and
  the documents can be searched; ``false`` leaves that to the server).

Documents that a busy server turns away (status 429) are sent again, up to
``retries`` times.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)

FORMAT = "bulkindex"


@dataclass
class BulkSettings:
    transport: str
    url: str | None
    path: str | None
    batch_size: int
    index_column: str
    fixed_index: str | None
    id_column: str
    doc_column: str
    mapping_type: str | None
    refresh: bool
    timeout: float
    retries: int

    @staticmethod
    def from_options(options: dict) -> BulkSettings:
        transport = options.get("transport", "http")
        if transport not in ("http", "file"):
            raise ValueError("transport must be 'http' or 'file'")
        if transport == "http" and not options.get("url"):
            raise ValueError("the http transport needs a url")
        if transport == "file" and not options.get("path"):
            raise ValueError("the file transport needs a path")
        size = int(options.get("batch_size", "5"))
        if size < 1:
            raise ValueError("batch_size must be positive")
        return BulkSettings(
            transport=transport,
            url=options.get("url"),
            path=options.get("path"),
            batch_size=size,
            index_column=options.get("index_column", "index"),
            fixed_index=options.get("index"),
            id_column=options.get("id_column", "doc_id"),
            doc_column=options.get("doc_column", "doc"),
            mapping_type=options.get("mapping_type") or None,
            refresh=options.get("refresh", "true").lower() == "true",
            timeout=float(options.get("timeout", "60")),
            retries=int(options.get("retries", "3")),
        )


def bulk_body(actions: list[tuple[str, str, str]], mapping_type: str | None = None) -> bytes:
    """NDJSON body of one bulk request from (index, id, document JSON) triples."""
    out = []
    for index, doc_id, doc in actions:
        meta = {"_index": index, "_id": doc_id}
        if mapping_type:
            meta["_type"] = mapping_type
        out.append(json.dumps({"index": meta}, separators=(",", ":")))
        out.append(doc)
    return ("\n".join(out) + "\n").encode("utf-8")


def check_bulk_response(response: dict) -> int:
    """Number of indexed items; raises on the first rejected item."""
    items = response.get("items", [])
    if response.get("errors"):
        for item in items:
            result = next(iter(item.values()))
            if result.get("error") or int(result.get("status", 200)) >= 300:
                raise RuntimeError(f"document {result.get('_id')!r} rejected: {result.get('error')}")
        raise RuntimeError("bulk request reported errors")
    return len(items)


def _validate(actions: list[tuple[str, str, str]]) -> None:
    for index, doc_id, doc in actions:
        if not index:
            raise RuntimeError("document without an index name")
        if not doc_id:
            raise RuntimeError("document without an id")
        try:
            parsed = json.loads(doc)
        except (TypeError, ValueError) as exc:
            raise RuntimeError(f"document {doc_id!r} is not JSON: {exc}") from exc
        if not isinstance(parsed, dict):
            raise RuntimeError(f"document {doc_id!r} is not a JSON object")


def _turned_away(response: dict) -> list[int]:
    """Places of the items that a busy server did not take."""
    statuses = [next(iter(item.values())).get("status") for item in response.get("items", [])]
    return [i for i, status in enumerate(statuses) if status == 429]


class _HttpTransport:
    def __init__(self, s: BulkSettings):
        self.s = s

    def _post(self, path: str, body: bytes) -> dict | None:
        """The server's answer, or None if it is busy."""
        req = urllib.request.Request(
            f"{self.s.url.rstrip('/')}/{path}", data=body, method="POST", headers={"Content-Type": "application/x-ndjson"}
        )
        try:
            with urllib.request.urlopen(req, timeout=self.s.timeout) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as exc:
            if exc.code not in (429, 502, 503, 504):
                raise RuntimeError(f"request to {path} failed with HTTP {exc.code}") from exc
            return None

    def send(self, actions: list[tuple[str, str, str]]) -> int:
        _validate(actions)
        left = actions
        for attempt in range(self.s.retries + 1):
            if attempt:
                time.sleep(2.0 ** (attempt - 1))
            response = self._post("_bulk", bulk_body(left, self.s.mapping_type))
            if response is None:
                continue
            again = _turned_away(response)
            if not again:
                check_bulk_response(response)
                return len(actions)
            taken = [item for i, item in enumerate(response["items"]) if i not in again]
            if any(next(iter(item.values())).get("error") for item in taken):
                check_bulk_response({"errors": True, "items": taken})
            left = [left[i] for i in again]
        raise RuntimeError(f"the server was too busy for {len(left)} documents")

    def refresh(self, indexes: set[str]) -> None:
        """Make what was written to the indexes searchable."""
        for index in sorted(indexes):
            for attempt in range(self.s.retries + 1):
                if attempt:
                    time.sleep(2.0 ** (attempt - 1))
                if self._post(f"{urllib.parse.quote(index, safe='')}/_refresh", b"") is not None:
                    break
            else:
                raise RuntimeError(f"the server was too busy to refresh {index}")

    def close(self) -> None:
        return None


def file_system(uri: str):
    """(Arrow file system, path) of a URI as Spark writes it; ``s3a`` and ``s3n`` are Hadoop's names for ``s3``."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    scheme, rest = uri.split("://", 1)
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")


class _FileTransport:
    """Writes requests as JSON lines to one hidden file, published on close."""

    def __init__(self, s: BulkSettings, partition: int):
        self.fs, folder = file_system(s.path.rstrip("/"))
        self.fs.create_dir(folder, recursive=True)
        name = f"part-{partition:05d}-{uuid.uuid4().hex}.json"
        self.final, self.temp = f"{folder}/{name}", f"{folder}/.{name}.inprogress"
        self.handle = self.fs.open_output_stream(self.temp)
        self.request = 0

    def send(self, actions: list[tuple[str, str, str]]) -> int:
        _validate(actions)
        self.request += 1
        stamp = time.time_ns()
        for index, doc_id, doc in actions:
            line = json.dumps(
                {"_index": index, "_id": doc_id, "_source": doc, "request": self.request,
                 "size": len(actions), "written_ns": stamp},
                separators=(",", ":"),
            )
            self.handle.write(f"{line}\n".encode("utf-8"))
        return len(actions)

    def close(self) -> None:
        self.handle.close()
        self.fs.move(self.temp, self.final)


@dataclass
class BulkCommit(WriterCommitMessage):
    documents: int
    requests: int
    indexes: set[str]


def _refresh(s: BulkSettings, messages: list[BulkCommit | None]) -> None:
    """Refresh what all tasks have written, once."""
    if s.transport == "http" and s.refresh:
        _HttpTransport(s).refresh(set().union(*(m.indexes for m in messages if m)))


def _send_partition(s: BulkSettings, batches: Iterator) -> BulkCommit:
    from pyspark import TaskContext

    ctx = TaskContext.get()
    partition = ctx.partitionId() if ctx else 0
    transport = _FileTransport(s, partition) if s.transport == "file" else _HttpTransport(s)
    pending: list[tuple[str, str, str]] = []
    docs = requests = 0
    written: set[str] = set()
    try:
        for batch in batches:
            table = batch.to_pydict()
            n = batch.num_rows
            ids = table[s.id_column]
            indexes = table[s.index_column] if s.fixed_index is None else [s.fixed_index] * n
            if s.doc_column in table:
                bodies = table[s.doc_column]
            else:
                skip = {s.id_column, s.index_column}
                keys = [k for k in table if k not in skip]
                bodies = [
                    json.dumps({k: table[k][i] for k in keys}, separators=(",", ":"), default=str)
                    for i in range(n)
                ]
            written.update(indexes)
            for i in range(n):
                pending.append((indexes[i], None if ids[i] is None else str(ids[i]), bodies[i]))
                if len(pending) == s.batch_size:
                    docs += transport.send(pending)
                    requests += 1
                    pending = []
        if pending:
            docs += transport.send(pending)
            requests += 1
    finally:
        transport.close()
    return BulkCommit(documents=docs, requests=requests, indexes=written)


class _BatchWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.settings = BulkSettings.from_options(options)

    def write(self, iterator):
        return _send_partition(self.settings, iterator)

    def commit(self, messages) -> None:
        _refresh(self.settings, messages)


class _StreamWriter(DataSourceStreamArrowWriter):
    def __init__(self, options: dict):
        self.settings = BulkSettings.from_options(options)

    def write(self, iterator):
        return _send_partition(self.settings, iterator)

    def commit(self, messages, batchId) -> None:
        _refresh(self.settings, messages)

    def abort(self, messages, batchId) -> None:
        return None


class BulkIndexDataSource(DataSource):
    """``df.write.format("bulkindex")`` / ``df.writeStream.format("bulkindex")``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "index string, doc_id string, doc string"

    def writer(self, schema, overwrite: bool):
        return _BatchWriter(dict(self.options))

    def streamWriter(self, schema, overwrite: bool):
        return _StreamWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Register the ``bulkindex`` format with a session.

    The writer classes depend only on the standard library and PySpark, so
    they are shipped to the Python workers by value: executors need no copy
    of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(BulkIndexDataSource)


def write_documents(docs: DataFrame, batch_size: int = 10, **options: str) -> None:
    """Send a DataFrame of documents (index, doc_id, doc or any columns) in bulk."""
    register(docs.sparkSession)
    opts = {k: str(v) for k, v in options.items()}
    opts["batch_size"] = str(batch_size)
    docs.write.format(FORMAT).mode("append").options(**opts).save()


def read_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Content of a file-transport index: the latest version of each document."""
    from pyspark.sql import functions as F

    raw = spark.read.schema(
        "_index string, _id string, _source string, request int, size int, written_ns long"
    ).json(path)
    latest = raw.groupBy("_index", "_id").agg(F.max_by("_source", "written_ns").alias("doc"))
    return latest.select(F.col("_index").alias("index"), F.col("_id").alias("doc_id"), "doc")


def read_file_requests(spark: SparkSession, path: str) -> DataFrame:
    """Every request written to a file-transport index: its file, number and size."""
    from pyspark.sql import functions as F

    raw = spark.read.schema(
        "_index string, _id string, _source string, request int, size int, written_ns long"
    ).json(path)
    return raw.groupBy(F.input_file_name().alias("file"), "request").agg(
        F.count(F.lit(1)).alias("documents"), F.max("size").alias("size")
    )
