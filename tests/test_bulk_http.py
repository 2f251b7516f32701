"""Requests of the bulk writer to a search server; all answers are made up."""

import io
import json
import urllib.error

import pytest

from basketlens.sinks import bulk

DOCS = [("idx", str(i), '{"x":1}') for i in range(3)]


def item(doc_id, status, error=None):
    return {"index": {"_id": doc_id, "status": status, **({"error": error} if error else {})}}


@pytest.fixture
def server(monkeypatch):
    """Answers in turn with what ``answers`` holds; ``seen`` has the requests."""
    answers, seen = [], []

    def urlopen(request, timeout):
        seen.append((request.full_url, [json.loads(line) for line in request.data.decode().splitlines()]))
        answer = answers.pop(0)
        if isinstance(answer, int):
            raise urllib.error.HTTPError(request.full_url, answer, "", {}, None)
        return io.BytesIO(json.dumps(answer).encode())

    monkeypatch.setattr(bulk.urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(bulk.time, "sleep", lambda seconds: None)
    transport = bulk._HttpTransport(bulk.BulkSettings.from_options({"url": "http://search/", "retries": "2"}))
    return transport, answers, seen


def test_only_documents_turned_away_are_sent_again(server):
    transport, answers, seen = server
    answers += [503, {"errors": True, "items": [item("0", 201), item("1", 429, "busy"), item("2", 201)]}, {"items": [item("1", 201)]}]
    assert transport.send(DOCS) == 3
    assert [[line["index"]["_id"] for line in lines[::2]] for _, lines in seen] == [["0", "1", "2"], ["0", "1", "2"], ["1"]]
    assert {url for url, _ in seen} == {"http://search/_bulk"}


def test_rejected_documents_and_a_server_that_stays_busy_fail(server):
    transport, answers, _ = server
    answers += [{"errors": True, "items": [item("0", 429, "busy"), item("1", 400, "mapping"), item("2", 201)]}]
    with pytest.raises(RuntimeError, match="'1' rejected"):
        transport.send(DOCS)
    answers += [429, 429, 429]
    with pytest.raises(RuntimeError, match="too busy for 3"):
        transport.send(DOCS)
    answers += [401]
    with pytest.raises(RuntimeError, match="HTTP 401"):
        transport.send(DOCS)


def test_indexes_are_refreshed_once_after_all_tasks(server):
    transport, answers, seen = server
    answers += [{}, {}]
    bulk._refresh(transport.s, [bulk.BulkCommit(1, 1, {"a"}), None, bulk.BulkCommit(1, 1, {"a", "b"})])
    assert [url for url, _ in seen] == ["http://search/a/_refresh", "http://search/b/_refresh"]


def test_hadoop_names_of_object_stores(monkeypatch):
    from pyarrow import fs

    from basketlens.sinks.bulk import file_system

    asked = []

    class FileSystem:
        from_uri = staticmethod(lambda uri: asked.append(uri))

    monkeypatch.setattr(fs, "FileSystem", FileSystem)
    for uri in ("s3a://bucket/a b", "s3n://bucket/x", "hdfs://name:9000/x"):
        file_system(uri)
    assert asked == ["s3://bucket/a b", "s3://bucket/x", "hdfs://name:9000/x"]
    assert [file_system(uri)[1] for uri in ("/x/y", "file:/x/y", "file:///x/y")] == ["/x/y"] * 3
