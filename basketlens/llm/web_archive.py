"""Web archives (WARC 1.1) of pages, compressed record by record with a dictionary.

An archive starts with a skippable Zstandard frame that holds a dictionary
built from the records themselves; then every record is a frame of its own, so
single records can be read and small ones still compress well.  A page whose
payload an earlier page has is written as a revisit, without the payload.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.shared_files import read_stream, write_stream
from basketlens.llm.words import slices
from basketlens.session import materialize, run_dir, spread

#: Marks the frame that holds the dictionary.
_DICTIONARY_FRAME = 0x184D2A5D
#: Records (bytes of them) that a dictionary is built from, and its size.
SAMPLE_BYTES, DICTIONARY_BYTES = 1 << 20, 32 << 10
#: An archive that has reached this size is closed.
ARCHIVE_BYTES = 256 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"{_ID}{page_id}")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([] if refers_to is None else [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{_ID}{refers_to}>"]),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
    except (zstandard.ZstdError, ValueError):
        return None  # too few records to learn from; the archive then has none


def _write(folder: str, records: Iterator[bytes]) -> Iterator[tuple[str, int]]:
    """Writes archives and yields (path, records) of each."""
    samples: list[bytes] = []
    size = 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not samples:
        return
    shared = _dictionary(samples)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=shared) if shared else zstandard.ZstdCompressor(level=3)
    waiting = iter(samples)
    record = next(waiting, None)
    while record is not None:
        path, out = write_stream(folder, ".warc.zst")
        count = written = 0
        with out:
            if shared:
                out.write(struct.pack("<II", _DICTIONARY_FRAME, len(shared.as_bytes())) + shared.as_bytes())
            while record is not None and written < ARCHIVE_BYTES:
                written += out.write(compressor.compress(record)) or 0
                count += 1
                record = next(waiting, None)
                if record is None and waiting is not records:
                    waiting = records
                    record = next(waiting, None)
        yield path, count


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_shared: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Writes a record per page below ``folder``; returns (path, records) of the archives.

    Of pages with equal payloads of ``min_shared`` bytes or more, the one with
    the smallest id is a response and the others revisit it.  Shorter payloads
    are all responses.  A null payload is empty, a null address becomes a URN of
    the page.  Rows that repeat the smallest id are all responses.  Other
    columns are not read.  An empty table writes nothing.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("text"))
    pages = spread(pages).withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    first = pages.filter(F.octet_length("text") >= min_shared).groupBy("digest").agg(F.min("id").alias("first"))
    pages = pages.join(first, "digest", "left").withColumn("first", F.when(F.col("first") != F.col("id"), F.col("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.values() for batch in slices(batches, "text") for row in batch.select(["id", "url", "text", "digest", "first"]).to_pylist())
        records = (_record(i, url, text.encode(), digest, refers_to, date) for i, url, text, digest, refers_to in rows)
        for path, count in _write(folder, records):
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return materialize(pages.mapInArrow(run, "path string, records long"))


def _records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record of an archive."""
    with read_stream(path) as file:
        head = file.read(8)
        options = {}
        if len(head) == 8 and struct.unpack("<II", head)[0] == _DICTIONARY_FRAME:
            options["dict_data"] = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", head)[1]))
            head = b""
        source = io.BufferedReader(_Joined(head, file), 1 << 20)
        with zstandard.ZstdDecompressor(**options).stream_reader(source, read_across_frames=True) as plain:
            lines = io.BufferedReader(plain, 1 << 20)
            while lines.readline():  # the version, or the end
                fields = {}
                while line := lines.readline().rstrip(b"\r\n"):
                    name, _, value = line.decode().partition(": ")
                    fields[name] = value
                yield fields, lines.read(int(fields["Content-Length"]))
                lines.read(4)


class _Joined(io.RawIOBase):
    """Some bytes and then the rest of a file."""

    def __init__(self, head: bytes, rest):
        self.head, self.rest = head, rest

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data, self.head = (self.head[: len(buffer)], self.head[len(buffer) :]) if self.head else (self.rest.read(len(buffer)), b"")
        buffer[: len(data)] = data
        return len(data)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """A row per record: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``payload``.

    ``payload`` is null for revisits and without ``payloads``.  A response whose
    payload does not have the digest that was written with it is an error.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    kinds = [types[field.split()[1]] for field in schema.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (path for b in batches for path in b["path"].to_pylist()):
            for fields, block in _records(path):
                http, _, payload = block.partition(b"\r\n\r\n")
                length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                response = fields["WARC-Type"] == "response"
                if response and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{path}: damaged record {fields['WARC-Record-ID']}")
                page, other = (int(x.strip("<>").removeprefix(_ID)) if x else None for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
                rows.append((page, fields["WARC-Target-URI"], fields["WARC-Type"], other, length, digest, payload if payloads and response else None))
                size += len(block) * payloads
                if len(rows) >= 10_000 or size > 16 << 20:
                    yield batch(rows)
                    rows, size = [], 0
        if rows:
            yield batch(rows)

    return archives.select("path").mapInArrow(run, schema)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives below the session's shared folder."""
    return run_dir(pages.sparkSession, "archives")
