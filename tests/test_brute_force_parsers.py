"""Line parsers against an independent pure-Python reading of the landed lines."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from basketlens.jobs import landing
from frames import assert_same_rows

BUCKET = "s3a://shop-landing-zone/"
DATE = re.compile(r"^(\d{8})T(\d{6})\.(\d{3,9})(Z|[+-]\d{2}(?::?\d{2})?)$")
INT = re.compile(r"^-?\d+$")
DEC = re.compile(r"^-?(\d+(\.\d*)?|\.\d+)$")


def _in_folder(path: str, task: str, phase: str) -> bool:
    prefix = f"{BUCKET}{task}/{phase}/"
    if not path.startswith(prefix) or len(path) == len(prefix):
        return False
    return not any(part.startswith(("_", ".")) for part in path[len(prefix):].split("/"))


def parse_date(text):
    if not isinstance(text, str):
        return None
    m = DATE.match(text)
    if not m:
        return None
    day, clock, frac, off = m.groups()
    try:
        base = datetime.strptime(day + clock, "%Y%m%d%H%M%S")
    except ValueError:
        return None
    base += timedelta(microseconds=int(frac[:6].ljust(6, "0")))
    if off == "Z":
        shift = timedelta(0)
    else:
        sign = -1 if off[0] == "-" else 1
        digits = off[1:].replace(":", "")
        hours, minutes = int(digits[:2]), int(digits[2:] or 0)
        if hours > 18 or minutes > 59:
            return None
        shift = sign * timedelta(hours=hours, minutes=minutes)
    return (base - shift).replace(tzinfo=timezone.utc)


def _reject_constant(name):
    raise ValueError(name)


def parse_json_line(text):
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict):
        return None

    def integer(v, bits):
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)
        return v if ok else None

    cust, sku, qty = integer(doc.get("customerId"), 64), integer(doc.get("sku"), 64), integer(doc.get("quantity"), 32)
    price = doc.get("unitPrice")
    if isinstance(price, bool) or not isinstance(price, (int, float)) or not math.isfinite(float(price)):
        return None
    ts = parse_date(doc.get("date"))
    if None in (cust, sku, qty, ts):
        return None
    return cust, sku, qty, ts, float(price)


@pytest.fixture(scope="module")
def lines(sf001) -> pd.DataFrame:
    return pd.read_parquet(f"{sf001}/landed_lines.parquet", columns=["path", "value"])


def test_json_ingest_matches_python(spark, sf001, lines):
    rows = []
    for path, value in lines.itertuples(index=False):
        if _in_folder(path, "KMeans", "Training"):
            parsed = parse_json_line(value)
            if parsed:
                rows.append((*parsed, path))
    expected = pd.DataFrame(rows, columns=["customer_id", "sku", "quantity", "ts", "unit_price", "path"])
    actual = landing.ingest_json_transactions(spark, sf001).toPandas()
    assert_same_rows(actual, expected)


def test_csv_ingest_matches_python(spark, sf001, lines):
    rows = []
    for path, value in lines.itertuples(index=False):
        if not _in_folder(path, "Recommendations", "Process"):
            continue
        f = value.split(",")
        if len(f) != 5 or not (INT.match(f[0]) and INT.match(f[1]) and INT.match(f[2]) and DEC.match(f[4])):
            continue
        ts = parse_date(f[3])
        if ts is None or not (-(2**31) <= int(f[2]) < 2**31):
            continue
        rows.append((int(f[0]), int(f[1]), int(f[2]), ts, float(f[4]), path))
    expected = pd.DataFrame(rows, columns=["customer_id", "sku", "quantity", "ts", "unit_price", "path"])
    actual = landing.ingest_csv_transactions(spark, sf001).toPandas()
    assert_same_rows(actual, expected)


def test_timestamp_normalisation_matches_python(spark, sf001, lines):
    rows = []
    for path, value in lines.itertuples(index=False):
        if not _in_folder(path, "KMeans", "Training"):
            continue
        try:
            doc = json.loads(value, parse_constant=_reject_constant)
        except (ValueError, TypeError):
            continue
        if isinstance(doc, dict) and isinstance(doc.get("date"), str):
            rows.append((doc["date"], parse_date(doc["date"])))
    expected = pd.DataFrame(rows, columns=["date_text", "ts"])
    actual = landing.normalize_timestamps(spark, sf001).toPandas()
    assert_same_rows(actual, expected)


def test_topic_decoding_matches_python(spark, sf001):
    from basketlens.jobs import segments

    records = pd.read_parquet(f"{sf001}/topic_records.parquet")
    seen, rows = set(), []
    for r in records.itertuples(index=False):
        key = (r.topic, r.partition, r.offset)
        if key in seen:
            continue
        seen.add(key)
        if r.value is None:
            continue
        try:
            text = bytes(r.value).decode("utf-8")
        except UnicodeDecodeError:
            continue
        parsed = parse_json_line(text)
        if parsed:
            rows.append((r.topic, r.partition, r.offset, *parsed, r.timestamp))
    expected = pd.DataFrame(
        rows, columns=["topic", "partition", "offset", "customer_id", "sku", "quantity", "ts", "unit_price", "produced_at"]
    )
    assert_same_rows(segments.decode_topic_records(spark, sf001).toPandas(), expected)


def _rating_ok(value: str) -> bool:
    f = value.split("::")
    return len(f) >= 2 and bool(INT.match(f[0])) and bool(INT.match(f[1]))


def test_file_audit_matches_python(spark, sf001, lines):
    full = pd.read_parquet(f"{sf001}/landed_lines.parquet")
    rows = []
    for (path, modified), group in full.groupby(["path", "modified_at"]):
        for task in ("KMeans", "Churn", "Recommendations"):
            for phase in ("Training", "Process"):
                if not _in_folder(path, task, phase):
                    continue
                valid, times = 0, []
                for value in group["value"]:
                    if task == "Recommendations" and phase == "Training":
                        ok = _rating_ok(value)
                        f = value.split("::")
                        ts = parse_date(f[3]) if ok and len(f) >= 4 else None
                    elif task == "Recommendations":
                        f = value.split(",")
                        ok = (len(f) == 5 and all(INT.match(x) for x in f[:3]) and bool(DEC.match(f[4]))
                              and parse_date(f[3]) is not None and -(2**31) <= int(f[2]) < 2**31)
                        ts = parse_date(f[3]) if ok else None
                    else:
                        parsed = parse_json_line(value)
                        ok, ts = parsed is not None, (parsed[3] if parsed else None)
                    valid += ok
                    if ok and ts is not None:
                        times.append(ts)
                rows.append((task, phase, path, len(group), valid, len(group) - valid,
                             min(times) if times else None, max(times) if times else None, modified))
    expected = pd.DataFrame(rows, columns=["task", "phase", "path", "lines", "valid_lines", "rejected_lines",
                                           "min_ts", "max_ts", "modified_at"])
    assert_same_rows(landing.ingest_file_audit(spark, sf001).toPandas(), expected)
