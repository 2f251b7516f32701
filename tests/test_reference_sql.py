"""Every report with reference SQL equals that SQL run on DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from basketlens.jobs import landing, profiles, recommendations, segments
from basketlens.jobs.reference import reference_names, reference_sql
from frames import assert_same_rows

REPORTS = {}
for module in (landing, profiles, recommendations, segments):
    for name in reference_names():
        if hasattr(module, name):
            REPORTS[name] = getattr(module, name)

TABLES = ["purchases", "landed_lines", "topic_records", "customer_factors", "product_factors", "segment_model"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


def test_every_sql_has_a_report():
    assert set(reference_names()) == set(REPORTS)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_equals_reference_sql(name, spark, sf001, duck):
    actual = REPORTS[name](spark, sf001).toPandas()
    expected = duck.execute(reference_sql(name)).df()
    assert len(actual) > 0
    assert_same_rows(actual, expected)
