"""Reference SQL of the reports that SQL can state.

Each ``<report>.sql`` beside the job modules states the report over views
named after the stored tables.  Tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text of a report."""
    return (_HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
