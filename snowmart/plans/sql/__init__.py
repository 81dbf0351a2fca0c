"""Reference SQL of the queries, for DuckDB over the raw feed tables.

Each ``<query>.sql`` states what one query returns in plain SQL. Files whose
first line is ``-- uses: mart_tables`` continue the common table expressions
of ``mart_tables.sql``, which rebuild the mart from the feeds. The tests run
these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE_MARK = "-- uses: mart_tables"


def reference_sql(name: str) -> str:
    """The complete SQL statement of query ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    if body.startswith(_PRELUDE_MARK):
        return (_HERE / "mart_tables.sql").read_text() + body
    return body


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "mart_tables")
