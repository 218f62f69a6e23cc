"""Reference SQL for some store reports, kept beside the report code.

Each ``crease/operators/<name>.sql`` states in plain SQL what the report of
the same name returns over the store tables, registered as views under their
table names. Tests run it on DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def reference_sql() -> dict[str, str]:
    """Report name to its reference SQL statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
