"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``<report>.sql`` file computes, straight from the input tables
registered as views under their own names, the rows the report of the same
name returns. The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(report: str) -> str:
    return (_HERE / f"{report}.sql").read_text()


def reports_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
