"""Reference SQL (DuckDB dialect) stating what each read query returns.

Each ``<query>.sql`` file sits beside the operators and reads the tracking
tables registered as views under their own names. Tests compare the Spark
query with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_queries() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
