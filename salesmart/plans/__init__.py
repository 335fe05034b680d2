"""Warehouse models, reports, quality jobs and runners."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def duckdb_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named like the stored tables.

    Where a file names another job in braces, that job's statement is put in.
    """
    return re.sub(r"\{([a-z]\w*)\}", lambda other: duckdb_sql(other[1]), (_HERE / f"{name}.sql").read_text())


def duckdb_sql_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
