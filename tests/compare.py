"""Compare a Spark result with DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["order_lines", "upload_lines", "returned_orders", "wh_location", "wh_category",
          "wh_sub_category", "wh_product"]


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when both results hold the same columns and the same rows in any order."""
    (sc, sr), (dc, dr) = spark_result, duck_result
    if sc != dc:
        return f"columns differ: {sc} vs {dc}"
    a, b = normalized(sr), normalized(dr)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:limit]
    only_d = [r for r in b if r not in sa][:limit]
    return f"rows differ: spark {len(a)} duckdb {len(b)}; only spark {only_s}; only duckdb {only_d}"
