"""Helpers to compare a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from folio.sources.tables import TABLE_SCHEMAS

TABLES = tuple(TABLE_SCHEMAS)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = bag(spark_rows), bag(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; only spark: {only_a}; only duckdb: {only_b}"
