"""Helpers to compare Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import duckdb

from siteworks.model import SCHEMAS


def norm(value):
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True))
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return json.dumps([norm(v) for v in value], sort_keys=True, default=str)
    if isinstance(value, dict):
        return json.dumps({k: norm(v) for k, v in value.items()}, sort_keys=True, default=str)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
