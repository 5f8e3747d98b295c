"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (float, Decimal)):
        return round(float(v), 9)
    if isinstance(v, list):
        return tuple(normal(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normal(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(normal(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def ordered_rows(df) -> list[tuple]:
    return [tuple(normal(x) for x in r) for r in df.collect()]


def ordered_sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(normal(x) for x in r) for r in con.execute(sql).fetchall()]
