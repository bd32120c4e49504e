"""Run the library's SQL statements in DuckDB and compare results with Spark's."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb


def duckdb_over(tables_dir, names=("order_records", "payment_records")):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in names:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return normalized(df.collect())


def duckdb_rows(con, sql):
    return normalized(con.sql(sql).fetchall())
