"""Comparison of a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from cryoledger.sources.tables import RAW_TABLES, raw_path


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_path(source_dir, name)}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return round(float(value), 6)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def difference(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty when both hold the same multiset of rows; otherwise a short description."""
    a, b = as_bag(spark_rows), as_bag(sql_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
        f"only in spark: {only_spark}\nonly in sql: {only_sql}"
    )
