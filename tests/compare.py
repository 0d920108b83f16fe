"""Helpers that compare a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as _dt
import decimal
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v).normalize())
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, _dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, _dt.date):
        return ("d", v)
    if isinstance(v, list | tuple):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(sql: str, raw_dir: str, tables) -> Counter:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    rows = con.sql(sql).fetchall()
    con.close()
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
