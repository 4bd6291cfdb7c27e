"""Row comparison between Spark results and DuckDB reference answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["trip_landing", "route_staging", "route_store", "route_changes", "areas"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict(recursive=False).values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(a_rows, b_rows, limit: int = 5) -> str:
    a = Counter(tuple(_norm(x) for x in r) for r in a_rows)
    b = Counter(tuple(_norm(x) for x in r) for r in b_rows)
    if a == b:
        return ""
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    return (f"{len(only_a)} rows only in query, {len(only_b)} only in reference; "
            f"query: {only_a[:limit]} reference: {only_b[:limit]}")
