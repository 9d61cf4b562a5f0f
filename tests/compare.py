"""Row-multiset comparison of a Spark result with a DuckDB result, for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

TABLES = ("feed_pages", "feed_messages", "lot_history", "view_requests", "color_stops", "lot_type_history")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        b = bytes(v)
        try:
            return ("json", _canon(json.loads(b.decode("utf-8"))))
        except Exception:
            return ("bytes", b)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return ("json", _canon(json.loads(v)))
        except Exception:
            return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _canon(o):
    if isinstance(o, dict):
        return tuple(sorted((k, _canon(v)) for k, v in o.items()))
    if isinstance(o, list):
        return tuple(_canon(x) for x in o)
    if isinstance(o, float) and o == int(o) and abs(o) < 2**53:
        return int(o)
    return o


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 3) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
            f"only in spark: {only_a}; only in sql: {only_b}")
