"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, norm(x)) for k, x in v.asDict().items()), key=repr))
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v.get("key"), list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted(((norm(k), norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def norm_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, sql: str, tables_dir: str):
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = norm_rows(df.collect())
    want = norm_rows(expected)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError({"rows": (len(got), len(want)), "missing": missing, "extra": extra})
