"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return 0.0
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _split(row: tuple) -> tuple[tuple, tuple]:
    """Exact part (floats blanked) and float part of a normalised row."""
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def diff(spark_df, tables_dir: str, sql: str, limit: int = 8) -> str:
    """Empty when both give the same multiset of rows (columns by position),
    with floating-point values compared to a relative tolerance of 1e-9."""
    s_cols, s = spark_rows(spark_df)
    d_cols, d = duck_rows(tables_dir, sql)
    if len(s_cols) != len(d_cols):
        return f"column count differs: spark {s_cols} vs sql {d_cols}"
    groups_s: dict = {}
    groups_d: dict = {}
    for r in s:
        e, f = _split(r)
        groups_s.setdefault(e, []).append(f)
    for r in d:
        e, f = _split(r)
        groups_d.setdefault(e, []).append(f)
    bad_s, bad_d = [], []
    for key in set(groups_s) | set(groups_d):
        a = sorted(groups_s.get(key, []))
        b = sorted(groups_d.get(key, []))
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            bad_s += [(key, x) for x in a][:2]
            bad_d += [(key, y) for y in b][:2]
    if not bad_s and not bad_d:
        return ""
    return f"rows spark={len(s)} sql={len(d)}\nonly in spark: {bad_s[:limit]}\nonly in sql: {bad_d[:limit]}"
