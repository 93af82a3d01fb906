"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "page",
    "pagelinks",
    "category",
    "categorylinks",
    "dump_listing",
    "table_dates",
    "dump_lines",
    "redirect",
    "revision",
    "subcatlinks",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", round(v, 6)) if math.isfinite(v) else ("f", str(v))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", "")
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, ignore: tuple[str, ...] = ()):
    """Assert a DataFrame holds the same multiset of rows as the SQL over ``root``."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s = normalise([tuple(r[i] for i in keep) for r in s_rows])
    d = normalise([tuple(r[i] for i in keep) for r in d_rows])
    if s != d:
        s_set, d_set = set(s), set(d)
        only_s = sorted(s_set - d_set)[:5]
        only_d = sorted(d_set - s_set)[:5]
        raise AssertionError(
            f"{len(s)} spark rows vs {len(d)} sql rows; only spark: {only_s}; only sql: {only_d}"
        )
