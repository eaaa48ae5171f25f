"""Comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_VIEWS = (
    "raw_stores",
    "raw_products",
    "price_history",
    "raw_transactions",
    "raw_app_orders",
    "landing_files",
    "catalog_entries",
    "events",
    "customer",
    "lineitem",
    "part",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_VIEWS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    # Floats are sorted on a coarse rounding; they are compared with a tolerance.
    return tuple(
        (x is None, type(x).__name__, str(round(x, 3)) if isinstance(x, float) else str(x))
        for x in row
    )


def _same(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not (
        isinstance(a, bool) or isinstance(b, bool)
    ):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalized(rows, positions):
    out = [tuple(_norm(r[i]) for i in positions) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """Spark rows equal DuckDB rows as a multiset, floats within 1e-9 relative."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    cols, ref_rows = duckdb_rows(folder, sql)
    assert cols == spark_cols, (cols, spark_cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = normalized(spark_rows, keep)
    want = normalized(ref_rows, keep)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)
