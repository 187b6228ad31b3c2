"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from panelcast.sources.tables import TABLES


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def close(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-6) -> int:
    """Assert the Spark DataFrame equals ``expected`` as a multiset of rows."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    g = rows(got, columns)
    e = rows(expected, columns)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"

    def sort_key(r):
        return tuple((x is None, "" if x is None else (round(x, 4) if isinstance(x, float) else x)) for x in r)

    order = key or columns
    idx = [columns.index(c) for c in order]

    def k(r):
        return sort_key(tuple(r[i] for i in idx)) + sort_key(r)

    g.sort(key=k)
    e.sort(key=k)
    for rg, re_ in zip(g, e):
        for c, a, b in zip(columns, rg, re_):
            assert close(a, b, tol), f"column {c}: {a!r} != {b!r} in {rg} vs {re_}"
    return len(g)
