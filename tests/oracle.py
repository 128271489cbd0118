"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return str(a) == str(b)


def compare(spark_df, con, sql: str, keys: list[str], tol: float = 1e-9) -> int:
    """Assert equal rows (matched on ``keys``) and columns; return the row count."""
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    right = right[cols]
    assert len(left) == len(right), f"rows: spark {len(left)} duckdb {len(right)}"
    lrows = {tuple(_norm(r[k]) for k in keys): r for _, r in left.iterrows()}
    rrows = {tuple(_norm(r[k]) for k in keys): r for _, r in right.iterrows()}
    assert len(lrows) == len(left), "spark keys repeat"
    assert len(rrows) == len(right), "duckdb keys repeat"
    bad = []
    for k, lr in lrows.items():
        rr = rrows.get(k)
        assert rr is not None, f"key {k} missing from duckdb"
        for c in cols:
            a, b = _norm(lr[c]), _norm(rr[c])
            if not _close(a, b, tol):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} differences, first: {bad[:5]}"
    return len(left)
