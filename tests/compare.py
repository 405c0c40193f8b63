"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "products",
    "loans",
    "loan_snapshots",
    "installments",
    "loan_transactions",
    "reschedule_events",
)


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        except (TypeError, ValueError):
            return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same(df, con, sql: str, rel: float = 1e-9) -> None:
    """Same columns in order, same multiset of rows (floats within `rel`)."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} duckdb {len(expected)}"

    def key(r):
        near = tuple((x is None, str(x) if not isinstance(x, (int, float)) else f"{float(x):.6e}") for x in r)
        return near, tuple(x for x in r if isinstance(x, int))  # large ids differ only beyond those digits

    got.sort(key=key)
    expected.sort(key=key)
    for g, e in zip(got, expected):
        if not all(_same(a, b, rel) for a, b in zip(g, e)):
            raise AssertionError(f"row differs:\n spark  {g}\n duckdb {e}")
