"""Comparison of Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "trace_lines wafer_tests test_order bin_categories price_bars sector_errors failed_blocks rides "
    "topic_log import_source landing_files landing_lines region nation customer supplier part orders "
    "lineitem events documents embeddings pages benchmark labels conversations"
).split()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 1e15:
            # Integer columns with NULLs come back from pandas as floats.
            return int(v)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        # DuckDB hands dates to pandas as midnight timestamps; compare on that footing.
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    """Comparable rows in the order of their rounded values; the numbers themselves stay exact."""
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        rounded = [_norm(x) for x in rec]
        out.append(([(x is None, str(x)) for x in rounded], tuple(x if isinstance(r, float) else r for x, r in zip(rec, rounded))))
    return [row for _, row in sorted(out, key=lambda r: r[0])]


def assert_same_rows(df, sql: str, tables_dir: str, rel_tol: float = 1e-6):
    """The Spark result and the DuckDB result hold the same rows (order ignored)."""
    got = df.toPandas()
    want = duck(tables_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got), rows_of(want)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, int):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
