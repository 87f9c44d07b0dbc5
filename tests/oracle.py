"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = (
    "trip_records", "complaint_records", "complaint_pages", "zone_lookup",
    "weather_obs", "weather_payloads", "landed_months",
)


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False)]


def _close(a, b, rel=1e-9, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        da = a.date() if isinstance(a, dt.datetime) and not isinstance(b, dt.datetime) else a
        db = b.date() if isinstance(b, dt.datetime) and not isinstance(a, dt.datetime) else b
        return da == db
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False, tolerances=None) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows (floats compared with tolerance)."""
    return assert_equals(spark_df, duckdb_rows(sql, data_dir), ordered, tolerances)


def assert_equals(spark_df, expected: pd.DataFrame, ordered: bool = False, tolerances=None) -> int:
    """The Spark DataFrame holds the rows of expected, in any order unless ordered."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g = _rows(got, cols)
    e = _rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if not ordered:
        g = sorted(g, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(cols, rg, re_):
            tol = (tolerances or {}).get(c)
            ok = _close(a, b) if tol is None else (a is None) == (b is None) and (a is None or abs(a - b) <= tol)
            assert ok, f"row {i} column {c}: {a!r} != {b!r}\n{rg}\n{re_}"
    return len(g)
