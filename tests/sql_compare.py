"""Comparison of Spark results with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["incident_records", "landing_lines", "model_predictions", "scenario_targets"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not hasattr(v, "item"):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "ndim") and getattr(v, "ndim", 0) >= 1:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _sort_key(row):
    return tuple((v is None, str(round(v, 3)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    """The DataFrame equals the SQL result as a multiset of rows."""
    got = df.toPandas()
    want = duck(tables_dir).execute(sql).fetchdf()
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert _same(a, b), (a, b)
