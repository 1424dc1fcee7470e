"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ["ratings", "movie_catalog", "rating_lines", "movie_lines", "score_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalized(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """Values as comparable text: floats rounded, timestamps naive UTC, NULLs alike."""
    out = df[columns].copy()
    for c in columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            s = pd.to_numeric(s).astype("float64").round(6)
        out[c] = s.map(lambda v: "NULL" if pd.isna(v) else str(v))
    return out.sort_values(columns).reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    cols = list(expected.columns)
    a, e = normalized(actual, cols), normalized(expected, cols)
    assert a.shape == e.shape, (a.shape, e.shape)
    diff = (a != e).any(axis=1)
    assert not diff.any(), pd.concat([a[diff].head(), e[diff].head()], axis=1).to_string()
