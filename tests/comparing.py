"""Comparing a Spark result with what DuckDB returns for the same tables."""

from __future__ import annotations

import duckdb
import pandas as pd

PROJECT_TABLES = ["places", "readings", "payloads", "landing_files", "day_archive"]


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        dtype = str(df[c].dtype)
        if dtype.startswith("datetime64"):
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = df[c].astype("datetime64[us]")
    return df


def _as_text(col: pd.Series) -> pd.Series:
    return col.astype(str)


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Order-insensitive comparison of a Spark result with a pandas frame."""
    got = _normalise(spark_df.toPandas())
    expected = _normalise(expected)
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    got = got.sort_values(list(got.columns), key=_as_text, ignore_index=True)
    expected = expected.sort_values(list(expected.columns), key=_as_text, ignore_index=True)
    for c in got.columns:
        a, b = got[c], expected[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = pd.to_numeric(a, errors="coerce"), pd.to_numeric(b, errors="coerce")
            same = ((a - b).abs() <= tol * (1 + b.abs())) | (a.isna() & b.isna())
        else:
            same = a.astype(str) == b.astype(str)
        assert same.all(), f"column {c}: {a[~same].head(3).tolist()} vs {b[~same].head(3).tolist()}"
