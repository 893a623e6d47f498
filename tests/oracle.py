"""Helpers that run a DuckDB restatement of a job and compare results."""

import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd

TABLES = ("interactions_train", "interactions_train_small", "interactions_test")


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for name in out.columns:
        col = out[name]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            out[name] = col.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(col):
            out[name] = col.astype("datetime64[us]")
        elif col.map(lambda v: type(v) is date).any():
            out[name] = pd.to_datetime(col).astype("datetime64[us]")
        elif col.dtype == object and len(col) and isinstance(
                col.dropna().iloc[0] if col.notna().any() else None, (list, np.ndarray)):
            out[name] = col.map(lambda v: None if v is None else tuple(int(x) for x in v))
    return out


def assert_frames_match(spark_df, expected: pd.DataFrame, keys=None, tol=1e-9):
    got = _normalise(spark_df.toPandas())
    want = _normalise(expected)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    sort_cols = keys or list(got.columns)
    got = got.sort_values(sort_cols, na_position="first", kind="stable").reset_index(drop=True)
    want = want.sort_values(sort_cols, na_position="first", kind="stable").reset_index(drop=True)
    for name in got.columns:
        a, b = got[name], want[name]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype(float).to_numpy()
            b = b.astype(float).to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            assert np.all(both_nan | np.isclose(a, b, rtol=tol, atol=tol)), name
        else:
            left = a.astype(object).where(a.notna(), None).tolist()
            right = b.astype(object).where(b.notna(), None).tolist()
            left = [int(v) if isinstance(v, (np.integer,)) else v for v in left]
            right = [int(v) if isinstance(v, (np.integer,)) else v for v in right]
            assert left == right, name
