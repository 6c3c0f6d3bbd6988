"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("meter_readings", "feed_batches", "forecast_requests", "generation_requests", "archived_readings")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and any(isinstance(v, (dt.date, dt.datetime)) for v in s.dropna()[:5]):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same(spark_df, sql: str, data_dir: str, key: list[str] | None = None, rtol: float = 1e-9) -> int:
    """Same rows (as a multiset), same columns; floats within ``rtol``. Returns row count."""
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    got = _normalise(got, columns)
    want = _normalise(want, columns)
    assert len(got) == len(want), (len(got), len(want))
    order = key or columns
    got = got.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    want = want.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            assert np.array_equal(np.isnan(a), np.isnan(b)), c
            m = ~np.isnan(a)
            np.testing.assert_allclose(a[m], b[m], rtol=rtol, atol=1e-9, err_msg=c)
        else:
            left = [None if pd.isna(v) else v for v in a.tolist()]
            right = [None if pd.isna(v) else v for v in b.tolist()]
            if left != right:
                bad = next(i for i, (x, y) in enumerate(zip(left, right)) if x != y)
                raise AssertionError(f"column {c} row {bad}: {left[bad]!r} != {right[bad]!r}")
    return len(got)


def same_multiset(a, b) -> bool:
    """Two Spark DataFrames hold the same rows with the same multiplicities."""
    cols = a.columns
    b = b.select(*cols)
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def before_first_shuffle(df) -> str:
    """The part of the physical plan that runs in the tasks that scan the input."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
