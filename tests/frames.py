"""Helpers to compare Spark results with results of the SQL definitions."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("movements", "stored_forecasts", "submissions", "backtest_configs", "lineitem", "part")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        elif s.dtype == object and len(s) and any(isinstance(v, (dt.date, dt.datetime)) for v in s.dropna()):
            out[c] = s.map(lambda v: None if v is None or v is pd.NaT else str(v)[:26])
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            out[c] = s.astype(object).where(s.notna(), None)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype(float)
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> None:
    """Same multiset of rows; floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    def order(df: pd.DataFrame) -> pd.DataFrame:
        key = df.copy()
        for c in key.columns:
            if c in floats:
                key[c] = pd.to_numeric(key[c], errors="coerce").round(4)
            key[c] = key[c].map(lambda v: "\x00" if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        return df.loc[key.sort_values(list(key.columns)).index].reset_index(drop=True)
    a, e = order(a), order(e)
    for c in a.columns:
        if c in floats:
            x = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c} differs at rows {np.flatnonzero(~ok)[:5]}: {x[~ok][:5]} vs {y[~ok][:5]}"
        else:
            bad = [i for i, (p, q) in enumerate(zip(a[c], e[c])) if not (p == q or (p is None and q is None))]
            assert not bad, f"column {c} differs at rows {bad[:5]}: {[a[c][i] for i in bad[:5]]} vs {[e[c][i] for i in bad[:5]]}"
