"""Result comparison for tests: a Spark result against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ("bars", "ingest_requests", "fetch_responses", "instruments", "series_params",
                  "model_trials", "logic_trials", "model_runs", "trade_history")


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every project table as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _missing(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def _is_list(v) -> bool:
    return isinstance(v, (list, tuple)) or hasattr(v, "tolist")


def same_value(a, b, tol: float = 1e-9) -> bool:
    if _is_list(a) or _is_list(b):
        if not (_is_list(a) and _is_list(b)):
            return False
        a = list(a.tolist() if hasattr(a, "tolist") else a)
        b = list(b.tolist() if hasattr(b, "tolist") else b)
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object and out[c].map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        if str(out[c].dtype) in ("Int64", "Int32", "Float64", "boolean"):
            out[c] = out[c].astype(object).where(out[c].notna(), None)
    return out


def differences(got: pd.DataFrame, want: pd.DataFrame, skip: tuple[str, ...] = ("message",)) -> str | None:
    """None when both frames hold the same rows in any order; else a description of the first difference."""
    if sorted(got.columns) != sorted(want.columns):
        return f"columns {sorted(got.columns)} != {sorted(want.columns)}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    cols = [c for c in want.columns if c not in skip]
    scalar = [c for c in cols if not want[c].map(_is_list).any()]
    g = _normalise(got)[cols].sort_values(scalar, na_position="first").reset_index(drop=True)
    w = _normalise(want)[cols].sort_values(scalar, na_position="first").reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            if not same_value(x, y):
                return f"column {c} row {i}: {x!r} != {y!r}"
    return None
