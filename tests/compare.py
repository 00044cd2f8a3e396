"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["observations", "live_polls", "archive_air", "archive_weather"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, float):
        return None if np.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else (str(v) if isinstance(v, tuple) else v))
        for v in row
    )


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-7, ordered: bool = False):
    """Assert equal row multisets (or sequences), with a tolerance on floats."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = _rows(actual, cols)
    e = _rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, tuple) and isinstance(ve, tuple):
                assert len(va) == len(ve), f"row {i} col {c}: {va} != {ve}"
                for xa, xe in zip(va, ve):
                    if xa is None or xe is None:
                        assert xa is None and xe is None, f"row {i} col {c}: {va} != {ve}"
                    else:
                        assert abs(xa - xe) <= abs_ + rel * abs(xe), f"row {i} col {c}: {va} != {ve}"
            elif isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, f"row {i} col {c}: {va} != {ve}\n{ra}\n{re_}"
                else:
                    assert abs(va - ve) <= abs_ + rel * abs(ve), f"row {i} col {c}: {va} != {ve}\n{ra}\n{re_}"
            else:
                assert va == ve, f"row {i} col {c}: {va!r} != {ve!r}\n{ra}\n{re_}"
