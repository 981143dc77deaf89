"""Helpers shared by the tests: DuckDB runs of the SQL twins and row comparison."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sellerlens.schemas import RAW_TABLES


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with DuckDB over the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).isoformat()
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.5f}") if isinstance(v, float) else (1, str(v))
        for v in row
    )


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=_sort_key)


def assert_same_rows(actual: DataFrame | pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Multiset equality of rows, with a relative tolerance on numbers."""
    a = actual.toPandas() if isinstance(actual, DataFrame) else actual
    assert list(a.columns) == list(expected.columns), (list(a.columns), list(expected.columns))
    ra, rb = rows(a), rows(expected)
    assert len(ra) == len(rb), f"row counts differ: {len(ra)} != {len(rb)}"
    for x, y in zip(ra, rb):
        for col, u, v in zip(a.columns, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (col, x, y)
            else:
                assert u == v, (col, x, y)


def plan_of(df: DataFrame) -> str:
    """The physical plan as text, last step first."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()
