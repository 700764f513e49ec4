"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``root``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both are the same multiset of rows, else a description of the first difference."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    got = sorted(got, key=_key)
    want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=rel, abs_tol=1e-9):
                    return f"row {i}: {g} != {w}"
            elif a != b:
                return f"row {i}: {g} != {w}"
    return None


def compare(spark_df, sql: str, root: str, rel: float = 1e-9) -> str | None:
    want_pdf = duck(root).execute(sql).df()
    got_pdf = spark_df.toPandas()
    if list(got_pdf.columns) != list(want_pdf.columns):
        return f"columns {list(got_pdf.columns)} != {list(want_pdf.columns)}"
    return same_rows(rows_of(got_pdf), rows_of(want_pdf), rel)
