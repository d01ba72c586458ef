"""Helpers for tests: load the extracts into DuckDB and compare result tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = ("shop_brands", "shop_categories", "shop_stores", "shop_staffs", "shop_products",
                 "shop_stocks", "shop_customers", "shop_orders", "shop_order_items")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck_with_views(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(source_dir) / t}.parquet')")
    return con


def duck_frame(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return con.execute(sql).df()


def _norm_column(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]").astype("object").where(s.notna(), None)
    if s.dtype == object:
        sample = s.dropna()
        if len(sample) and hasattr(sample.iloc[0], "isoformat"):
            return pd.to_datetime(s).astype("datetime64[us]").astype("object").where(s.notna(), None)
    if pd.api.types.is_bool_dtype(s):
        return s.astype("float64")
    if pd.api.types.is_numeric_dtype(s):
        return s.astype("float64")
    return s.astype("object").where(s.notna(), None)


def normalize(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({c: _norm_column(df[c]) for c in columns})
    keys = []
    for c in columns:
        s = out[c]
        if pd.api.types.is_float_dtype(s):
            keys.append(s.round(4).fillna(-1e300))
        else:
            keys.append(s.map(lambda v: "\0" if v is None else repr(v)))
    order = pd.DataFrame({f"k{i}": k for i, k in enumerate(keys)}).sort_values(
        [f"k{i}" for i in range(len(keys))], kind="mergesort").index
    return out.loc[order].reset_index(drop=True)


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9,
                atol: float = 1e-6) -> list[str]:
    """Return human-readable differences; an empty list means equal as multisets."""
    problems: list[str] = []
    if set(got.columns) != set(want.columns):
        return [f"columns differ: got {sorted(got.columns)} want {sorted(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
        return problems
    cols = list(got.columns)
    g, w = normalize(got, cols), normalize(want, cols)
    for c in cols:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            av, bv = a.to_numpy(), b.to_numpy()
            both_nan = np.isnan(av) & np.isnan(bv)
            close = np.isclose(av, bv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
        else:
            bad = [i for i in range(len(a)) if not _same(a.iloc[i], b.iloc[i])]
        if len(bad):
            i = bad[0]
            problems.append(f"{c}: {len(bad)} rows differ, e.g. row {i}: got {a.iloc[i]!r} "
                            f"want {b.iloc[i]!r}")
    return problems


def _same(x, y) -> bool:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return y is None or (isinstance(y, float) and math.isnan(y))
    return x == y
