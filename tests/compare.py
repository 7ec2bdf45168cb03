"""Helpers that compare a Spark result with a DuckDB statement over the same
Parquet folder, as multisets of rows with a float tolerance."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("patients", "admissions", "icustays", "chartevents", "labevents", "outputevents",
          "inputevents_cv", "inputevents_mv", "procedureevents_mv", "prescriptions", "microbiologyevents",
          "noteevents", "d_items")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype("string")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    return out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6):
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = _normalise(got[cols])
    w = _normalise(want[cols])
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    if len(g) == 0:
        return
    # sort on a rounded copy so float noise does not change the order
    def keyed(df):
        k = df.copy()
        for c in cols:
            if k[c].dtype == "float64":
                k[c] = k[c].round(4)
        order = k.astype("string").fillna("<NULL>").sort_values(cols).index
        return df.loc[order].reset_index(drop=True)
    g, w = keyed(g), keyed(w)
    for c in cols:
        if g[c].dtype == "float64":
            a, b = g[c].to_numpy(), w[c].to_numpy()
            same = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
            assert same.all(), f"column {c} differs at rows {np.where(~same)[0][:5]}: {a[~same][:5]} vs {b[~same][:5]}"
        else:
            assert g[c].fillna("<NULL>").tolist() == w[c].fillna("<NULL>").tolist(), f"column {c} differs"


def check_against_sql(spark_df, folder: str, sql: str):
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    assert_same_rows(got, want)
