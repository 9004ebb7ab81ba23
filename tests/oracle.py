"""Run reference SQL in DuckDB over the parquet tables of a folder."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

SOURCE_TABLES = ("member_snapshot", "purchase_txn", "redemption_txn", "staff_list", "campaign_exec")


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp) and v == v.normalize():
        return v.date().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def as_rows(pdf: pd.DataFrame, cols) -> set[tuple]:
    """Rows of `cols` as a set of plain tuples (dates as ISO text, NaN as None)."""
    return {tuple(_norm(v) for v in rec) for rec in pdf[list(cols)].itertuples(index=False)}
