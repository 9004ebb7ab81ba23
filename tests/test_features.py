"""Panel features against reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import run_sql
from tierwise.config import Params
from tierwise.plans import features, funnel
from tierwise.plans.context import Workspace

RFM_COLS = ["recency_days", "frequency", "frequency_monthly", "monetary", "avg_ticket", "monetary_monthly",
            "points_earned", "earn_30", "earn_90", "spend_last_3m", "spend_prev_3m", "spend_trend", "amount_cv"]


def _missing(v):
    return v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def _close(a, b):
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_rfm_features_match_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = features.rfm_features(spark, folder).toPandas()
    want = run_sql(folder, features.rfm_features_sql())
    assert len(got) == len(want) and not got.duplicated(["cust_id", "t0"]).any()
    got["t0"] = got["t0"].astype(str)
    want["t0"] = want["t0"].astype(str).str[:10]
    m = got.merge(want, on=["cust_id", "t0"], suffixes=("", "_sql"))
    assert len(m) == len(got)
    for c in RFM_COLS:
        bad = [(r["cust_id"], r["t0"], r[c], r[c + "_sql"]) for _, r in m.iterrows() if not _close(r[c], r[c + "_sql"])]
        assert not bad, (c, bad[:5])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["redemption_label", "cascade_targets", "points_features", "channel_features",
                                  "spend_quintiles", "redemption_mix_features", "profile_as_of_t0", "burstiness",
                                  "funnel_history_features"])
def test_labels_match_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = getattr(features, name)(spark, folder).toPandas()
    sql_owner = funnel if name == "funnel_history_features" else features
    want = run_sql(folder, getattr(sql_owner, f"{name}_sql")())
    assert len(got) == len(want)
    got["t0"] = got["t0"].astype(str)
    want["t0"] = want["t0"].astype(str).str[:10]
    m = got.merge(want, on=["cust_id", "t0"], suffixes=("", "_sql"))
    assert len(m) == len(got)
    for c in [c for c in got.columns if c not in ("cust_id", "t0")]:
        bad = [(r["cust_id"], r["t0"], r[c], r[c + "_sql"]) for _, r in m.iterrows() if not _close_any(r[c], r[c + "_sql"])]
        assert not bad, (c, bad[:5])


def _close_any(a, b):
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    return _close(a, b)


def test_rows_move_once_however_many_cutoffs_they_count_for(spark, sf_small):
    months = [("A", dt.date(2024, 1, 1), 2), ("A", dt.date(2024, 2, 1), 3)]
    rows = spark.createDataFrame(months, "cust_id string, month date, n int")
    sent = features._to_cutoffs(rows, "month", 1, 12, Workspace(spark, sf_small, Params()))
    sums = sent.groupBy("cust_id", "t0").agg(F.sum("n").alias("n"))
    moved = re.findall(r"hashpartitioning\(([^)]*)\)", sums._jdf.queryExecution().executedPlan().toString())
    assert len(moved) == 1 and "t0" not in moved[0]
    found = {r["t0"]: r["n"] for r in sums.collect()}
    assert len(found) == 13 and found[dt.date(2024, 2, 1)] == 2 and found[dt.date(2024, 3, 1)] == 5 and found[dt.date(2025, 2, 1)] == 3
