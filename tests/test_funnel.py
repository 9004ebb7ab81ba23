"""Lifecycle states and the transition matrix against reference SQL in DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from tests.oracle import as_rows, run_sql
from tierwise.plans import funnel

SCALES = ["sf0.001", "sf0.01", "odd"]


def _folder(data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_funnel_states_match_sql(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    cols = ["cust_id", "month_end", "month_start", "tier", "purchases", "last_purchase", "redemptions",
            "last_redemption", "stock_points", "days_since_redemption", "lapse_days", "state", "run_date"]
    got = funnel.monthly_funnel_states(spark, folder).toPandas()
    want = run_sql(folder, funnel.monthly_funnel_states_sql())
    assert len(got) == len(want)
    assert as_rows(got, cols) == as_rows(want, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_transition_matrix_matches_sql(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    keys = ["tier_group", "from_state", "to_state", "n", "total", "run_date"]
    got = funnel.transition_matrix(spark, folder).toPandas()
    want = run_sql(folder, funnel.transition_matrix_sql())
    assert as_rows(got, keys) == as_rows(want, keys)
    g = {tuple(r[:3]): r[3] for r in got[["tier_group", "from_state", "to_state", "prob"]].itertuples(index=False)}
    for r in want.itertuples(index=False):
        assert math.isclose(g[(r.tier_group, r.from_state, r.to_state)], r.prob, abs_tol=1e-9)
