"""Naive lift and caliper-matched ATT against reference SQL in DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from tests.oracle import run_sql
from tierwise.plans import causal


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["naive_redeemer_lift", "matched_att"])
def test_lift_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = getattr(causal, name)(spark, folder).toPandas()
    want = run_sql(folder, getattr(causal, f"{name}_sql")())
    assert list(got.columns) == list(want.columns) and len(got) == len(want) == 1
    for c in got.columns:
        a, b = got[c].iloc[0], want[c].iloc[0]
        if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
            assert (a is None or math.isnan(a)) and (b is None or b != b), (c, a, b)
        else:
            assert math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9), (c, a, b)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_priority_thresholds_match_sql(spark, data_dir, scale):
    from tierwise.plans import decisions

    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = decisions.priority_thresholds(spark, folder).first()
    want = run_sql(folder, decisions.priority_thresholds_sql()).iloc[0]
    assert got["n_positive"] == want["n_positive"]
    assert math.isclose(got["q60"], want["q60"], rel_tol=1e-12)
    assert math.isclose(got["q80"], want["q80"], rel_tol=1e-12)
