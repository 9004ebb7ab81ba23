"""The monthly run from stored models: a second session fits nothing and changes no row count."""

from __future__ import annotations

import datetime as dt

import pytest

from tierwise.config import Params
from tierwise.plans import model_inputs, models
from tierwise.plans.context import Workspace

M = dt.date(2025, 3, 1)


def test_without_stored_models_a_session_that_may_not_fit_stops(spark, sf_small, tmp_path):
    ws = Workspace(spark, sf_small, Params(extra={"model_dir": str(tmp_path), "fit": False}))
    with pytest.raises(LookupError):
        models.propensity_model(ws)


def test_codes_follow_code_points_with_null_last(spark):
    schema = ", ".join(f"{c} string" for c in model_inputs.CODED)
    rows = [("b",) * 5, ("B",) * 5, ("é",) * 5, ("",) * 5, (" b",) * 5, (None,) * 5, ("b",) * 5]
    codes = model_inputs.learned_codes(spark.createDataFrame(rows, schema))
    assert {r.value: r.code for r in codes.where("feature = 'city'").collect()} == {"": 0, " b": 1, "B": 2, "b": 3, "é": 4, None: 5}
    new = spark.createDataFrame([("b", None, "unseen", "B", "é")], schema)
    assert tuple(model_inputs.encoded(new, codes).first()) == (3, 5, -1, 2, 4)


def test_targets_among_the_inputs_stop_the_run():
    with pytest.raises(ValueError, match="post_revenue"):
        model_inputs.without_targets(["monetary", "post_revenue"])
