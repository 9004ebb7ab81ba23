"""Exclusions, eligible universe and stratified sample against reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from tierwise.plans import population
from tests.oracle import as_rows, run_sql

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_exclusion_list_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = population.exclusion_list(spark, folder).toPandas()
    want = run_sql(folder, population.EXCLUSION_LIST_SQL)
    assert got["cust_id"].is_unique
    cols = ["cust_id", "reason", "description", "run_date"]
    assert as_rows(got, cols) == as_rows(want, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_eligible_universe_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    cols = ["cust_id", "tier", "enroll_date"]
    got = population.eligible_universe(spark, folder).toPandas()
    want = run_sql(folder, population.ELIGIBLE_UNIVERSE_SQL)
    assert got["cust_id"].is_unique
    assert as_rows(got, cols) == as_rows(want, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_stratified_sample_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    cols = ["cust_id", "tier", "enroll_date", "has_redeemed", "stratum", "run_date"]
    got = population.stratified_sample(spark, folder).toPandas()
    want = run_sql(folder, population.STRATIFIED_SAMPLE_SQL)
    assert got["cust_id"].is_unique
    assert as_rows(got, cols) == as_rows(want, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_table_profile_matches_sql(spark, data_dir, scale):
    from tierwise.plans import reports

    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    cols = ["table_name", "column_name", "rows", "distinct_customers", "nulls", "zeros"]
    got = reports.table_profile(spark, folder).toPandas()
    want = run_sql(folder, reports.TABLE_PROFILE_SQL)
    assert as_rows(got, cols) == as_rows(want, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_class_weights_match_sql(spark, data_dir, scale):
    from tierwise.plans import reports

    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = {r["y"]: (r["n_c"], r["weight"]) for r in reports.class_weights(spark, folder).collect()}
    want = run_sql(folder, reports.class_weights_sql())
    assert len(got) == len(want)
    for r in want.itertuples(index=False):
        assert got[r.y][0] == r.n_c and abs(got[r.y][1] - r.weight) < 1e-12
