"""The tracking loop on a few hand-written customers: loads, executions and outcomes."""

from __future__ import annotations

import datetime as dt

import pytest

from tierwise.config import Params
from tierwise.plans import reports
from tierwise.plans.context import workspace
from tierwise.sources.schemas import SCHEMAS

D = dt.date
MONTH = D(2025, 3, 1)


def _row(table, **values):
    return tuple(values.get(n) for n in SCHEMAS[table].fieldNames())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Thirty made-up customers; the first ten buy and redeem in April, and each is contacted twice."""
    base = str(tmp_path_factory.mktemp("programme"))
    ids = [f"C{i:010d}" for i in range(30)]
    tables = {
        "member_snapshot": [_row("member_snapshot", cust_id=c, partition_date=D(2025, 2, 28), cat_cust_name="FAN", cust_enroll_date=D(2020, 1, 1), cust_stock_point_amt=5) for c in ids],
        "purchase_txn": [_row("purchase_txn", cust_id=c, tran_id=f"T{c}", tran_date=D(2025, 4, 10), mes=D(2025, 4, 1), tran_amt=100.0, tran_type="COMPRA", tran_valid_flg=1) for c in ids[:10]],
        "redemption_txn": [_row("redemption_txn", cust_id=c, redemption_id=f"R{c}{k}", redemption_date=D(2025, 4, 11), mes=D(2025, 4, 1), redemption_points_amt=7, return_flag=False) for c in ids[:10] for k in (1, 2)],
        "campaign_exec": [_row("campaign_exec", campaign_id=k, cust_id=c, scoring_month=MONTH, exec_date=day, unit_cost=3.0) for c in [*ids, "UNKNOWN"] for k, day in (("K2", D(2025, 3, 5)), ("K1", D(2025, 3, 9)))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def test_workspace_is_renewed_by_a_new_load(spark, folder):
    before = workspace(spark, folder)
    assert workspace(spark, folder) is before
    assert workspace(spark, folder, Params(extra={"model_dir": "elsewhere"})) is not before
    extra = _row("campaign_exec", campaign_id="K9", cust_id="C0000000001", scoring_month=D(2025, 4, 1))
    spark.createDataFrame([extra], SCHEMAS["campaign_exec"]).write.mode("append").parquet(f"{folder}/campaign_exec.parquet")
    assert workspace(spark, folder) is not before


def test_history_lookup_folds_ids_and_refuses_too_many(spark, sf_small):
    known = reports.customer_history_lookup(spark, sf_small).select("cust_id").first()["cust_id"]
    got = reports.customer_history_lookup(spark, sf_small, [f" {known.lower()} ", "nobody"])
    assert {r["cust_id"] for r in got.collect()} == {known}
    with pytest.raises(ValueError):
        reports.customer_history_lookup(spark, sf_small, spark.range(5).selectExpr("cast(id as string) id"), max_ids=4)
