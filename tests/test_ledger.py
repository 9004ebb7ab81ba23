"""Ledgers of sampled customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierwise.config import Params
from tierwise.plans import ledger
from tierwise.plans.context import Workspace
from tierwise.sources import storage


def test_a_large_sample_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(storage, "MANY_ROWS", 10)
    ws = Workspace(spark, "", Params())
    day = F.lit(dt.date(2024, 1, 31))
    customers = spark.range(20).select(F.concat(F.lit("C"), "id").alias("cust_id"), day.alias("enroll_date"))
    ws.stage("stratified_sample", lambda: customers)
    rows = spark.range(60).select(F.concat(F.lit("C"), F.col("id") % 30).alias("cust_id"), "id")
    found = ledger.of_sampled(ws, rows.union(spark.createDataFrame([(None, 60)], rows.schema)))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in found.collect()) == [*range(20), *range(30, 50)]


def test_sums_of_sampled_purchases_need_no_shuffle_after_the_join(spark, monkeypatch):
    monkeypatch.setattr(storage, "MANY_ROWS", 10)
    ws = Workspace(spark, "", Params())
    ws.stage("stratified_sample", lambda: spark.range(20).select(F.concat(F.lit("C"), "id").alias("cust_id")))
    text = {c: F.lit("STOREA") for c in ("channel_name", "payment_method_name")}
    flags = {"tran_type": F.lit("COMPRA"), "tran_valid_flg": F.lit(1), "tran_amt": F.lit(5.0), "point_amt": F.lit(1.0)}
    bought = spark.range(60).select(F.concat(F.lit("C"), F.col("id") % 30).alias("cust_id"), F.col("id").cast("string").alias("tran_id"))
    ws.stage("purchases", lambda: bought.withColumns({"tran_date": F.lit(dt.date(2024, 1, 5)), **flags, **text}))
    sums = ledger.sampled_valid_purchases(ws).groupBy("cust_id", "tran_date").agg(F.sum("tran_amt").alias("spent"))
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2  # one for each side of the join
    assert {(r.cust_id, r.spent) for r in sums.collect()} == {(f"C{i}", 10.0) for i in range(20)}
