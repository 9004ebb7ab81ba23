"""Ledger loads: month by month, reruns and a stream all equal the whole-table load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import as_rows, run_sql
from tierwise.plans import ingest
from tierwise.sources.schemas import SCHEMAS
from tierwise.streaming import start_ledger_stream

D = dt.date


def _purchases(spark):
    rows = [
        # cust, tran, date, mes, amt, points, type, valid, channel, payment
        ("C1", "T1", D(2024, 1, 5), D(2024, 1, 1), 100.0, 10.0, "COMPRA", 1, "STOREA", "DEBITO"),
        ("C1", "T1", D(2024, 1, 5), D(2024, 1, 1), 100.0, 10.0, "COMPRA", 1, "STOREA", "DEBITO"),  # exact repeat
        ("C1", "T2", D(2024, 1, 7), D(2024, 1, 1), 50.0, 5.0, "compra ", 1, " storeb", None),
        ("C1", "T2", D(2024, 1, 7), D(2024, 2, 1), 55.0, 5.0, "COMPRA", 1, "STOREB", None),  # restated a month later
        ("C2", "T3", D(2024, 1, 30), D(2024, 3, 1), 70.0, None, "COMPRA", None, None, None),  # two months late
        ("C2", "T4", D(2024, 2, 2), D(2024, 1, 1), 20.0, 2.0, "COMPRA", 1, "ONLINE", "CREDITO"),  # load before event
        (None, "T5", D(2024, 2, 2), D(2024, 2, 1), 20.0, 2.0, "COMPRA", 1, "ONLINE", "CREDITO"),  # no customer
        ("C3", "T6", D(2024, 2, 9), D(2024, 2, 1), 0.0, 0.0, "AJUSTE", 0, "STOREC", "EFECTIVO"),
        ("C3", "T7", D(2024, 2, 9), D(2024, 2, 1), 30.0, 3.0, "DEVOLUCION", 1, "STOREC", "EFECTIVO"),
        ("C3", "T7", D(2024, 2, 9), D(2024, 2, 1), 35.0, 3.0, "DEVOLUCION", 1, "STOREC", "EFECTIVO"),  # same load
    ]
    return spark.createDataFrame(rows, SCHEMAS["purchase_txn"])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_purchase_rules(spark):
    raw = _purchases(spark)
    acc, rej = ingest.split_checked(raw, ingest.PURCHASES)
    assert sorted(r["reason"] for r in rej.collect()) == ["LOAD_BEFORE_EVENT_MONTH", "NULL_CUST_ID"]
    cur = {r["tran_id"]: r for r in ingest.current_rows(acc, ingest.PURCHASES).collect()}
    assert sorted(cur) == ["T1", "T2", "T3", "T6", "T7"]
    assert cur["T2"]["tran_amt"] == 55.0 and cur["T2"]["mes"] == D(2024, 2, 1)
    assert cur["T7"]["tran_amt"] == 35.0


def test_month_loads_reruns_and_stream_equal_whole_load(spark):
    raw = _purchases(spark)
    want = _rows(ingest.current_rows(ingest.split_checked(raw, ingest.PURCHASES)[0], ingest.PURCHASES))
    root = tempfile.mkdtemp(prefix="ledger-")
    ledger, quarantine = ingest.ledger_paths(root, ingest.PURCHASES)
    # months out of order, then a rerun of one month
    ingest.load_months(spark, raw, ingest.PURCHASES, ledger, quarantine,
                       months=[D(2024, 2, 1), D(2024, 3, 1), D(2024, 1, 1)])
    ingest.load_months(spark, raw, ingest.PURCHASES, ledger, quarantine, months=[D(2024, 1, 1)])
    got = spark.read.schema(SCHEMAS["purchase_txn"]).parquet(ledger)
    assert _rows(got.select(*SCHEMAS["purchase_txn"].fieldNames())) == want
    assert spark.read.parquet(quarantine).count() == 2

    # the same rows arriving as files of a landing folder, loaded by a stream
    landing = os.path.join(root, "landing")
    for i, m in enumerate([D(2024, 3, 1), D(2024, 1, 1), D(2024, 2, 1)]):
        raw.where(F.col("mes") == F.lit(m)).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    # the landing folder holds one sub-folder per file drop; the stream reads them all
    flat = os.path.join(root, "flat")
    os.makedirs(flat)
    for i in range(3):
        src = os.path.join(landing, f"part{i}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(flat, f"drop{i}-{f}"))
    s_ledger, s_quarantine = ingest.ledger_paths(os.path.join(root, "stream"), ingest.PURCHASES)
    q = start_ledger_stream(spark, flat, ingest.PURCHASES, s_ledger, s_quarantine,
                            os.path.join(root, "stream-checkpoint"), max_files_per_trigger=1)
    q.awaitTermination(300)
    got = spark.read.schema(SCHEMAS["purchase_txn"]).parquet(s_ledger)
    assert _rows(got.select(*SCHEMAS["purchase_txn"].fieldNames())) == want


def test_month_restated_as_a_whole_leaves_no_old_rows(spark):
    schema = SCHEMAS["purchase_txn"]
    first = [("C1", f"T{i}", D(2024, 1, 5), D(2024, 1, 1), 10.0 + i, 1.0, "COMPRA", 1, "STOREA", None) for i in range(3)]
    again = [(*r[:3], D(2024, 2, 1), r[4] + 1, *r[5:]) for r in first]
    ledger, quarantine = ingest.ledger_paths(tempfile.mkdtemp(prefix="restated-"), ingest.PURCHASES)
    for rows in (first, again, again):
        ingest.merge_batch(spark.createDataFrame(rows, schema), ingest.PURCHASES, ledger, quarantine)
    got = spark.read.schema(schema).parquet(ledger).select(*schema.fieldNames())
    assert _rows(got) == sorted(again)


def _snapshot(cust, month_end, stock, tier="FAN"):
    names = SCHEMAS["member_snapshot"].fieldNames()
    known = {"cust_id": cust, "partition_date": month_end, "cat_cust_name": tier, "cust_enroll_date": D(2020, 1, 1), "cust_stock_point_amt": stock}
    return tuple(known.get(n) for n in names)


def test_stream_keeps_a_snapshot_month_that_arrives_in_two_files(spark):
    schema = SCHEMAS["member_snapshot"]
    rows = [_snapshot("C1", D(2024, 1, 31), 10), _snapshot("C2", D(2024, 1, 31), 5)]
    root = tempfile.mkdtemp(prefix="split-month-")
    for r in rows:
        spark.createDataFrame([r], schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    ledger, quarantine = ingest.ledger_paths(root, ingest.SNAPSHOTS)
    start_ledger_stream(spark, f"{root}/landing", ingest.SNAPSHOTS, ledger, quarantine, f"{root}/checkpoint",
                        max_files_per_trigger=1).awaitTermination(300)
    got = spark.read.schema(schema).parquet(ledger).select("cust_id", "cust_stock_point_amt")
    assert _rows(got) == [("C1", 10), ("C2", 5)]


def test_snapshot_reload_replaces_month(spark):
    schema = SCHEMAS["member_snapshot"]
    row = _snapshot

    first = spark.createDataFrame(
        [row("C1", D(2024, 1, 31), 10), row("C1", D(2024, 1, 31), 12, None), row("C2", D(2024, 1, 31), 5),
         row("C3", D(2024, 1, 15), 1), row("C1", D(2024, 2, 29), 20)], schema)
    root = tempfile.mkdtemp(prefix="snap-")
    ledger, quarantine = ingest.ledger_paths(root, ingest.SNAPSHOTS)
    ingest.load_months(spark, first, ingest.SNAPSHOTS, ledger, quarantine)
    got = {(r["cust_id"], r["partition_date"]): r["cust_stock_point_amt"] for r in spark.read.parquet(ledger).collect()}
    assert got == {("C1", D(2024, 1, 31)): 12, ("C2", D(2024, 1, 31)): 5, ("C1", D(2024, 2, 29)): 20}
    reload = spark.createDataFrame([row("C2", D(2024, 1, 31), 7)], schema)
    ingest.load_months(spark, reload, ingest.SNAPSHOTS, ledger, quarantine)
    got = {(r["cust_id"], r["partition_date"]): r["cust_stock_point_amt"] for r in spark.read.parquet(ledger).collect()}
    assert got == {("C2", D(2024, 1, 31)): 7, ("C1", D(2024, 2, 29)): 20}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["purchases", "redemptions", "member_snapshot"])
def test_whole_table_ledgers_match_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = getattr(ingest, f"ingest_{name}")(spark, folder).toPandas()
    want = run_sql(folder, getattr(ingest, f"INGEST_{name.upper()}_SQL"))
    assert len(got) == len(want)
    assert as_rows(got, list(got.columns)) == as_rows(want, list(got.columns))
