"""Preferences and campaign returns against reference SQL; contact files, lookups and lists on small rows.
All customers, contacts and campaigns written here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.oracle import as_rows, run_sql
from tierwise.config import Params
from tierwise.plans import campaigns, decisions, outreach, preferences
from tierwise.plans.context import Workspace

M = dt.date(2025, 3, 1)
TRACKING = "cust_id string, scoring_month date, rec_channel string, rec_action string, control_flag boolean, exec_flag boolean"


def rounded(rows):
    return {tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn, sql", [(preferences.preference_features, preferences.preference_features_sql()), (campaigns.campaign_scorecard, campaigns.campaign_scorecard_sql())])
def test_equals_reference_sql(spark, data_dir, scale, fn, sql):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got, want = fn(spark, folder).toPandas(), run_sql(folder, sql)
    assert list(got.columns) == list(want.columns) and len(got) == len(want)
    assert rounded(as_rows(got, got.columns)) == rounded(as_rows(want, want.columns))


UPLOAD = '''cust_id,exec_date,action,channel,campaign_id
C1,2025-03-09,"Call, then ""mail""
again", PUSH ,K2
C1,2025-03-05,,,K1
C1,2025-03-05,,,K1
C2,2025-03-05,,EMAIL,K1
C3,2025-03-05,,EMAIL,K1
C4,05/03/2025,,EMAIL,K1
,2025-03-05,,EMAIL,K1
C5,2025-02-30,,EMAIL,K1
C6,,,,
C1,2025-03-05,one,two,three,four
'''


def test_contact_file_is_judged_line_by_line_and_loads_once(spark, tmp_path, sf_small):
    file, tracked, quarantine = f"{tmp_path}/upload.csv", f"{tmp_path}/tracking", f"{tmp_path}/quarantine"
    with open(file, "w", newline="") as f:
        f.write(UPLOAD)
    rows = [("C1", M, "EMAIL", "DISCOUNT", False, False), ("C2", M, "EMAIL", "DISCOUNT", True, False), ("C6", M, "PUSH", "CALL", False, False), ("C7", M, "PUSH", "CALL", False, False)]
    spark.createDataFrame(rows, TRACKING).write.partitionBy("scoring_month").parquet(tracked)
    ws = Workspace(spark, sf_small, Params())
    report = campaigns.load_contact_file(ws, file, tracked, quarantine, M)
    day = dt.date(2025, 3, 5)
    expected = {
        ("C1", dt.date(2025, 3, 9), 'Call, then "mail"\nagain', " PUSH ", "K2", 1, "SUPERSEDED"),
        ("C1", day, None, None, "K1", 2, "APPLIED"),
        ("C2", day, None, "EMAIL", "K1", 1, "HOLDOUT"),
        ("C3", day, None, "EMAIL", "K1", 1, "UNKNOWN"),
        ("C4", None, None, "EMAIL", "K1", 1, "REJECTED"),
        (None, day, None, "EMAIL", "K1", 1, "REJECTED"),
        ("C5", None, None, "EMAIL", "K1", 1, "REJECTED"),
        ("C6", None, None, None, None, 1, "APPLIED"),
        ("C1", day, "one", "two", "three", 1, "REJECTED"),
    }
    assert {tuple(r) for r in report.collect()} == expected
    state = lambda: {r.cust_id: (r.exec_flag, r.exec_date, r.exec_campaign_id, r.exec_action, r.exec_channel) for r in spark.read.parquet(tracked).collect()}
    after = state()
    assert after == {
        "C1": (True, day, "K1", "DISCOUNT", "EMAIL"), "C2": (False, None, None, None, None),
        "C6": (True, None, None, "CALL", "PUSH"), "C7": (False, None, None, None, None),
    }
    assert spark.read.parquet(quarantine).count() == 4
    again = campaigns.load_contact_file(ws, file, tracked, quarantine, M)
    assert {tuple(r) for r in again.collect()} == expected and state() == after and spark.read.parquet(quarantine).count() == 4


def test_lookup_folds_ids_and_answers_each_once(spark, sf_small):
    known = {r.cust_id: r for r in decisions.recommendation_rules(spark, sf_small).collect()}
    some = sorted(known)[0]
    found = {r.id: r for r in outreach.recommendation_lookup(spark, sf_small, [f" {some.lower()} ", some, "nobody", "NOBODY "]).collect()}
    assert set(found) == {some, "NOBODY"}
    assert found[some].found and (found[some].ev, found[some].action) == (known[some].ev, known[some].action)
    assert not found["NOBODY"].found and found["NOBODY"].cust_id is None
    many = spark.range(3000).selectExpr("concat('X', id) AS any_name")
    assert outreach.recommendation_lookup(spark, sf_small, many).where("not found").count() == 3000


def test_contact_rules_take_the_first_match_and_null_matches_nothing(spark):
    schema = ("n int, redeem_count int, contact_push boolean, contact_email boolean, pct_digital double, expiring_share double, "
              "state string, recency_days int, propensity double, dominant_store string")
    rows = [
        (1, 0, True, True, 0.9, 0.6, "LAPSED", 999, 0.9, "NONE"),
        (2, 0, False, True, 0.9, 0.5, "LAPSED", 999, 0.9, "STOREB"),
        (3, 2, True, True, 0.9, None, "REPEAT", 181, 0.9, "STOREB"),
        (4, 2, True, True, None, None, None, 180, 0.6, "STOREB"),
        (5, None, None, None, None, None, None, None, None, "STOREB"),
    ]
    found = outreach.planned_contacts(spark.createDataFrame(rows, schema))
    assert {r.n: (r.store, r.channel, r.timing) for r in found.collect()} == {
        1: ("STOREA", "PUSH", "URGENT_EXPIRING"), 2: ("STOREB", "EMAIL", "URGENT_LAPSED"), 3: ("STOREB", "DIGITAL", "SOON_STALLED"),
        4: ("STOREB", "IN_STORE", "IMMEDIATE"), 5: ("STOREB", "IN_STORE", "NORMAL"),
    }


def test_overlap_counts_customers_once_and_keeps_empty_lists(spark):
    rows = [("a", "URGENT"), ("a", "TOP_EV"), ("a", "TOP_EV"), ("b", "TOP_EV"), ("c", "URGENT"), ("d", "URGENT")]
    found = {(r.list_a, r.list_b): tuple(r)[2:] for r in outreach.list_overlap(spark.createDataFrame(rows, "cust_id string, list_name string")).collect()}
    assert len(found) == 6
    assert found["TOP_EV", "URGENT"] == (2, 3, 1, 0.5)
    assert found["REACTIVATION", "TOP_EV"] == (0, 2, 0, None)
