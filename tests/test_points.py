"""Points used oldest first: against a plain walk through made-up rows, and against reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest

from tests.oracle import run_sql
from tierwise.operators.fifo import oldest_first
from tierwise.plans import points

DAY = dt.date(2024, 1, 1)
ROWS = "cust_id string, day date, points double"


def walked(deposits, withdrawals):
    """The same settlement one withdrawal after the other."""
    left, used = defaultdict(float), defaultdict(float)
    for who, day, n in deposits:
        if day and n and n > 0:
            left[who, day] += n
    for who, day, n in sorted((w for w in withdrawals if w[0] and w[1] and w[2]), key=lambda w: w[1]):
        for at in sorted(d for c, d in left if c == who and d <= day):
            part = max(0.0, min(n, left[who, at]))
            left[who, at] -= part
            used[who, at, day] += part
            n -= part
    return {k: v for k, v in {**used, **{(*k, None): v for k, v in left.items()}}.items() if v}


def settled(spark, deposits, withdrawals):
    found = defaultdict(float)
    d, w = spark.createDataFrame(deposits, ROWS), spark.createDataFrame(withdrawals, ROWS)
    for r in oldest_first(d, w, "cust_id", "day", "points").collect():
        found[r.cust_id, r.deposited, r.withdrawn] += float(r.amount)
    return dict(found)


def test_random_accounts_match_a_plain_walk(spark):
    draw = random.Random(7)

    def rows(n, top):
        return [(f"c{draw.randrange(40)}", DAY + dt.timedelta(draw.randrange(30)), draw.randrange(top) / 4) for _ in range(n)]

    deposits, withdrawals = rows(600, 80), rows(500, 120)
    assert settled(spark, deposits, withdrawals) == walked(deposits, withdrawals)


def test_uncovered_withdrawals_use_nothing_later(spark):
    later = DAY + dt.timedelta(5)
    deposits = [("a", DAY, 10.0), ("a", later, 7.0)]
    assert settled(spark, deposits, [("a", DAY, 50.0)]) == {("a", DAY, DAY): 10.0, ("a", later, None): 7.0}


def test_odd_rows(spark):
    deposits = [("a", DAY, None), ("a", DAY, -3.0), ("a", DAY, math.nan), ("a", None, 5.0), (None, DAY, 4.0), ("b", DAY, 2.0), ("b", DAY, 2.0)]
    withdrawals = [(None, DAY, 4.0), ("b", None, 1.0), ("b", DAY, -1.0), ("b", DAY, 3.0), ("z", DAY, 3.0)]
    assert settled(spark, deposits, withdrawals) == {(None, DAY, None): 4.0, ("b", DAY, DAY): 3.0, ("b", DAY, None): 1.0}
    assert settled(spark, [], withdrawals) == {}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_breakage_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = {r.earn_month.isoformat(): r for r in points.points_breakage(spark, folder).collect()}
    want = run_sql(folder, points.POINTS_BREAKAGE_SQL)
    assert len(want) == len(got) > 0
    for row in want.itertuples(index=False):
        mine = got[str(row.earn_month)[:10]]
        assert mine.customers == row.customers
        for name in ("earned", "redeemed", "unused", "breakage", "mean_days"):
            a, b = getattr(mine, name), getattr(row, name)
            assert (a is None and b != b) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (row.earn_month, name)
