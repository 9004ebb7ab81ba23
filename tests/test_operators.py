"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierwise.operators import exact_percentiles, latest_per_key, ntile_from_rank, rank_within


def _brute_match(treated, controls, caliper):
    """Every treated row scans every control: nearest score, ties to the smaller id."""
    out = {}
    for tid, te, ts in treated:
        best = None
        for cid, ce, cs in controls:
            if cs != ts:
                continue
            key = (abs(te - ce), cid)
            if best is None or key < best:
                best = key
        if best is not None and best[0] <= caliper:
            out[tid] = best[1]
    return out


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=500), np.full(50, 2.0), rng.exponential(size=300)])
    groups = ["g1"] * 500 + ["g2"] * 350
    pdf = pd.DataFrame({"g": groups, "v": vals})
    pdf.loc[5, "v"] = np.nan  # a null that must be ignored
    df = spark.createDataFrame(pdf).withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    probs = [0.0, 0.01, 0.25, 0.5, 0.6, 0.8, 0.99, 0.999, 1.0]
    got = {(r["g"], r["p"]): r["v"] for r in exact_percentiles(df, "v", probs, by=["g"]).collect()}
    for g, sub in pdf.dropna().groupby("g"):
        for p in probs:
            assert math.isclose(got[(g, p)], float(np.quantile(sub["v"], p)), rel_tol=1e-12, abs_tol=1e-12)


def test_exact_percentiles_of_a_large_group_with_a_hot_value(spark):
    df = spark.range(123_457).select(
        F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise(F.rand(seed=9) * 1000).alias("v")
    ).persist()
    vals = np.array([r["v"] for r in df.collect()])
    probs = [0.0, 0.001, 0.3, 0.5, 0.77, 0.99, 0.999, 1.0]
    got = {r["p"]: r["v"] for r in exact_percentiles(df, "v", probs).collect()}
    for p in probs:
        assert math.isclose(got[p], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-9)
    assert exact_percentiles(df.where("v < 0"), "v", probs).count() == 0


def test_rank_within_keeps_every_row_of_a_large_input(spark):
    """A column outside the sort keys, three groups, one of them null, and many range partitions."""
    n = 1_000_000
    group = F.when(F.col("id") % 3 > 0, F.concat(F.lit("g"), (F.col("id") % 3).cast("string")))
    df = spark.range(n).select(group.alias("g"), F.xxhash64("id").alias("v"), "id", F.md5(F.col("id").cast("string")).alias("extra"))
    ranked = rank_within(df.repartition(40), ["g"], [F.col("v").asc(), F.col("id").asc()], size_col="n")
    per_group = ranked.groupBy("g").agg(
        F.count("*").alias("rows"), F.min("rank").alias("low"), F.max("rank").alias("high"),
        F.count_distinct("rank").alias("distinct"), F.max("n").alias("n"),
    ).collect()
    assert sum(r["rows"] for r in per_group) == n and len(per_group) == 3
    for r in per_group:
        assert (r["low"], r["high"], r["distinct"], r["n"]) == (1, r["rows"], r["rows"], r["rows"])


def test_rank_within_and_ntile_match_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", "z"]), rng.randint(0, 30), f"k{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "g string, v int, k string").repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    ranked = rank_within(df, ["g"], order, size_col="n").withColumn("tile", ntile_from_rank(F.col("rank"), F.col("n"), 10))
    w = Window.partitionBy("g").orderBy(*order)
    expect = df.select("k", F.row_number().over(w).alias("rank"), F.ntile(10).over(w).alias("tile"))
    got = {r["k"]: (r["rank"], r["tile"]) for r in ranked.collect()}
    want = {r["k"]: (r["rank"], r["tile"]) for r in expect.collect()}
    assert got == want


def test_ntile_small_groups(spark):
    for size in range(1, 25):
        df = spark.range(size).select(F.lit("g").alias("g"), F.col("id"))
        got = [r["t"] for r in rank_within(df, ["g"], [F.col("id")], size_col="n")
               .select(ntile_from_rank(F.col("rank"), F.col("n"), 10).alias("t"), "rank").orderBy("rank").collect()]
        want = [r["t"] for r in df.select(F.ntile(10).over(Window.partitionBy("g").orderBy("id")).alias("t"), "id")
                .orderBy("id").collect()]
        assert got == want


def test_latest_per_key_keeps_largest_and_breaks_ties(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", None, "q"), ("b", 0, "r"), ("c", 2, "s"), ("c", 2, "s")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["o"]).collect())
    assert got == [("a", 3, "z"), ("b", 0, "r"), ("c", 2, "s")]


def test_pairwise_correlations_match_pandas(spark):
    from tierwise.operators.correlation import pairwise_correlations

    rng = np.random.default_rng(1)
    n = 400
    a = rng.normal(size=n) * 1e6 + 5e7
    b = a * 0.3 + rng.normal(size=n) * 1e5
    c = rng.integers(0, 3, size=n).astype(float)
    d = np.full(n, 4.0)  # constant: correlation undefined
    pdf = pd.DataFrame({"a": a, "b": b, "c": c, "d": d})
    pdf.loc[::7, "a"] = np.nan
    pdf.loc[::5, "c"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double, d double")
    got = {(r["a"], r["b"]): r["r"] for r in pairwise_correlations(df, ["a", "b", "c", "d"]).collect()}
    for x, y in [("a", "b"), ("a", "c"), ("b", "c")]:
        assert math.isclose(got[(x, y)], pdf[[x, y]].dropna().corr().iloc[0, 1], rel_tol=1e-9)
    assert got[("a", "d")] is None and got[("c", "d")] is None
