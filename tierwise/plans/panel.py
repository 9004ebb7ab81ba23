"""The customer x cut-off panel: assembly, quality profile and leakage check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.plans import features as fe
from tierwise.plans.context import Workspace, job

KEY = fe.KEY
TARGET_COLUMNS = ("y", "post_redemptions", "post_revenue", "target_retailer", "post_points", "spend_6m", "purchases_6m")


def _prefixed(df: DataFrame, prefix: str, clash: set[str]) -> DataFrame:
    return df.select(*KEY, *[F.col(c).alias(prefix + c if c in clash else c) for c in df.columns if c not in KEY])


@job
def customer_snapshot_panel(ws: Workspace) -> DataFrame:
    """All feature groups, status and labels, one row per (customer, t0).

    Every input is built on the same grid and keyed by (cust_id, t0), so the joins
    are one-to-one; the written table is partitioned by t0 (see ``write_panel``).
    """

    def build():
        grid = ws.grid().select(*KEY, F.col("tier").alias("sample_tier"), "enroll_date")
        parts = [
            fe.rfm_features(ws),
            fe.points_features(ws),
            fe.channel_features(ws),
            fe.redemption_mix_features(ws),
            fe.funnel_history_features(ws),
            fe.profile_as_of_t0(ws),
            fe.burstiness(ws),
            fe.spend_quintiles(ws),
            fe.redemption_label(ws),
            fe.cascade_targets(ws),
        ]
        out, seen = grid, set(grid.columns)
        for part in parts:
            cols = set(part.columns) - set(KEY)
            clash = cols & seen
            # "month" of the profile is the cut-off's calendar month
            out = out.join(_prefixed(part, "x_", clash), KEY, "left")
            seen |= cols
        return out

    return ws.stage("customer_snapshot_panel", build)


def feature_columns(panel: DataFrame) -> list[str]:
    """Numeric/boolean model inputs of the panel: everything except keys, text and targets."""
    skip = set(KEY) | set(TARGET_COLUMNS) | {"redeemed_before", "enroll_date"}
    out = []
    for f in panel.schema.fields:
        t = f.dataType.simpleString()
        if f.name in skip or t in ("string", "date"):
            continue
        out.append(f.name)
    return out


def write_panel(panel: DataFrame, path: str) -> None:
    """Write the panel by cut-off; a rerun replaces its own cut-offs. Large cut-offs are written by many tasks,
    and each file is sorted by state and label."""
    (
        panel.hint("rebalance", "t0")
        .sortWithinPartitions("t0", "state", "y", "cust_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("t0")
        .parquet(path)
    )


@job
def snapshot_quality_report(ws: Workspace) -> DataFrame:
    """Per cut-off: rows, label, state, tier and activity shares and no-purchase counts."""
    lab = fe.redemption_label(ws).select(*KEY, "y")
    st = fe.funnel_history_features(ws).select(*KEY, "state")
    pr = fe.profile_as_of_t0(ws).select(*KEY, "tier", "active")
    rf = fe.rfm_features(ws).select(*KEY, "recency_days")
    d = lab.join(st, KEY).join(pr, KEY).join(rf, KEY)
    # one pass: each row contributes one cell per metric
    def cell(metric, category):
        return F.struct(F.lit(metric).alias("metric"), category.cast("string").alias("category"))

    cells = F.array(
        cell("rows", F.lit("")),
        cell("label", F.col("y")),
        cell("state", F.col("state")),
        cell("tier", F.coalesce(F.col("tier"), F.lit("NULL"))),
        F.when(F.col("active"), cell("active", F.lit("true"))),
        F.when(F.col("recency_days") == 999, cell("null_recency", F.lit(""))),
    )
    ex = d.select("t0", F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("c"))
    counts = ex.groupBy("t0", F.col("c.metric").alias("metric"), F.col("c.category").alias("category")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.where(F.col("metric") == "rows").select("t0", F.col("n").alias("_rows"))
    return counts.join(F.broadcast(totals), "t0").select(
        "t0", "metric", "category", "n", (F.col("n") / F.col("_rows")).alias("share")
    )


@job
def leakage_check(ws: Workspace, features: list[str] | None = None) -> DataFrame:
    """Counts per (redeemed_before, y); raises if an earlier redeemer is labelled a first redeemer
    or if a target column is among the model features."""
    if features is None:
        features = feature_columns(customer_snapshot_panel(ws))
    leaked = sorted(set(features) & set(TARGET_COLUMNS))
    if leaked:
        raise ValueError(f"target columns among model features: {leaked}")
    lab = fe.redemption_label(ws)
    counts = lab.groupBy("redeemed_before", "y").agg(F.count(F.lit(1)).alias("n"))
    bad = counts.where(F.col("redeemed_before") & (F.col("y") == 1)).count()
    if bad:
        raise ValueError("earlier redeemers labelled as first redeemers")
    return counts
