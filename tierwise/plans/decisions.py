"""Decision rules: priority thresholds, per-customer recommendations and the lists built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import PRIORITY_ORDER, SEGMENT_ACTIONS, SEGMENTS, STATE_OBJECTIVES
from tierwise.operators.quantiles import exact_percentiles
from tierwise.operators.ranking import rank_within
from tierwise.plans import features as fe
from tierwise.plans import scores
from tierwise.plans.context import Workspace, job

KEY = fe.KEY


def _map(d: dict):
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


@job
def priority_thresholds(ws: Workspace) -> DataFrame:
    """q60 / q80 of positive uplift over training cut-offs (one row, stored for scoring)."""
    p = ws.params

    def build():
        rows = ws.grid().where(F.col("t0") < p.train_end).select(scores.uplift().alias("u")).where(F.col("u") > 0)
        n = rows.agg(F.count(F.lit(1)).alias("n_positive"))
        q = exact_percentiles(rows, "u", [0.6, 0.8])
        wide = q.groupBy().agg(
            F.max(F.when(F.col("p") == 0.6, F.col("u"))).alias("q60"),
            F.max(F.when(F.col("p") == 0.8, F.col("u"))).alias("q80"),
        )
        return n.crossJoin(wide).select(F.col("n_positive").cast("bigint"), "q60", "q80")

    return ws.stage("priority_thresholds", build)


def priority_col(u, q60, q80):
    return (
        F.when(u <= 0, "DO_NOT_CONTACT").when(u > q80, "HIGH").when(u > q60, "MEDIUM").otherwise("LOW")
    )


def rule_inputs(ws: Workspace, t0: dt.date, thresholds: DataFrame | None = None) -> DataFrame:
    """What the rules need to know of every sampled customer at a cut-off, besides scores and segment.
    `thresholds` is one row with q60 and q80 of the uplift."""
    g = ws.grid().where(F.col("t0") == F.lit(t0)).select(*KEY)
    st = fe.funnel_history_features(ws).select(*KEY, "state")
    mix = fe.redemption_mix_features(ws).select(*KEY, "pct_digital")
    pts = fe.points_features(ws).select(*KEY, F.col("expiring_share").alias("pressure"))
    rfm = fe.rfm_features(ws).select(*KEY, F.col("recency_days").alias("idle"))
    ch = fe.channel_features(ws).select(*KEY, "dominant_store")
    d = g.join(st, KEY).join(mix, KEY).join(pts, KEY).join(rfm, KEY).join(ch, KEY)
    limits = priority_thresholds(ws).select("q60", "q80") if thresholds is None else thresholds
    return d.crossJoin(F.broadcast(limits))


def with_rules(d: DataFrame) -> DataFrame:
    """Priority, objective, action, channel and timing for rows of `rule_inputs` with propensity, uplift and segment."""
    u, prop = F.col("uplift"), F.col("propensity")
    seg_action = _map(dict(zip(SEGMENTS, SEGMENT_ACTIONS)))[F.col("segment")]
    action = (
        F.when(u <= 0, "DO_NOT_CONTACT")
        .when(F.col("state") == "LAPSED", "URGENT_REACTIVATION")
        .when(F.col("state") == "ENROLLED", "ACTIVATE_FIRST_PURCHASE")
        .otherwise(seg_action)
    )
    channel = (
        F.when(F.col("pct_digital") > 0.5, "DIGITAL").when(prop > 0.3, "EMAIL").when(prop > 0.15, "IN_STORE").otherwise("PUSH")
    )
    # later rules override earlier ones: test them in reverse order
    timing = (
        F.when(F.col("idle") > 300, "SOON_STALLED")
        .when(prop > 0.4, "IMMEDIATE")
        .when(F.col("pressure") > 0.5, "URGENT_EXPIRING")
        .when(F.col("state") == "LAPSED", "URGENT_LAPSED")
        .otherwise("NORMAL")
    )
    return d.select(
        *KEY,
        "propensity",
        "uplift",
        (prop * u).alias("ev"),
        priority_col(u, F.col("q60"), F.col("q80")).alias("priority"),
        _map(STATE_OBJECTIVES)[F.col("state")].alias("objective"),
        action.alias("action"),
        channel.alias("channel"),
        timing.alias("timing"),
        "state",
        "segment",
        "dominant_store",
    )


def recommendations(ws: Workspace) -> DataFrame:
    """Recommendation rules at the latest cut-off, with the state and segment they used."""

    def build():
        scored = {"propensity": scores.propensity(), "uplift": scores.uplift(), "segment": scores.segment_name()}
        return with_rules(rule_inputs(ws, ws.params.last_t0).withColumns(scored))

    return ws.stage("recommendations", build)


@job
def recommendation_rules(ws: Workspace) -> DataFrame:
    """Priority, objective, action, channel and timing per sampled customer at the latest cut-off."""
    return recommendations(ws).select(
        *KEY, "propensity", "uplift", "ev", "priority", "objective", "action", "channel", "timing"
    )


def _priority_rank():
    return F.array_position(F.array(*[F.lit(x) for x in PRIORITY_ORDER]), F.col("priority"))


@job
def action_list(ws: Workspace) -> DataFrame:
    """Recommendations ranked by priority, then expected value, with a one-line explanation."""
    r = recommendations(ws).withColumn("_pr", _priority_rank())
    ranked = rank_within(r, [], [F.col("_pr").asc(), F.col("ev").desc(), F.col("cust_id").asc()], rank_col="rank")
    explanation = F.format_string(
        "State %s, segment %s, expected uplift %.3f: %s via %s (%s)",
        F.col("state"), F.col("segment"), F.col("uplift"), F.col("action"), F.col("channel"), F.col("timing"),
    )
    return ranked.select(
        "cust_id", F.col("rank").cast("bigint"), "priority", "action", "channel", "timing", "ev",
        explanation.alias("explanation"),
    )


def write_action_list(df: DataFrame, path: str, month: str) -> None:
    """Write the month's list as parquet and a CSV copy under ``<path>/<month>/``."""
    df.write.mode("overwrite").parquet(f"{path}/{month}/parquet")
    df.write.mode("overwrite").option("header", True).csv(f"{path}/{month}/csv")


def _mode(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Most frequent value of `col` per key, ties to the alphabetically first."""
    c = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_c"))
    return c.groupBy(*keys).agg(F.min(F.struct((-F.col("_c")).alias("a"), F.col(col).alias("v"))).alias("_m")).select(
        *keys, F.col("_m.v").alias(name)
    )


@job
def decision_matrix(ws: Workspace) -> DataFrame:
    """Per (state, segment): size, share high priority, mean EV, most common action and timing."""
    r = recommendations(ws)
    keys = ["state", "segment"]
    base = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (100.0 * F.count_if(F.col("priority") == "HIGH") / F.count(F.lit(1))).alias("pct_high"),
        F.avg("ev").alias("mean_ev"),
    )
    return (
        base.join(_mode(r, keys, "action", "top_action"), keys)
        .join(_mode(r, keys, "timing", "top_timing"), keys)
        .select(*keys, "n", "pct_high", "mean_ev", "top_action", "top_timing")
    )


@job
def activation_lists(ws: Workspace) -> DataFrame:
    """TOP_EV, TOP_RETAILER, URGENT and REACTIVATION lists (one row per list and customer)."""
    r = recommendations(ws).where(F.col("priority") != "DO_NOT_CONTACT").select(
        "cust_id", F.col("dominant_store").alias("retailer"), "ev", "timing", "action"
    )
    order = [F.col("ev").desc(), F.col("cust_id").asc()]
    top = r.orderBy(*order).limit(50)
    top_ev = rank_within(top.withColumn("list_name", F.lit("TOP_EV")), ["list_name"], order, rank_col="position")
    per_ret = rank_within(r.where(F.col("retailer") != "NONE"), ["retailer"], order, rank_col="position").where(
        F.col("position") <= 20
    ).withColumn("list_name", F.lit("TOP_RETAILER"))
    urgent = rank_within(
        r.where(F.col("timing").startswith("URGENT")).withColumn("list_name", F.lit("URGENT")), ["list_name"], order,
        rank_col="position",
    )
    react = rank_within(
        r.where(F.col("action") == "URGENT_REACTIVATION").withColumn("list_name", F.lit("REACTIVATION")),
        ["list_name"], order, rank_col="position",
    )
    cols = ["list_name", "cust_id", "retailer", "ev", F.col("position").cast("bigint").alias("position")]
    return top_ev.select(*cols).unionByName(per_ret.select(*cols)).unionByName(urgent.select(*cols)).unionByName(
        react.select(*cols)
    )


def write_activation_lists(df: DataFrame, path: str) -> None:
    """One folder per list (``list_name=...``), CSV with header for the marketing upload."""
    df.write.mode("overwrite").partitionBy("list_name").option("header", True).csv(path)


@job
def executive_summary(ws: Workspace) -> DataFrame:
    """Counts, shares and means of the month's recommendations per priority and overall."""
    r = recommendations(ws)
    total = r.agg(F.count(F.lit(1)).alias("_all"))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg("propensity").alias("mean_propensity"),
        F.avg("uplift").alias("mean_uplift"),
        F.sum("ev").alias("total_ev"),
        F.count_if(F.col("priority") != "DO_NOT_CONTACT").alias("contactable"),
    ]
    per = r.groupBy("priority").agg(*aggs)
    allr = r.agg(*aggs).withColumn("priority", F.lit("ALL"))
    return per.unionByName(allr).crossJoin(total).select(
        "priority", "n", (100.0 * F.col("n") / F.col("_all")).alias("pct"), "mean_propensity", "mean_uplift",
        "total_ev", "contactable",
    )


@job
def campaign_budget_plan(ws: Workspace, segments: Sequence[str] | None = None, budget: float = 1_000_000.0,
                         cost: float = 500.0, value: float = 20_000.0) -> DataFrame:
    """Customers reached under a budget (best EV first), expected conversions, revenue and ROI,
    for conversion multipliers 0.5 .. 1.5."""
    r = recommendations(ws).where(F.col("priority") != "DO_NOT_CONTACT")
    if segments is not None:
        r = r.where(F.col("segment").isin(*segments))
    cap = int(budget // cost)
    ranked = rank_within(r.select("cust_id", "ev", "propensity"), [], [F.col("ev").desc(), F.col("cust_id").asc()],
                         rank_col="_r")
    reach = ranked.where(F.col("_r") <= cap).agg(
        F.count(F.lit(1)).cast("bigint").alias("reached"), F.coalesce(F.sum("propensity"), F.lit(0.0)).alias("_p")
    )
    mult = ws.spark.range(11).select((F.lit(0.5) + F.col("id") / 10.0).alias("multiplier"))
    conv = F.col("multiplier") * F.col("_p")
    spend = F.col("reached") * cost
    return mult.crossJoin(reach).select(
        F.round("multiplier", 1).alias("multiplier"),
        "reached",
        conv.alias("conversions"),
        spend.cast("double").alias("spend"),
        (conv * value).alias("revenue"),
        F.when(spend > 0, (conv * value - spend) / spend).alias("roi"),
    )


PRIORITY_THRESHOLDS_TAIL = """,
u AS (
  SELECT 2.0 * CAST('0x' || substr(md5(cust_id || '|' || strftime(t0, '%Y-%m-%d') || '|u'), 1, 8) AS BIGINT)
         / 4294967296.0 - 0.5 AS u
  FROM grid WHERE t0 < DATE '2024-10-01'
)
SELECT count(*) AS n_positive, quantile_cont(u, 0.6) AS q60, quantile_cont(u, 0.8) AS q80 FROM u WHERE u > 0
"""


def priority_thresholds_sql() -> str:
    """Reference SQL (DuckDB dialect) of priority_thresholds with default parameters."""
    from tierwise.plans.features import LABELS_SQL_BODY
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + LABELS_SQL_BODY.rstrip() + PRIORITY_THRESHOLDS_TAIL
