"""Whom marketing reaches and how: recommendation lookups, the contact plan and overlaps between lists."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.plans import causal, decisions, features
from tierwise.plans.context import Workspace, job

KEY = features.KEY
ACTIVATION_LISTS = ("REACTIVATION", "TOP_EV", "TOP_RETAILER", "URGENT")


def folded(cust_id: Column) -> Column:
    """An id as people's lists are compared with ours: without outer spaces, in upper case."""
    return F.upper(F.trim(cust_id))


@job
def recommendation_lookup(ws: Workspace, ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """The latest score and full recommendation of each requested customer, however many are requested.

    `ids` is a list or a one-column frame; without it, everyone marketing has contacted is looked up. Null ids
    are left out. An id that matches no customer gives a row with `found` false, one that matches several a row each.
    """
    if ids is None:
        ids = ws.source("campaign_exec").select("cust_id")
    elif not isinstance(ids, DataFrame):
        ids = ws.spark.createDataFrame([(str(i),) for i in ids], "cust_id string")
    wanted = ids.select(folded(F.col(ids.columns[0]).cast("string")).alias("id")).where("id is not null").distinct()
    tiers = features.profile_as_of_t0(ws).where(F.col("t0") == F.lit(ws.params.last_t0)).select(*KEY, "tier")
    known = decisions.recommendations(ws).join(tiers, KEY).withColumn("id", folded(F.col("cust_id")))
    return wanted.join(known, "id", "left").select(
        "id", F.col("cust_id").isNotNull().alias("found"), "cust_id", "t0", "tier", "state", "segment",
        F.col("dominant_store").alias("store"), "propensity", "uplift", "ev", "priority", "objective", "action", "channel", "timing",
    )


def planned_contacts(rows: DataFrame) -> DataFrame:
    """Store, channel and timing for rows with a customer's features and `propensity`; a null fails every test."""
    new = F.col("redeem_count") == 0
    channel = (
        F.when(new & F.col("contact_push"), "PUSH").when(new & F.col("contact_email"), "EMAIL")
        .when(F.col("pct_digital") > 0.5, "DIGITAL").otherwise("IN_STORE")
    )
    timing = (
        F.when(F.col("expiring_share") > 0.5, "URGENT_EXPIRING").when(F.col("state") == "LAPSED", "URGENT_LAPSED")
        .when(F.col("recency_days") > 180, "SOON_STALLED").when(F.col("propensity") > 0.5, "IMMEDIATE").otherwise("NORMAL")
    )
    store = F.when(F.col("dominant_store") == "NONE", "STOREA").otherwise(F.col("dominant_store"))
    return rows.withColumns({"store": store, "channel": channel, "timing": timing})


@job
def contact_plan(ws: Workspace) -> DataFrame:
    """Store, channel by contactability and timing for each recommended customer, with the lift of redeeming that
    was measured in the customer's spend quintile, by the programme's method and by matching."""
    d = decisions.recommendations(ws).select(*KEY, "priority", "propensity", "state", "dominant_store")
    for part, columns in (
        (features.points_features, ["redeem_count", "expiring_share"]),
        (features.profile_as_of_t0, ["contact_push", "contact_email"]),
        (features.redemption_mix_features, ["pct_digital"]),
        (features.rfm_features, ["recency_days"]),
        (features.spend_quintiles, ["q_monetary"]),
    ):
        d = d.join(part(ws).select(*KEY, *columns), KEY)
    measured = causal.existing_method_lift(ws).select(F.col("quintile").try_cast("int").alias("quintile"), "lift_pct")
    matched = causal.within_quintile_matched_lift(ws).select("quintile", F.col("lift_pct").alias("matched_lift_pct"))
    d = planned_contacts(d).withColumnRenamed("q_monetary", "quintile")
    d = d.join(F.broadcast(measured.where("quintile is not null")), "quintile", "left").join(F.broadcast(matched), "quintile", "left")
    return d.select(*KEY, "priority", "store", "channel", "timing", "quintile", "lift_pct", "matched_lift_pct")


def list_overlap(members: DataFrame, lists: Sequence[str] = ACTIVATION_LISTS) -> DataFrame:
    """How many customers each pair of `lists` shares; `members` has cust_id and list_name, repeats count once.

    Every customer's lists become one set, and one pass counts all lists and pairs.
    """
    on = {name: F.array_contains("_lists", name) for name in lists}
    pairs = list(itertools.combinations(sorted(lists), 2))
    sets = members.groupBy("cust_id").agg(F.collect_set("list_name").alias("_lists"))
    counts = sets.agg(*[F.count_if(on[n]).alias(n) for n in lists], *[F.count_if(on[a] & on[b]).alias(f"{a}&{b}") for a, b in pairs])
    rows = [F.struct(F.lit(a).alias("list_a"), F.lit(b).alias("list_b"), F.col(a).alias("n_a"), F.col(b).alias("n_b"), F.col(f"{a}&{b}").alias("n_both")) for a, b in pairs]
    smaller = F.least("n_a", "n_b")
    return counts.select(F.inline(F.array(*rows))).withColumn("share", F.when(smaller > 0, F.col("n_both") / smaller))


@job
def activation_list_overlap(ws: Workspace) -> DataFrame:
    """Customers that each pair of the month's activation lists shares."""
    return list_overlap(decisions.activation_lists(ws))
