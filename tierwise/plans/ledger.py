"""Clean views of the source ledgers used by every analytical job.

* purchases: one row per tran_id, the latest load (`mes`) and then the largest
  amount (restatements replace earlier loads, exact repeats count once);
* redemptions: one row per redemption_id, chosen the same way;
* snapshots: one row per (customer, month end), the largest balance and then a
  non-null tier.

The sampled views keep only sampled customers with a semi join. A large sample is
merge-joined: half a million ids, broadcast once for each ledger, fill a driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import STORES
from tierwise.functions.columns import is_unreturned, is_valid_purchase
from tierwise.operators.dedupe import latest_per_key
from tierwise.plans.context import Workspace


def purchases(ws: Workspace) -> DataFrame:
    """Deduplicated purchase ledger (all ten columns)."""
    return ws.stage(
        "purchases",
        lambda: latest_per_key(ws.source("purchase_txn"), ["tran_id"], ["mes", "tran_amt"]),
    )


def valid_purchases(ws: Workspace) -> DataFrame:
    return purchases(ws).where(is_valid_purchase())


def redemptions(ws: Workspace) -> DataFrame:
    return ws.stage(
        "redemptions",
        lambda: latest_per_key(
            ws.source("redemption_txn"), ["redemption_id"], ["mes", "redemption_points_amt"]
        ),
    )


def snapshots(ws: Workspace) -> DataFrame:
    return ws.stage(
        "snapshots",
        lambda: latest_per_key(
            ws.source("member_snapshot"),
            ["cust_id", "partition_date"],
            ["cust_stock_point_amt", F.col("cat_cust_name").isNotNull()],
        ),
    )


def of_sampled(ws: Workspace, df: DataFrame) -> DataFrame:
    """The rows of `df` whose customer is in the sample."""
    from tierwise.plans.population import stratified_sample

    return df.join(stratified_sample(ws).select("cust_id"), "cust_id", "left_semi")


def sampled_valid_purchases(ws: Workspace) -> DataFrame:
    """Valid purchases of sampled customers. They aren't stored: the join that picks them leaves each customer's rows
    together, so that sums by customer need no shuffle of their own, and it moves only the columns in use."""
    return ws.stage(
        "sampled_valid_purchases",
        lambda: of_sampled(ws, valid_purchases(ws)).select(
            "cust_id", "tran_id", "tran_date", "tran_amt", "point_amt", "channel_name", "payment_method_name"
        ),
        materialize=False,
    )


def sampled_unreturned(ws: Workspace) -> DataFrame:
    return ws.stage(
        "sampled_unreturned",
        lambda: of_sampled(ws, redemptions(ws).where(is_unreturned())).drop("mes", "return_flag"),
    )


def purchase_months(ws: Workspace) -> DataFrame:
    """Per sampled customer and calendar month of valid purchases: counts, sums,
    sums of squares, the last date, per-store spend/frequency, payment counts and
    the set of channel texts. Every windowed purchase feature adds these up."""

    def build():
        p = sampled_valid_purchases(ws)
        pay = F.upper(F.col("payment_method_name"))
        aggs = [
            F.count(F.lit(1)).alias("n"),
            F.sum("tran_amt").alias("amt"),
            F.sum(F.col("tran_amt") * F.col("tran_amt")).alias("amt2"),
            F.sum(F.coalesce(F.col("point_amt"), F.lit(0.0))).alias("pts"),
            F.max("tran_date").alias("last_date"),
            F.count_if(pay.contains("STORE_CARD")).alias("n_store_card"),
            F.count_if(pay.contains("DEB")).alias("n_debit"),
            F.collect_set("channel_name").alias("channels"),
            F.count_if(F.upper(F.trim("channel_name")) == "ONLINE").alias("n_online"),
        ]
        for s in STORES:
            hit = F.col("channel_name") == s
            aggs.append(F.sum(F.when(hit, F.col("tran_amt")).otherwise(0.0)).alias(f"spend_{s.lower()}"))
            aggs.append(F.count_if(hit).alias(f"freq_{s.lower()}"))
        return p.groupBy("cust_id", F.trunc("tran_date", "month").alias("month")).agg(*aggs)

    return ws.stage("purchase_months", build)


def redemption_months(ws: Workspace) -> DataFrame:
    """Per sampled customer and month of unreturned redemptions: count, points, mix counts, last date."""

    def build():
        r = sampled_unreturned(ws)
        low = F.lower
        return r.groupBy("cust_id", F.trunc("redemption_date", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("redemption_points_amt").alias("pts"),
            F.count_if(
                low("price_type_desc").contains("catalogo") | low("award_family_type_name").contains("catalogo")
            ).alias("n_catalogue"),
            F.count_if(
                low("price_type_desc").contains("giftcard") | low("award_family_type_name").contains("giftcard")
            ).alias("n_giftcard"),
            F.count_if(low("tipo_pos") == "digital").alias("n_digital"),
            F.count_if(
                F.col("redemption_campaign_desc").isNotNull() & (F.col("redemption_campaign_desc") != "")
            ).alias("n_campaign"),
            F.max("redemption_date").alias("last_date"),
        )

    return ws.stage("redemption_months", build)
