"""What becomes of earned points: how many are redeemed, how soon, and how many lie unused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.columns import is_unreturned, is_valid_purchase, safe_div
from tierwise.operators.dedupe import latest_per_key
from tierwise.operators.fifo import oldest_first
from tierwise.plans import ledger
from tierwise.plans.context import Workspace, job

#: Of rows that repeat a tran_id, the one with the largest values in this order counts.
CURRENT_ROW = ("mes", "tran_amt", "cust_id", "tran_date", "tran_type", "point_amt", "tran_valid_flg")

#: The same figures by joining overlapping stretches of earned and used points.
POINTS_BREAKAGE_SQL = """
WITH current_purchase AS (
  SELECT * FROM purchase_txn
  QUALIFY row_number() OVER (PARTITION BY tran_id ORDER BY mes DESC NULLS LAST, tran_amt DESC NULLS LAST,
    cust_id DESC NULLS LAST, tran_date DESC NULLS LAST, tran_type DESC NULLS LAST, point_amt DESC NULLS LAST,
    tran_valid_flg DESC NULLS LAST) = 1),
earned AS (
  SELECT cust_id, CAST(tran_date AS DATE) AS day, sum(CAST(point_amt AS DECIMAL(28,6))) AS pts
  FROM current_purchase
  WHERE tran_type = 'COMPRA' AND tran_amt > 0 AND tran_valid_flg = 1 AND point_amt > 0 AND tran_date IS NOT NULL
  GROUP BY ALL),
current_redemption AS (
  SELECT * FROM redemption_txn
  QUALIFY row_number() OVER (PARTITION BY redemption_id ORDER BY mes DESC NULLS LAST,
    redemption_points_amt DESC NULLS LAST) = 1),
asked AS (
  SELECT cust_id, CAST(redemption_date AS DATE) AS day, sum(CAST(redemption_points_amt AS DECIMAL(28,6))) AS pts
  FROM current_redemption
  WHERE return_flag = false AND redemption_points_amt > 0 AND redemption_date IS NOT NULL AND cust_id IS NOT NULL
  GROUP BY ALL),
deposit AS (
  SELECT cust_id, day, pts, sum(pts) OVER (PARTITION BY cust_id ORDER BY day) AS until FROM earned),
request AS (
  SELECT a.cust_id, a.day, sum(a.pts) OVER (PARTITION BY a.cust_id ORDER BY a.day) AS wanted,
         coalesce(d.until, 0) AS available
  FROM asked a ASOF LEFT JOIN deposit d ON a.cust_id = d.cust_id AND a.day >= d.day),
usage AS (
  SELECT cust_id, day,
         wanted + least(0, min(available - wanted) OVER (PARTITION BY cust_id ORDER BY day)) AS until FROM request),
stretch AS (
  SELECT cust_id, day, until, coalesce(lag(until) OVER (PARTITION BY cust_id ORDER BY day), 0) AS since FROM usage),
part AS (
  SELECT d.cust_id, d.day, least(d.until, s.until) - greatest(d.until - d.pts, s.since) AS pts, s.day - d.day AS days
  FROM deposit d JOIN stretch s ON d.cust_id = s.cust_id AND s.until > d.until - d.pts AND s.since < d.until
  WHERE s.until > s.since),
used AS (
  SELECT date_trunc('month', day) AS earn_month, sum(pts) AS redeemed,
         sum(CAST(pts AS DOUBLE) * days) / sum(CAST(pts AS DOUBLE)) AS mean_days
  FROM part GROUP BY ALL),
total AS (
  SELECT date_trunc('month', day) AS earn_month, count(DISTINCT cust_id) AS customers, sum(pts) AS earned
  FROM earned GROUP BY ALL)
SELECT CAST(earn_month AS DATE) AS earn_month, customers, CAST(earned AS DOUBLE) AS earned,
       CAST(coalesce(redeemed, 0) AS DOUBLE) AS redeemed, CAST(earned - coalesce(redeemed, 0) AS DOUBLE) AS unused,
       CAST(earned - coalesce(redeemed, 0) AS DOUBLE) / CAST(earned AS DOUBLE) AS breakage, mean_days
FROM total LEFT JOIN used USING (earn_month)
"""


@job
def points_breakage(ws: Workspace) -> DataFrame:
    """Per month of earning: customers who earned points, points earned, redeemed and unused, the unused share
    and the mean days from earning to redemption, weighted by points.

    Redemptions use a customer's oldest points first, and points never expire. Points of purchases
    without a customer stay unused; purchases without a date belong to no month and are left out.
    """
    bought = latest_per_key(ws.source("purchase_txn").select("tran_id", *CURRENT_ROW), ["tran_id"], CURRENT_ROW)
    earned = bought.where(is_valid_purchase()).select("cust_id", F.to_date("tran_date").alias("day"), F.col("point_amt").alias("points"))
    redeemed = ledger.redemptions(ws).where(is_unreturned())
    redeemed = redeemed.select("cust_id", F.to_date("redemption_date").alias("day"), F.col("redemption_points_amt").alias("points"))
    parts = oldest_first(earned, redeemed, "cust_id", "day", "points")

    used, points = F.col("withdrawn").isNotNull(), F.col("amount")
    days = F.when(used, points.cast("double") * F.date_diff("withdrawn", "deposited"))
    # first by customer, where the parts already lie together, so that customers can be counted without a shuffle of parts
    monthly = parts.groupBy("cust_id", F.trunc("deposited", "month").alias("earn_month")).agg(
        F.sum(points).alias("earned"), F.sum(F.when(used, points)).alias("redeemed"), F.sum(days).alias("days")
    )
    total = monthly.groupBy("earn_month").agg(
        F.count("cust_id").alias("customers"),
        F.sum("earned").cast("double").alias("earned"),
        F.coalesce(F.sum("redeemed").cast("double"), F.lit(0.0)).alias("redeemed"),
        F.sum("days").alias("_days"),
    )
    unused = F.col("earned") - F.col("redeemed")
    return total.select(
        "earn_month", "customers", "earned", "redeemed", unused.alias("unused"), (unused / F.col("earned")).alias("breakage"),
        safe_div(F.col("_days"), F.col("redeemed")).alias("mean_days"),
    )
