"""Who is analysed: exclusions, the eligible universe and the stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import EXCLUSION_REASONS, TIERS
from tierwise.functions.columns import is_returned, is_unreturned, is_valid_purchase
from tierwise.operators.quantiles import approx_percentile_value, exact_percentiles
from tierwise.operators.ranking import rank_within
from tierwise.plans import ledger
from tierwise.plans.context import Workspace, job


def purchase_summary(ws: Workspace) -> DataFrame:
    """Per customer over valid purchases loaded in the rule window: transactions, amount, mean ticket."""
    p = ws.params

    def build():
        v = ledger.purchases(ws).where(is_valid_purchase() & F.col("mes").between(p.window_start, p.window_end))
        return v.groupBy("cust_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("tran_amt").alias("amount")
        ).withColumn("ticket", F.col("amount") / F.col("n"))

    return ws.stage("purchase_summary", build)


def redemption_summary(ws: Workspace) -> DataFrame:
    """Per customer: redemptions and returned redemptions (a null flag is not returned)."""
    return ledger.redemptions(ws).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_returned()).alias("returned")
    )


def latest_snapshot(ws: Workspace) -> DataFrame:
    """Rows of the table's latest month end, one per customer (largest balance on differing copies)."""
    snaps = ledger.snapshots(ws)
    last = ws.source("member_snapshot").agg(F.max("partition_date").alias("partition_date"))
    return snaps.join(F.broadcast(last), "partition_date", "left_semi")


def extreme_ticket_threshold(ws: Workspace) -> DataFrame:
    """One row: exact interpolated quantile of per-customer mean ticket."""
    q = ws.params.extreme_ticket_quantile
    return exact_percentiles(purchase_summary(ws), "ticket", [q]).select(F.col("ticket").alias("threshold"))


@job
def exclusion_list(ws: Workspace) -> DataFrame:
    """Customers to drop, one reason each (STAFF > RETURN_FRAUD > EXTREME_TICKET > GHOST)."""
    p = ws.params

    def build():
        staff = ws.source("staff_list").where(F.col("cust_id").isNotNull()).select(
            "cust_id", F.lit("STAFF").alias("reason"), F.lit("listed as staff").alias("description")
        )
        red = redemption_summary(ws)
        rate = F.col("returned") / F.col("total")
        fraud = red.where((rate > p.fraud_rate) & (F.col("total") >= p.fraud_min_redemptions)).select(
            "cust_id",
            F.lit("RETURN_FRAUD").alias("reason"),
            F.format_string("returned %d of %d redemptions", F.col("returned"), F.col("total")).alias("description"),
        )
        thr = extreme_ticket_threshold(ws)
        extreme = (
            purchase_summary(ws)
            .crossJoin(F.broadcast(thr))
            .where(F.col("ticket") > F.col("threshold"))
            .select(
                "cust_id",
                F.lit("EXTREME_TICKET").alias("reason"),
                F.format_string(
                    "mean ticket %d above %d (whole pesos)",
                    F.round("ticket", 0).cast("bigint"),
                    F.round("threshold", 0).cast("bigint"),
                ).alias("description"),
            )
        )
        active = purchase_summary(ws).select("cust_id").unionByName(red.select("cust_id"))
        ghost = (
            latest_snapshot(ws)
            .select("cust_id")
            .distinct()
            .join(active, "cust_id", "left_anti")
            .select(
                "cust_id",
                F.lit("GHOST").alias("reason"),
                F.lit("no valid purchase and no redemption").alias("description"),
            )
        )
        rank = F.array_position(F.array(*[F.lit(r) for r in EXCLUSION_REASONS]), F.col("reason"))
        allr = staff.unionByName(fraud).unionByName(extreme).unionByName(ghost).withColumn("_rk", rank)
        best = allr.groupBy("cust_id").agg(F.min(F.struct("_rk", "reason", "description")).alias("b"))
        return best.select("cust_id", "b.reason", "b.description", F.lit(p.run_date).alias("run_date"))

    return ws.stage("exclusion_list", build)


@job
def approx_extreme_ticket(ws: Workspace) -> DataFrame:
    """Extreme tickets against a sketch quantile (rank error <= 0.001 n), as warehouses compute it."""
    q = ws.params.extreme_ticket_quantile
    s = purchase_summary(ws)
    thr = approx_percentile_value(s, "ticket", q, accuracy=10_000).select(F.col("ticket").alias("threshold"))
    return (
        s.crossJoin(F.broadcast(thr))
        .where(F.col("ticket") > F.col("threshold"))
        .select("cust_id", "ticket", "threshold")
    )


@job
def eligible_universe(ws: Workspace) -> DataFrame:
    """Latest-snapshot customers, not excluded, in the four tiers, enrolled before the first cut-off."""
    p = ws.params

    def build():
        latest = latest_snapshot(ws)
        return (
            latest.join(exclusion_list(ws).select("cust_id"), "cust_id", "left_anti")
            .where(F.col("cat_cust_name").isin(*TIERS) & (F.col("cust_enroll_date") < p.first_t0))
            .select("cust_id", F.col("cat_cust_name").alias("tier"), F.col("cust_enroll_date").alias("enroll_date"))
        )

    return ws.stage("eligible_universe", build)


@job
def stratified_sample(ws: Workspace) -> DataFrame:
    """Proportional sample per (tier, redeemed before the first cut-off), in md5 order of the id."""
    p = ws.params

    def build():
        uni = eligible_universe(ws)
        early = (
            ledger.redemptions(ws)
            .where(is_unreturned() & (F.col("redemption_date") < p.first_t0))
            .select("cust_id")
            .distinct()
            .withColumn("has_redeemed", F.lit(1))
        )
        u = uni.join(early, "cust_id", "left").withColumn("has_redeemed", F.coalesce("has_redeemed", F.lit(0)))
        u = u.withColumn(
            "stratum",
            F.concat(F.col("tier"), F.lit("_"), F.when(F.col("has_redeemed") == 1, "REDEEMER").otherwise("NON_REDEEMER")),
        ).withColumn("_h", F.md5(F.concat(F.col("cust_id"), F.lit(p.sample_salt))))
        sizes = u.groupBy("stratum").agg(F.count(F.lit(1)).alias("_ns"))
        total = sizes.agg(F.sum("_ns").alias("_nu"))
        target = sizes.crossJoin(total).select(
            "stratum",
            F.greatest(
                F.lit(p.sample_min_per_stratum),
                F.round(F.lit(p.sample_size) * F.col("_ns") / F.col("_nu"), 0).cast("bigint"),
            ).alias("_target"),
        )
        ranked = rank_within(u, ["stratum"], [F.col("_h").asc(), F.col("cust_id").asc()], rank_col="_rk")
        return (
            ranked.join(F.broadcast(target), "stratum")
            .where(F.col("_rk") <= F.col("_target"))
            .select("cust_id", "tier", "enroll_date", "has_redeemed", "stratum", F.lit(p.run_date).alias("run_date"))
        )

    return ws.stage("stratified_sample", build)


# Reference SQL (DuckDB dialect, source tables as views) stating what the three
# population jobs return with default parameters; the tests compare the jobs with it.
_POPULATION_CTES = """
WITH purchases AS (
  SELECT * FROM purchase_txn
  QUALIFY row_number() OVER (
    PARTITION BY tran_id
    ORDER BY mes DESC, tran_amt DESC, cust_id DESC NULLS LAST, tran_date DESC NULLS LAST,
             point_amt DESC NULLS LAST, tran_type DESC NULLS LAST, tran_valid_flg DESC NULLS LAST,
             channel_name DESC NULLS LAST, payment_method_name DESC NULLS LAST) = 1
),
summary AS (
  SELECT cust_id, count(*) AS n, sum(tran_amt) / count(*) AS ticket
  FROM purchases
  WHERE tran_type = 'COMPRA' AND tran_amt > 0 AND tran_valid_flg = 1
    AND mes BETWEEN DATE '2022-01-01' AND DATE '2026-03-31'
  GROUP BY cust_id
),
redemptions AS (
  SELECT * FROM redemption_txn
  QUALIFY row_number() OVER (
    PARTITION BY redemption_id
    ORDER BY mes DESC, redemption_points_amt DESC, cust_id DESC NULLS LAST,
             redemption_date DESC NULLS LAST, return_flag DESC NULLS LAST) = 1
),
red AS (
  SELECT cust_id, count(*) AS total, count(*) FILTER (WHERE return_flag) AS returned
  FROM redemptions GROUP BY cust_id
),
threshold AS (SELECT quantile_cont(ticket, 0.999) AS thr FROM summary),
latest AS (
  SELECT * FROM member_snapshot
  WHERE partition_date = (SELECT max(partition_date) FROM member_snapshot)
),
reasons AS (
  SELECT DISTINCT cust_id, 1 AS rk, 'STAFF' AS reason, 'listed as staff' AS description FROM staff_list
  UNION ALL
  SELECT cust_id, 2, 'RETURN_FRAUD', printf('returned %d of %d redemptions', returned, total)
  FROM red WHERE returned / total > 0.5 AND total >= 5
  UNION ALL
  SELECT cust_id, 3, 'EXTREME_TICKET',
         printf('mean ticket %d above %d (whole pesos)', CAST(round(ticket) AS BIGINT), CAST(round(thr) AS BIGINT))
  FROM summary, threshold WHERE ticket > thr
  UNION ALL
  SELECT DISTINCT cust_id, 4, 'GHOST', 'no valid purchase and no redemption' FROM latest
  WHERE cust_id NOT IN (SELECT cust_id FROM summary) AND cust_id NOT IN (SELECT cust_id FROM red)
),
exclusions AS (
  SELECT cust_id, arg_min(reason, rk) AS reason, arg_min(description, rk) AS description
  FROM reasons GROUP BY cust_id
),
universe AS (
  SELECT cust_id, cat_cust_name AS tier, cust_enroll_date AS enroll_date
  FROM (
    SELECT * FROM latest
    QUALIFY row_number() OVER (
      PARTITION BY cust_id ORDER BY cust_stock_point_amt DESC, (cat_cust_name IS NOT NULL) DESC) = 1
  )
  WHERE cust_id NOT IN (SELECT cust_id FROM exclusions)
    AND cat_cust_name IN ('NORMAL', 'FAN', 'PREMIUM', 'ELITE')
    AND cust_enroll_date < DATE '2023-01-01'
),
strata AS (
  SELECT u.*,
         CASE WHEN r.cust_id IS NULL THEN 0 ELSE 1 END AS has_redeemed,
         tier || '_' || CASE WHEN r.cust_id IS NULL THEN 'NON_REDEEMER' ELSE 'REDEEMER' END AS stratum
  FROM universe u
  LEFT JOIN (SELECT DISTINCT cust_id FROM redemptions
             WHERE return_flag = false AND redemption_date < DATE '2023-01-01') r USING (cust_id)
),
targets AS (
  SELECT stratum,
         greatest(100, round(500000 * count(*) / sum(count(*)) OVER ())) AS target
  FROM strata GROUP BY stratum
)
"""

EXCLUSION_LIST_SQL = _POPULATION_CTES + """
SELECT cust_id, reason, description, DATE '2026-04-01' AS run_date FROM exclusions
"""

ELIGIBLE_UNIVERSE_SQL = _POPULATION_CTES + """
SELECT cust_id, tier, enroll_date FROM universe
"""

STRATIFIED_SAMPLE_SQL = _POPULATION_CTES + """
SELECT cust_id, tier, enroll_date, has_redeemed, stratum, DATE '2026-04-01' AS run_date
FROM (
  SELECT s.*, t.target,
         row_number() OVER (PARTITION BY s.stratum ORDER BY md5(s.cust_id || '_sample_v1'), s.cust_id) AS rk
  FROM strata s JOIN targets t USING (stratum)
)
WHERE rk <= target
"""
