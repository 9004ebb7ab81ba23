"""What customers prefer: where they buy, what they redeem and how, and how their balance of points moves.

Every figure comes from monthly roll-ups that can be added up. The most frequent text before each
cut-off comes from running counts: a customer's count of a text changes only in months that have it,
and holds for all cut-offs up to the next such month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.columns import safe_div
from tierwise.plans import features, ledger
from tierwise.plans.context import Workspace, job

KEY = features.KEY
#: Texts of a redemption whose most frequent value is a preference.
PREFERRED = {"price_type_desc": "redeem_type", "tipo_pos": "redeem_channel"}


def purchase_mix(ws: Workspace) -> DataFrame:
    """Online and November shares and the ticket trend over the 12 months before each cut-off (sparse)."""
    months = features._to_cutoffs(ledger.purchase_months(ws), "month", 1, 12, ws)
    last = F.col("month") >= F.add_months("t0", -3)
    before = (F.col("month") >= F.add_months("t0", -6)) & ~last

    def mean_ticket(when):
        return safe_div(F.sum(F.when(when, F.col("amt"))), F.sum(F.when(when, F.col("n"))))

    november = F.sum(F.when(F.month("month") == 11, F.col("amt")).otherwise(0.0))
    return months.groupBy(*KEY).agg(
        (F.sum("n_online") / F.sum("n")).alias("pct_online"),
        (november / F.sum("amt")).alias("november_share"),
        safe_div(mean_ticket(last), mean_ticket(before)).alias("ticket_trend"),
    )


def most_frequent(ws: Workspace) -> DataFrame:
    """Each preferred text before every cut-off, ties to the alphabetically first (sparse)."""
    p = ws.params
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("kind"), F.upper(F.trim(c)).alias("value")) for c, name in PREFERRED.items()]))
    first = F.greatest(F.add_months(F.trunc("redemption_date", "month"), 1), F.lit(p.first_t0))
    said = ledger.sampled_unreturned(ws).select("cust_id", first.alias("since"), cells.alias("c")).select("cust_id", "since", "c.*")
    said = said.where((F.col("value") != "") & (F.col("since") <= F.lit(p.last_t0)))
    counts = said.groupBy("cust_id", "kind", "value", "since").agg(F.count(F.lit(1)).alias("n"))
    of_value = Window.partitionBy("cust_id", "kind", "value").orderBy("since")
    until = F.coalesce(F.add_months(F.lead("since").over(of_value), -1), F.lit(p.last_t0))
    running = counts.select("cust_id", "kind", "value", "since", F.sum("n").over(of_value).alias("n"), until.alias("until"))
    held = running.withColumn("t0", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
    best = [F.min(F.when(F.col("kind") == k, F.struct(-F.col("n"), "value")))["value"].alias(k) for k in PREFERRED.values()]
    return held.groupBy(*KEY).agg(*best)


def recent_redemptions(ws: Workspace) -> DataFrame:
    """Points redeemed in the 30 days before each cut-off (sparse)."""
    p = ws.params
    start = F.greatest(F.add_months(F.trunc("redemption_date", "month"), 1), F.lit(p.first_t0))
    stop = F.least(F.trunc(F.date_add("redemption_date", 30), "month"), F.lit(p.last_t0))
    near = ledger.sampled_unreturned(ws).where(start <= stop).withColumn("t0", F.explode(F.sequence(start, stop, F.expr("interval 1 month"))))
    return near.groupBy(*KEY).agg(F.sum("redemption_points_amt").alias("redeem_30"))


@job
def preference_features(ws: Workspace) -> DataFrame:
    """Preferences of every panel row: purchase and redemption channel, redemption type, November share,
    ticket trend, points earned for each one redeemed, recent redemptions and days since the last."""

    def build():
        d = ws.grid().select(*KEY)
        for part in (purchase_mix(ws), most_frequent(ws), recent_redemptions(ws)):
            d = d.join(part, KEY, "left")
        d = d.join(features.redemption_history(ws).select(*KEY, "redeem_points", "last_redemption"), KEY, "left")
        d = d.join(features.rfm_features(ws).select(*KEY, "points_earned"), KEY, "left")
        none, zero = F.lit("NONE"), F.lit(0.0)
        preferred = F.when(F.col("pct_online").isNull(), none).when(F.col("pct_online") > 0.5, "DIGITAL").otherwise("STORE")
        return d.select(
            *KEY,
            F.coalesce("pct_online", zero).alias("pct_online"),
            preferred.alias("purchase_pref"),
            *[F.coalesce(c, none).alias(c) for c in PREFERRED.values()],
            F.coalesce("november_share", zero).alias("november_share"),
            F.coalesce("ticket_trend", zero).alias("ticket_trend"),
            safe_div(F.col("points_earned"), F.col("redeem_points")).alias("earn_redeem_ratio"),
            F.coalesce("redeem_30", F.lit(0)).cast("bigint").alias("redeem_30"),
            F.coalesce(F.datediff("t0", "last_redemption"), F.lit(999)).cast("int").alias("days_since_redemption"),
        )

    return ws.stage("preference_features", build)


# Reference SQL (DuckDB dialect) of preference_features with default parameters, as range joins of single
# purchases and redemptions to cut-offs.
PREFERENCES_TAIL = """,
online AS (
  SELECT v.cust_id, v.tran_date, v.tran_amt, p.pts, coalesce(upper(trim(p.channel_name, ' ')) = 'ONLINE', false) AS online
  FROM valid v JOIN (SELECT tran_id, channel_name, coalesce(point_amt, 0) AS pts FROM purchases) p USING (tran_id)
),
bought AS (
  SELECT g.cust_id, g.t0, count(*) AS n, avg(CASE WHEN online THEN 1.0 ELSE 0.0 END) AS pct_online, sum(pts) AS pts,
         sum(CASE WHEN month(tran_date) = 11 THEN tran_amt ELSE 0 END) / sum(tran_amt) AS november_share,
         avg(tran_amt) FILTER (WHERE tran_date >= CAST(t0 - INTERVAL 3 MONTH AS DATE))
         / avg(tran_amt) FILTER (WHERE tran_date >= CAST(t0 - INTERVAL 6 MONTH AS DATE)
                                   AND tran_date < CAST(t0 - INTERVAL 3 MONTH AS DATE)) AS ticket_trend
  FROM grid g JOIN online o ON o.cust_id = g.cust_id AND o.tran_date < g.t0
   AND o.tran_date >= CAST(g.t0 - INTERVAL 12 MONTH AS DATE)
  GROUP BY g.cust_id, g.t0
),
redeemed AS (
  SELECT g.cust_id, g.t0, r.redemption_date AS day, r.redemption_points_amt AS pts,
         nullif(upper(trim(r.price_type_desc, ' ')), '') AS kind, nullif(upper(trim(r.tipo_pos, ' ')), '') AS place
  FROM grid g JOIN redemptions r ON r.cust_id = g.cust_id AND r.return_flag = false AND r.redemption_date < g.t0
),
kinds AS (
  SELECT cust_id, t0, kind FROM redeemed WHERE kind IS NOT NULL GROUP BY cust_id, t0, kind
  QUALIFY row_number() OVER (PARTITION BY cust_id, t0 ORDER BY count(*) DESC, kind) = 1
),
places AS (
  SELECT cust_id, t0, place FROM redeemed WHERE place IS NOT NULL GROUP BY cust_id, t0, place
  QUALIFY row_number() OVER (PARTITION BY cust_id, t0 ORDER BY count(*) DESC, place) = 1
),
points AS (
  SELECT cust_id, t0, sum(pts) AS pts, coalesce(sum(pts) FILTER (WHERE day >= t0 - 30), 0) AS last_30, max(day) AS last_day
  FROM redeemed GROUP BY cust_id, t0
)
SELECT g.cust_id, g.t0, coalesce(b.pct_online, 0.0) AS pct_online,
       CASE WHEN b.n IS NULL THEN 'NONE' WHEN b.pct_online > 0.5 THEN 'DIGITAL' ELSE 'STORE' END AS purchase_pref,
       coalesce(k.kind, 'NONE') AS redeem_type, coalesce(c.place, 'NONE') AS redeem_channel,
       coalesce(b.november_share, 0.0) AS november_share, coalesce(b.ticket_trend, 0.0) AS ticket_trend,
       CASE WHEN p.pts <> 0 THEN coalesce(b.pts, 0.0) / p.pts END AS earn_redeem_ratio,
       CAST(coalesce(p.last_30, 0) AS BIGINT) AS redeem_30, CAST(coalesce(g.t0 - p.last_day, 999) AS INTEGER) AS days_since_redemption
FROM grid g LEFT JOIN bought b USING (cust_id, t0) LEFT JOIN kinds k USING (cust_id, t0)
LEFT JOIN places c USING (cust_id, t0) LEFT JOIN points p USING (cust_id, t0)
"""


def preference_features_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + features.LABELS_SQL_BODY.rstrip() + PREFERENCES_TAIL
