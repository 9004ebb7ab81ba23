"""Monthly lifecycle states and the state transition matrix.

States per sampled customer and month end come from lifetime counts up to that
month end. Counts are rolled up per (customer, month) first and then carried
forward with a running window over the customer's months, so the work grows
with customer-months, never with customer-months x history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import NEXT_STATE, STATES, UPPER_TIERS
from tierwise.functions.dates import month_end_grid
from tierwise.plans import ledger
from tierwise.plans.context import Workspace, job
from tierwise.plans.population import stratified_sample


def _month_bucket(d, first_month_end):
    """Month end at which an event dated `d` starts to count (events before the grid count from its start)."""
    return F.greatest(F.last_day(d), F.lit(first_month_end))


@job
def monthly_funnel_states(ws: Workspace) -> DataFrame:
    """State of each sampled customer at every month end from enrolment on."""
    p = ws.params

    def build():
        sample = stratified_sample(ws).select("cust_id", "enroll_date")
        months = month_end_grid(ws.spark, p.first_month_end, p.last_month_end)
        grid = sample.crossJoin(F.broadcast(months)).where(F.col("month_end") >= F.col("enroll_date"))

        pm = ledger.purchase_months(ws)
        pur = (
            pm.withColumn("month_end", _month_bucket(F.col("month"), p.first_month_end))
            .groupBy("cust_id", "month_end")
            .agg(F.sum("n").alias("_pn"), F.max("last_date").alias("_pl"))
        )
        rm = ledger.redemption_months(ws)
        red = (
            rm.withColumn("month_end", _month_bucket(F.col("month"), p.first_month_end))
            .groupBy("cust_id", "month_end")
            .agg(F.sum("n").alias("_rn"), F.max("last_date").alias("_rl"))
        )
        # snapshot row with the latest partition_date in [month_end - 7 days, month_end]
        snaps = ledger.of_sampled(ws, ledger.snapshots(ws))
        snap = (
            snaps.withColumn("month_end", F.last_day("partition_date"))
            .where(F.datediff("month_end", "partition_date") <= p.snapshot_lookback_days)
            .groupBy("cust_id", "month_end")
            .agg(
                F.max(
                    F.struct("partition_date", "cust_stock_point_amt", F.col("cat_cust_name").isNotNull(), "cat_cust_name")
                ).alias("_s")
            )
            .select("cust_id", "month_end", F.col("_s.cust_stock_point_amt").alias("_stock"),
                    F.col("_s.cat_cust_name").alias("_tier"))
        )
        df = (
            grid.join(pur, ["cust_id", "month_end"], "left")
            .join(red, ["cust_id", "month_end"], "left")
            .join(snap, ["cust_id", "month_end"], "left")
        )
        w = Window.partitionBy("cust_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
        df = df.select(
            "cust_id",
            "month_end",
            F.coalesce(F.sum("_pn").over(w), F.lit(0)).cast("bigint").alias("purchases"),
            F.max("_pl").over(w).alias("last_purchase"),
            F.coalesce(F.sum("_rn").over(w), F.lit(0)).cast("bigint").alias("redemptions"),
            F.max("_rl").over(w).alias("last_redemption"),
            F.coalesce(F.col("_stock"), F.lit(0)).cast("bigint").alias("stock_points"),
            F.coalesce(F.upper("_tier"), F.lit("NORMAL")).alias("tier"),
        )
        lapse = F.when(F.col("tier").isin(*UPPER_TIERS), p.lapse_days_upper).otherwise(p.lapse_days)
        df = df.withColumn("lapse_days", lapse.cast("int")).withColumn(
            "days_since_redemption", F.datediff("month_end", "last_redemption")
        )
        state = (
            F.when((F.col("redemptions") >= 1) & (F.col("days_since_redemption") > F.col("lapse_days")), "LAPSED")
            .when(F.col("redemptions") >= 2, "REPEAT")
            .when(F.col("redemptions") == 1, "REDEEMED_ONCE")
            .when((F.col("purchases") >= 1) & (F.col("stock_points") >= p.redeemable_points), "REDEEMABLE")
            .when(F.col("purchases") >= 1, "ACTIVE")
            .otherwise("ENROLLED")
        )
        return df.select(
            "cust_id",
            "month_end",
            F.trunc("month_end", "month").alias("month_start"),
            "tier",
            "purchases",
            "last_purchase",
            "redemptions",
            "last_redemption",
            "stock_points",
            "days_since_redemption",
            "lapse_days",
            state.alias("state"),
            F.lit(p.run_date).alias("run_date"),
        )

    return ws.stage("monthly_funnel_states", build)


def transitions(ws: Workspace) -> DataFrame:
    """Each customer's state at a month end paired with the state at the next calendar month end."""
    st = monthly_funnel_states(ws)
    w = Window.partitionBy("cust_id").orderBy("month_end")
    return (
        st.select(
            "cust_id",
            "month_end",
            "tier",
            "state",
            F.lead("month_end").over(w).alias("_next_end"),
            F.lead("state").over(w).alias("to_state"),
        )
        .where(F.col("_next_end") == F.last_day(F.add_months("month_end", 1)))
        .withColumn("tier_group", F.when(F.col("tier").isin(*UPPER_TIERS), "UPPER").otherwise("BASE"))
    )


@job
def transition_matrix(ws: Workspace) -> DataFrame:
    """Transition counts and probabilities by tier group over the training months."""
    p = ws.params

    def build():
        t = transitions(ws).where(F.col("month_end").between(p.first_month_end, p.matrix_last_month_end))
        counts = t.groupBy("tier_group", F.col("state").alias("from_state"), "to_state").agg(
            F.count(F.lit(1)).alias("n")
        )
        w = Window.partitionBy("tier_group", "from_state")
        return counts.select(
            "tier_group",
            "from_state",
            "to_state",
            "n",
            F.sum("n").over(w).alias("total"),
        ).select(
            "tier_group",
            "from_state",
            "to_state",
            "n",
            "total",
            F.round(F.col("n") / F.col("total"), 4).alias("prob"),
            F.lit(p.run_date).alias("run_date"),
        )

    return ws.stage("transition_matrix", build)


def check_matrix_sums(matrix: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Origins whose unrounded shares do not add up to 1 (empty when the matrix is sound)."""
    return (
        matrix.groupBy("tier_group", "from_state")
        .agg(F.sum(F.col("n") / F.col("total")).alias("share_sum"))
        .where(F.abs(F.col("share_sum") - 1) > tol)
    )


def next_state_col(state):
    """Funnel successor of a state column."""
    m = F.create_map(*[x for k in STATES for x in (F.lit(k), F.lit(NEXT_STATE[k]))])
    return m[state]


# Reference SQL (DuckDB dialect, source tables as views) of the funnel jobs with default
# parameters, stated as plain range joins; tests compare the jobs with it.
FUNNEL_SQL_BODY = """,
sample AS (
  SELECT cust_id, enroll_date FROM (
    SELECT s.cust_id, s.enroll_date, t.target,
           row_number() OVER (PARTITION BY s.stratum ORDER BY md5(s.cust_id || '_sample_v1'), s.cust_id) AS rk
    FROM strata s JOIN targets t USING (stratum)
  ) WHERE rk <= target
),
month_ends AS (
  SELECT last_day(CAST(unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS DATE))
         AS month_end
),
grid AS (SELECT s.cust_id, m.month_end FROM sample s, month_ends m WHERE m.month_end >= s.enroll_date),
valid AS (
  SELECT cust_id, tran_date FROM purchases WHERE tran_type = 'COMPRA' AND tran_amt > 0 AND tran_valid_flg = 1
),
kept AS (SELECT cust_id, redemption_date FROM redemptions WHERE return_flag = false),
snaps AS (
  SELECT * FROM member_snapshot
  QUALIFY row_number() OVER (
    PARTITION BY cust_id, partition_date ORDER BY cust_stock_point_amt DESC, (cat_cust_name IS NOT NULL) DESC) = 1
),
p AS (
  SELECT g.cust_id, g.month_end, count(v.tran_date) AS purchases, max(v.tran_date) AS last_purchase
  FROM grid g LEFT JOIN valid v ON v.cust_id = g.cust_id AND v.tran_date <= g.month_end
  GROUP BY g.cust_id, g.month_end
),
r AS (
  SELECT g.cust_id, g.month_end, count(k.redemption_date) AS redemptions, max(k.redemption_date) AS last_redemption
  FROM grid g LEFT JOIN kept k ON k.cust_id = g.cust_id AND k.redemption_date <= g.month_end
  GROUP BY g.cust_id, g.month_end
),
snap AS (
  SELECT g.cust_id, g.month_end, arg_max(s.cust_stock_point_amt, s.partition_date) AS stock,
         arg_max(s.cat_cust_name, s.partition_date) AS cat
  FROM grid g JOIN snaps s ON s.cust_id = g.cust_id AND s.partition_date BETWEEN g.month_end - 7 AND g.month_end
  GROUP BY g.cust_id, g.month_end
),
states AS (
  SELECT g.cust_id, g.month_end, CAST(date_trunc('month', g.month_end) AS DATE) AS month_start,
         coalesce(upper(sn.cat), 'NORMAL') AS tier,
         p.purchases, p.last_purchase, r.redemptions, r.last_redemption,
         coalesce(sn.stock, 0) AS stock_points,
         CAST(g.month_end - r.last_redemption AS INTEGER) AS days_since_redemption,
         CASE WHEN coalesce(upper(sn.cat), 'NORMAL') IN ('PREMIUM', 'ELITE') THEN 730 ELSE 365 END AS lapse_days
  FROM grid g JOIN p USING (cust_id, month_end) JOIN r USING (cust_id, month_end)
  LEFT JOIN snap sn USING (cust_id, month_end)
),
funnel AS (
  SELECT *,
         CASE WHEN redemptions >= 1 AND days_since_redemption > lapse_days THEN 'LAPSED'
              WHEN redemptions >= 2 THEN 'REPEAT'
              WHEN redemptions = 1 THEN 'REDEEMED_ONCE'
              WHEN purchases >= 1 AND stock_points >= 1000 THEN 'REDEEMABLE'
              WHEN purchases >= 1 THEN 'ACTIVE'
              ELSE 'ENROLLED' END AS state,
         DATE '2026-04-01' AS run_date
  FROM states
)
"""

MONTHLY_FUNNEL_STATES_TAIL = """
SELECT cust_id, month_end, month_start, tier, purchases, last_purchase, redemptions, last_redemption,
       stock_points, days_since_redemption, lapse_days, state, run_date
FROM funnel
"""

TRANSITION_MATRIX_TAIL = """,
moves AS (
  SELECT CASE WHEN a.tier IN ('PREMIUM', 'ELITE') THEN 'UPPER' ELSE 'BASE' END AS tier_group,
         a.state AS from_state, b.state AS to_state
  FROM funnel a JOIN funnel b
    ON b.cust_id = a.cust_id AND b.month_end = last_day(CAST(a.month_end + INTERVAL 1 MONTH AS DATE))
  WHERE a.month_end <= DATE '2025-03-31'
),
counts AS (SELECT tier_group, from_state, to_state, count(*) AS n FROM moves GROUP BY ALL)
SELECT tier_group, from_state, to_state, n, sum(n) OVER (PARTITION BY tier_group, from_state) AS total,
       round(n / sum(n) OVER (PARTITION BY tier_group, from_state), 4) AS prob, DATE '2026-04-01' AS run_date
FROM counts
"""


def monthly_funnel_states_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + FUNNEL_SQL_BODY + MONTHLY_FUNNEL_STATES_TAIL


def transition_matrix_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + FUNNEL_SQL_BODY.rstrip() + TRANSITION_MATRIX_TAIL


FUNNEL_HISTORY_TAIL = """,
moves AS (
  SELECT CASE WHEN a.tier IN ('PREMIUM', 'ELITE') THEN 'UPPER' ELSE 'BASE' END AS tier_group,
         a.state AS from_state, b.state AS to_state
  FROM funnel a JOIN funnel b
    ON b.cust_id = a.cust_id AND b.month_end = last_day(CAST(a.month_end + INTERVAL 1 MONTH AS DATE))
  WHERE a.month_end <= DATE '2025-03-31'
),
counts AS (SELECT tier_group, from_state, to_state, count(*) AS n FROM moves GROUP BY ALL),
probs AS (
  SELECT tier_group, from_state, to_state, round(n / sum(n) OVER (PARTITION BY tier_group, from_state), 4) AS prob
  FROM counts
),
t0s AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS DATE) AS t0
),
tgrid AS (SELECT s.cust_id, t.t0 FROM sample s, t0s t),
lagged AS (
  SELECT *, lag(state) OVER w AS prev_state, lag(month_end) OVER w AS prev_me
  FROM funnel WINDOW w AS (PARTITION BY cust_id ORDER BY month_end)
),
isl AS (
  SELECT *, sum(CASE WHEN prev_state IS DISTINCT FROM state
                          OR prev_me IS DISTINCT FROM last_day(CAST(month_end - INTERVAL 1 MONTH AS DATE))
                     THEN 1 ELSE 0 END) OVER (PARTITION BY cust_id ORDER BY month_end) AS rid
  FROM lagged
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id, rid ORDER BY month_end) AS run_len,
         prev_me = last_day(CAST(month_end - INTERVAL 1 MONTH AS DATE)) AND prev_state <> state AS changed
  FROM isl
),
cur AS (
  SELECT tg.cust_id, tg.t0, r.state, r.tier, r.run_len
  FROM tgrid tg JOIN runs r ON r.cust_id = tg.cust_id AND r.month_end < tg.t0
  QUALIFY row_number() OVER (PARTITION BY tg.cust_id, tg.t0 ORDER BY r.month_end DESC) = 1
),
chg AS (
  SELECT tg.cust_id, tg.t0, count(*) FILTER (WHERE r.changed) AS transitions
  FROM tgrid tg JOIN runs r
    ON r.cust_id = tg.cust_id AND r.month_end < tg.t0
   AND r.month_end >= last_day(CAST(tg.t0 - INTERVAL 12 MONTH AS DATE))
  GROUP BY ALL
),
feat AS (
  SELECT tg.cust_id, tg.t0, coalesce(c.state, 'ENROLLED') AS state, coalesce(c.run_len, 0) AS run_months,
         coalesce(h.transitions, 0) AS transitions_13m,
         CASE WHEN c.tier IN ('PREMIUM', 'ELITE') THEN 'UPPER' ELSE 'BASE' END AS tier_group
  FROM tgrid tg LEFT JOIN cur c USING (cust_id, t0) LEFT JOIN chg h USING (cust_id, t0)
)
SELECT f.cust_id, f.t0, f.state, CAST(f.run_months AS INTEGER) AS run_months,
       CAST(30 * f.run_months AS INTEGER) AS days_in_state, CAST(f.transitions_13m AS INTEGER) AS transitions_13m,
       f.transitions_13m / 13.0 AS velocity, coalesce(pn.prob, 0.0) AS p_next, coalesce(pl.prob, 0.0) AS p_lapse
FROM feat f
LEFT JOIN probs pn ON pn.tier_group = f.tier_group AND pn.from_state = f.state
  AND pn.to_state = CASE f.state WHEN 'ENROLLED' THEN 'ACTIVE' WHEN 'ACTIVE' THEN 'REDEEMABLE'
                                 WHEN 'REDEEMABLE' THEN 'REDEEMED_ONCE' WHEN 'REDEEMED_ONCE' THEN 'REPEAT'
                                 WHEN 'REPEAT' THEN 'REPEAT' WHEN 'LAPSED' THEN 'REDEEMED_ONCE' END
LEFT JOIN probs pl ON pl.tier_group = f.tier_group AND pl.from_state = f.state AND pl.to_state = 'LAPSED'
"""


def funnel_history_features_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + FUNNEL_SQL_BODY.rstrip() + FUNNEL_HISTORY_TAIL
