"""Marketing's campaigns: contact files loaded into the tracking table, and the return of each campaign."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.columns import is_unreturned, is_valid_purchase, safe_div
from tierwise.plans import feedback, ledger
from tierwise.plans.context import Workspace, job
from tierwise.sources.storage import pinned

UPLOAD = ("cust_id", "exec_date", "action", "channel", "campaign_id")
EXECUTED = {"exec_date": "date", "exec_campaign_id": "string", "exec_action": "string", "exec_channel": "string"}
REJECTED, UNKNOWN, HOLDOUT, APPLIED, SUPERSEDED = "REJECTED", "UNKNOWN", "HOLDOUT", "APPLIED", "SUPERSEDED"


def read_contact_file(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an uploaded contact file (comma-separated, with a header) as text, plus `broken`.

    Quotes, commas, line breaks and outer spaces inside values survive; an empty value is null. A line
    with too many or too few values is kept whole in `broken`. A file with line breaks inside values
    can't be cut, so each file is read by one task.
    """
    schema = ", ".join(f"{c} string" for c in UPLOAD) + ", broken string"
    lines = spark.read.csv(
        path, schema=schema, header=True, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False, columnNameOfCorruptRecord="broken",
    )
    return lines.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in UPLOAD], "broken")


def judged_lines(lines: DataFrame, tracking: DataFrame) -> DataFrame:
    """Each distinct line with its number of copies and what becomes of it: the first outcome that fits.

    REJECTED: broken, without a customer, or with a date that isn't yyyy-MM-dd. UNKNOWN: the customer isn't
    tracked. HOLDOUT: the customer must not be contacted. Of a customer's remaining lines that with the
    earliest date, then smallest campaign, action and channel (nulls last) is APPLIED, the others are SUPERSEDED.
    """
    day = F.when(F.col("exec_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("exec_date", "yyyy-MM-dd"))
    bad = F.col("cust_id").isNull() | F.col("broken").isNotNull() | (F.col("exec_date").isNotNull() & day.isNull())
    distinct = lines.groupBy(*UPLOAD, "broken").agg(F.count(F.lit(1)).alias("lines"))
    distinct = distinct.select("cust_id", day.alias("exec_date"), "action", "channel", "campaign_id", "lines", bad.alias("_bad"))
    held = tracking.select(F.col("cust_id").alias("_tracked"), "control_flag")
    d = distinct.join(held, (F.col("cust_id") == F.col("_tracked")) & ~F.col("_bad"), "left")
    outcome = F.when(F.col("_bad"), REJECTED).when(F.col("_tracked").isNull(), UNKNOWN).when(F.col("control_flag"), HOLDOUT)
    d = d.withColumn("outcome", outcome)
    order = [part for c in ("exec_date", "campaign_id", "action", "channel") for part in (F.col(c).isNull(), F.col(c))]
    best = d.where("outcome is null").groupBy("cust_id").agg(F.min(F.struct(*[o.alias(f"_{i}") for i, o in enumerate(order)])).alias("_best"))
    mine = F.struct(*[o.alias(f"_{i}") for i, o in enumerate(order)]).eqNullSafe(F.col("_best"))
    d = d.join(best, "cust_id", "left").withColumn("outcome", F.coalesce("outcome", F.when(mine, APPLIED).otherwise(SUPERSEDED)))
    return d.select(*UPLOAD, "lines", "outcome")


def with_contacts(tracking: DataFrame, judged: DataFrame) -> DataFrame:
    """`tracking` after the applied lines; a null action or channel is the recommended one. Rows that are
    executed already stay as they are, so loading a file again changes nothing."""
    for name, kind in EXECUTED.items():
        if name not in tracking.columns:
            tracking = tracking.withColumn(name, F.lit(None).cast(kind))
    applied = judged.where(F.col("outcome") == APPLIED).select("cust_id", F.struct("exec_date", "campaign_id", "action", "channel").alias("_line"))
    d = tracking.join(applied, "cust_id", "left")
    hit = F.col("_line").isNotNull() & ~F.col("exec_flag")
    new = {
        "exec_date": F.col("_line.exec_date"), "exec_campaign_id": F.col("_line.campaign_id"),
        "exec_action": F.coalesce("_line.action", "rec_action"), "exec_channel": F.coalesce("_line.channel", "rec_channel"),
    }
    changed = {c: F.when(hit, value).otherwise(F.col(c)) for c, value in new.items()}
    return d.withColumns({**changed, "exec_flag": F.col("exec_flag") | hit}).select(*tracking.columns)


@job
def contact_upload(ws: Workspace, path: str, month: dt.date | None = None, tracking: DataFrame | None = None) -> DataFrame:
    """What becomes of each line of the contact file at `path`, for the month's tracking rows."""
    rows = feedback.tracking_load(ws, month) if tracking is None else tracking
    return judged_lines(read_contact_file(ws.spark, path), rows)


def load_contact_file(ws: Workspace, path: str, tracking_path: str, quarantine_path: str, month: dt.date | None = None) -> DataFrame:
    """Register the contact file at `path` in the tracking table, write rejected lines to `quarantine_path`
    (by scoring month; a rerun replaces its own month's) and return the report of all lines."""
    m = month or ws.params.scoring_month
    tracking = ws.spark.read.parquet(tracking_path).where(F.col("scoring_month") == F.lit(m))
    lines = read_contact_file(ws.spark, path)
    report = pinned(judged_lines(lines, tracking))
    feedback.replace_months(with_contacts(tracking, report), tracking_path)
    feedback.replace_months(report.where(F.col("outcome") == REJECTED).withColumn("scoring_month", F.lit(m)), quarantine_path)
    return report


@job
def campaign_scorecard(ws: Workspace, window: int = 6) -> DataFrame:
    """Contacts, cost, redemption and revenue of every campaign against the holdout of its scoring month.

    Outcomes of all scoring months come from one pass: monthly totals of each customer go to the scoring months
    whose window holds them. A customer contacted by several campaigns counts in each. Outcomes are null while
    the window is open.
    """
    p = ws.params
    contacts = ws.source("campaign_exec").distinct()
    months = ws.source("campaign_exec").select("scoring_month").distinct()
    loaded = ws.source("member_snapshot").where(F.col("cust_id").isNotNull())
    ids = loaded.select("cust_id", F.date_add("partition_date", 1).alias("scoring_month")).distinct()
    groups = feedback.recommended(ids.join(F.broadcast(months), "scoring_month", "left_semi"), p.holdout_pct)
    groups = groups.where(F.col("group").isin("CONTROL", "TREATMENT")).select(*feedback.TRACK_KEY, "group")

    def totals(events: DataFrame, day: str, value: Column, name: str) -> DataFrame:
        by_month = events.groupBy("cust_id", F.trunc(day, "month").alias("month")).agg(F.sum(value).alias(name))
        reached = F.sequence(F.add_months("month", 1 - window), F.col("month"), F.expr("interval 1 month"))
        sent = by_month.withColumn("scoring_month", F.explode(reached)).join(F.broadcast(months), "scoring_month", "left_semi")
        return sent.groupBy(*feedback.TRACK_KEY).agg(F.sum(name).alias(name))

    redeemed = totals(ledger.redemptions(ws).where(is_unreturned()), "redemption_date", F.lit(1), "_n")
    revenue = totals(ledger.purchases(ws).where(is_valid_purchase()), "tran_date", F.col("tran_amt"), "_revenue")
    known = groups.join(redeemed, feedback.TRACK_KEY, "left").join(revenue, feedback.TRACK_KEY, "left")
    known = known.select(*feedback.TRACK_KEY, "group", F.when(F.col("_n") > 0, 1.0).otherwise(0.0).alias("_redeemed"), F.coalesce("_revenue", F.lit(0.0)).alias("_revenue"))
    control = known.where("group = 'CONTROL'").groupBy("scoring_month").agg(F.avg("_redeemed").alias("control_rate"), F.avg("_revenue").alias("control_revenue"))

    key = ["campaign_id", "scoring_month"]
    spent = contacts.groupBy(*key).agg(F.count(F.lit(1)).alias("contacts"), F.coalesce(F.sum("unit_cost"), F.lit(0.0)).alias("cost"))
    reached = contacts.select(*key, "cust_id").distinct().join(known.where("group = 'TREATMENT'"), feedback.TRACK_KEY, "left")
    reached = reached.groupBy(*key).agg(
        F.count("group").alias("customers"), F.count_if(F.col("group").isNull()).alias("off_list"),
        F.avg("_redeemed").alias("redeem_rate"), F.avg("_revenue").alias("mean_revenue"),
    )
    d = spent.join(reached, key).join(F.broadcast(control), "scoring_month", "left")
    incremental = F.col("customers") * (F.col("mean_revenue") - F.col("control_revenue"))
    outcomes = {
        "redeem_rate": F.col("redeem_rate"), "mean_revenue": F.col("mean_revenue"), "control_rate": F.col("control_rate"),
        "control_revenue": F.col("control_revenue"), "lift_pp": 100.0 * (F.col("redeem_rate") - F.col("control_rate")),
        "incremental": incremental, "roi": safe_div(incremental - F.col("cost"), F.col("cost")),
    }
    closed = F.add_months("scoring_month", window) <= F.lit(p.as_of)
    return d.select(*key, "contacts", "cost", "customers", "off_list", *[F.when(closed, value).alias(c) for c, value in outcomes.items()])


# Reference SQL (DuckDB dialect) of campaign_scorecard with default parameters.
CAMPAIGN_SCORECARD_TAIL = """,
contacts AS (SELECT DISTINCT * FROM campaign_exec),
ids AS (
  SELECT DISTINCT cust_id, scoring_month, cust_id || '|' || strftime(scoring_month, '%Y-%m-%d') AS k
  FROM member_snapshot JOIN (SELECT DISTINCT scoring_month FROM campaign_exec) ON partition_date + 1 = scoring_month
),
groups AS (
  SELECT cust_id, scoring_month,
         CASE WHEN 2.0 * CAST('0x' || substr(md5(k || '|u'), 1, 8) AS BIGINT) / 4294967296.0 - 0.5 <= 0 THEN 'EXCLUDED'
              WHEN CAST('0x' || substr(md5(k), 1, 15) AS BIGINT) % 100 < 10 THEN 'CONTROL' ELSE 'TREATMENT' END AS arm
  FROM ids
),
known AS (
  SELECT g.*,
         (SELECT count(*) FROM redemptions r WHERE r.cust_id = g.cust_id AND r.return_flag = false
            AND r.redemption_date >= g.scoring_month AND r.redemption_date < CAST(g.scoring_month + INTERVAL 6 MONTH AS DATE)) > 0 AS redeemed,
         (SELECT coalesce(sum(tran_amt), 0.0) FROM purchases p WHERE p.cust_id = g.cust_id AND p.tran_type = 'COMPRA'
            AND p.tran_amt > 0 AND p.tran_valid_flg = 1 AND p.tran_date >= g.scoring_month
            AND p.tran_date < CAST(g.scoring_month + INTERVAL 6 MONTH AS DATE)) AS revenue
  FROM groups g WHERE arm <> 'EXCLUDED'
),
control AS (
  SELECT scoring_month, avg(CAST(redeemed AS INTEGER)) AS control_rate, avg(revenue) AS control_revenue
  FROM known WHERE arm = 'CONTROL' GROUP BY scoring_month
),
spent AS (SELECT campaign_id, scoring_month, count(*) AS contacts, coalesce(sum(unit_cost), 0.0) AS cost FROM contacts GROUP BY ALL),
reached AS (
  SELECT c.campaign_id, c.scoring_month, count(k.arm) AS customers, count(*) - count(k.arm) AS off_list,
         avg(CAST(k.redeemed AS INTEGER)) AS redeem_rate, avg(k.revenue) AS mean_revenue
  FROM (SELECT DISTINCT campaign_id, scoring_month, cust_id FROM contacts) c
  LEFT JOIN known k ON k.cust_id = c.cust_id AND k.scoring_month = c.scoring_month AND k.arm = 'TREATMENT'
  GROUP BY ALL
),
d AS (
  SELECT *, customers * (mean_revenue - control_revenue) AS gain,
         CAST(scoring_month + INTERVAL 6 MONTH AS DATE) <= DATE '2026-04-01' AS closed
  FROM spent JOIN reached USING (campaign_id, scoring_month) LEFT JOIN control USING (scoring_month)
)
SELECT campaign_id, scoring_month, contacts, cost, customers, off_list,
       CASE WHEN closed THEN redeem_rate END AS redeem_rate, CASE WHEN closed THEN mean_revenue END AS mean_revenue,
       CASE WHEN closed THEN control_rate END AS control_rate, CASE WHEN closed THEN control_revenue END AS control_revenue,
       CASE WHEN closed THEN 100.0 * (redeem_rate - control_rate) END AS lift_pp, CASE WHEN closed THEN gain END AS incremental,
       CASE WHEN closed AND cost <> 0 THEN (gain - cost) / cost END AS roi
FROM d
"""


def campaign_scorecard_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + CAMPAIGN_SCORECARD_TAIL
