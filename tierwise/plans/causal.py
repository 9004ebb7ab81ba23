"""Incrementality of redeeming: naive and matched effects, resampling tests, uplift checks.

The analysis population is the panel at one cut-off (``params.analysis_t0``):
treated = redeems in the next 12 months (y >= 1), outcome = spend in the next 6
months. A stand-in propensity e = md5(cust_id|e) drives the matching until a
cross-fitted model replaces it (see ``models.crossfit_propensity``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.columns import safe_div, stars
from tierwise.functions.hashing import hash_unit
from tierwise.operators.matching import common_support, nearest_match
from tierwise.operators.quantiles import exact_percentiles
from tierwise.operators.ranking import ntile_from_rank, rank_within
from tierwise.plans import features as fe
from tierwise.plans import scores
from tierwise.plans.context import Workspace, job

KEY = fe.KEY
COVARIATES = ("recency_days", "frequency", "monetary", "stock", "redeem_count", "tenure_months")
BOOTSTRAP_DRAWS = 1000
PERMUTATION_DRAWS = 5000


def analysis_rows(ws: Workspace) -> DataFrame:
    """Panel rows at the analysis cut-off with treatment, outcome, covariates and groupings."""
    t0 = ws.params.analysis_t0

    def build():
        g = ws.grid().where(F.col("t0") == F.lit(t0)).select(*KEY)
        parts = [
            fe.redemption_label(ws).select(*KEY, "y"),
            fe.cascade_targets(ws).select(*KEY, "spend_6m"),
            fe.rfm_features(ws).select(*KEY, "recency_days", "frequency", "monetary"),
            fe.points_features(ws).select(*KEY, "stock", "redeem_count"),
            fe.profile_as_of_t0(ws).select(*KEY, "tenure_months"),
            fe.spend_quintiles(ws).select(*KEY, "q_monetary"),
            fe.channel_features(ws).select(*KEY, "dominant_store"),
        ]
        d = g
        for p in parts:
            d = d.join(p.where(F.col("t0") == F.lit(t0)), KEY)
        return d.select(
            "*",
            (F.col("y") >= 1).alias("treated"),
            F.col("spend_6m").alias("outcome"),
            scores.h_cust("e").alias("e"),
        )

    return ws.stage("analysis_rows", build)


@job
def naive_redeemer_lift(ws: Workspace) -> DataFrame:
    """Raw six-month spend difference between redeemers and the rest, and its relative lift."""
    d = analysis_rows(ws)
    g = d.agg(
        F.count_if("treated").alias("n_treated"),
        F.count_if(~F.col("treated")).alias("n_control"),
        F.avg(F.when(F.col("treated"), F.col("outcome"))).alias("mean_treated"),
        F.avg(F.when(~F.col("treated"), F.col("outcome"))).alias("mean_control"),
    )
    diff = F.col("mean_treated") - F.col("mean_control")
    return g.select("*", diff.alias("diff"), safe_div(100.0 * diff, F.col("mean_control")).alias("lift_pct"))


def matched_pairs(ws: Workspace, within_quintile: bool = False) -> DataFrame:
    """Treated rows with their nearest control on e (caliper, with replacement, ties by smaller id)."""
    name = "matched_pairs_q" if within_quintile else "matched_pairs"

    def build():
        d = common_support(analysis_rows(ws), "e", "treated")
        t = d.where(F.col("treated"))
        c = d.where(~F.col("treated"))
        strata = ["q_monetary"] if within_quintile else []
        pairs = nearest_match(t, c, "e", ws.params.caliper, strata=strata, carry=["outcome", *COVARIATES])
        return pairs.withColumn("diff", F.col("outcome") - F.col("c_outcome"))

    return ws.stage(name, build)


def _att_stats(df: DataFrame, keys=()):
    n = F.count(F.lit(1))
    return df.groupBy(*keys).agg(
        n.alias("pairs"),
        F.avg("diff").alias("att"),
        F.avg("c_outcome").alias("mean_control"),
        F.stddev_samp("diff").alias("_sd"),
    )


@job
def matched_att(ws: Workspace) -> DataFrame:
    """ATT of redeeming on six-month spend by caliper matching, with lift, Cohen's d and t."""
    pairs = matched_pairs(ws)
    nt = analysis_rows(ws).agg(F.count_if("treated").alias("n_treated"))
    s = _att_stats(pairs).crossJoin(nt)
    ok = F.col("pairs") >= 2
    return s.select(
        "n_treated",
        F.col("pairs").alias("n_matched"),
        F.when(ok, F.col("att")).alias("att"),
        F.when(ok, F.col("mean_control")).alias("mean_control"),
        F.when(ok, safe_div(100.0 * F.col("att"), F.col("mean_control"))).alias("lift_pct"),
        F.when(ok, safe_div(F.col("att"), F.col("_sd"))).alias("cohens_d"),
        F.when(ok, safe_div(F.col("att"), F.col("_sd") / F.sqrt(F.col("pairs")))).alias("t_stat"),
    )


def _h8(text):
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


@job
def matched_effect_tests(ws: Workspace) -> DataFrame:
    """Bootstrap 95 % interval, Wilcoxon signed-rank z and sign-flip permutation p of the matched effect."""
    pairs = matched_pairs(ws).select("cust_id", "diff")
    numbered = rank_within(pairs.withColumn("_g", F.lit(1)), ["_g"], [F.col("cust_id").asc()], rank_col="i",
                           size_col="n").select("i", "n", "diff")
    # bootstrap: draw j of replicate b picks pair (md5(b|j) mod n) + 1
    draws = numbered.select("n", F.col("i").alias("j")).withColumn(
        "b", F.explode(F.sequence(F.lit(1), F.lit(BOOTSTRAP_DRAWS)))
    ).select("b", (F.pmod(_h8(F.concat_ws("|", F.col("b"), F.col("j"))), F.col("n")) + 1).alias("i"))
    boot = draws.join(numbered, "i").groupBy("b").agg(F.avg("diff").alias("m"))
    ci = exact_percentiles(boot, "m", [0.025, 0.975]).groupBy().agg(
        F.max(F.when(F.col("p") == 0.025, F.col("m"))).alias("ci_low"),
        F.max(F.when(F.col("p") == 0.975, F.col("m"))).alias("ci_high"),
    )
    # Wilcoxon signed-rank: average ranks of |diff| over non-zero diffs, tie-corrected variance
    nz = numbered.where(F.col("diff") != 0).select("i", "diff", F.abs("diff").alias("a"))
    rk = rank_within(nz.withColumn("_g", F.lit(1)), ["_g"], [F.col("a").asc(), F.col("i").asc()], rank_col="_r")
    ties = rk.groupBy("a").agg(F.avg("_r").alias("ar"), F.count(F.lit(1)).alias("t"),
                               F.count_if(F.col("diff") > 0).alias("pos"))
    w = ties.agg(
        F.sum(F.col("ar") * F.col("pos")).alias("w_plus"),
        F.sum("t").alias("_m"),
        F.sum(F.col("t") * (F.col("t") * F.col("t") - 1)).alias("_tc"),
    )
    mean_w = F.col("_m") * (F.col("_m") + 1) / 4.0
    var_w = (F.col("_m") * (F.col("_m") + 1) * (2 * F.col("_m") + 1) - 0.5 * F.col("_tc")) / 24.0
    wz = w.select(F.coalesce("w_plus", F.lit(0.0)).alias("w_plus"),
                  F.when(var_w > 0, (F.col("w_plus") - mean_w) / F.sqrt(var_w)).alias("z"))
    # sign-flip permutation: sign of pair i in draw b from the parity of md5(b|i)'s first hex digit
    obs = numbered.agg(F.avg("diff").alias("_obs"))
    sign = F.when(F.pmod(F.conv(F.substring(F.md5(F.concat_ws("|", F.col("b"), F.col("i"))), 1, 1), 16, 10).cast("int"), 2) == 0, 1.0).otherwise(-1.0)
    perm = numbered.withColumn("b", F.explode(F.sequence(F.lit(1), F.lit(PERMUTATION_DRAWS)))).groupBy("b").agg(
        F.avg(sign * F.col("diff")).alias("m")
    )
    pp = perm.crossJoin(F.broadcast(obs)).agg(
        ((1 + F.count_if(F.abs("m") >= F.abs("_obs") - 1e-12)) / (PERMUTATION_DRAWS + 1.0)).alias("p_perm")
    )
    return ci.crossJoin(wz).crossJoin(pp).select("ci_low", "ci_high", "w_plus", "z", "p_perm")


def _quintiles(spark):
    return spark.range(1, 6).select(F.col("id").cast("int").alias("quintile"))


@job
def att_by_spend_quintile(ws: Workspace) -> DataFrame:
    """Matched effect within each quintile of pre-period spend (null under ten pairs)."""
    s = _att_stats(matched_pairs(ws), ["q_monetary"]).withColumnRenamed("q_monetary", "quintile")
    d = _quintiles(ws.spark).join(s, "quintile", "left")
    ok = F.coalesce(F.col("pairs"), F.lit(0)) >= 10
    t = safe_div(F.col("att"), F.col("_sd") / F.sqrt(F.col("pairs")))
    return d.select(
        "quintile",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.when(ok, F.col("att")).alias("att"),
        F.when(ok, safe_div(100.0 * F.col("att"), F.col("mean_control"))).alias("lift_pct"),
        F.when(ok, t).alias("t_stat"),
        F.when(ok, stars(t)).alias("stars"),
    )


@job
def att_by_retailer(ws: Workspace) -> DataFrame:
    """Matched effect per dominant store of the treated customer."""
    return _att_stats(matched_pairs(ws), ["dominant_store"]).select("dominant_store", "pairs", "att", "mean_control")


@job
def covariate_balance(ws: Workspace) -> DataFrame:
    """Standardised mean differences of pre-period covariates before and after matching."""
    d = analysis_rows(ws)
    pairs = matched_pairs(ws)
    rows = []
    for c in COVARIATES:
        x = F.col(c).cast("double")
        before = d.agg(
            F.avg(F.when(F.col("treated"), x)).alias("mt"), F.avg(F.when(~F.col("treated"), x)).alias("mc"),
            F.var_samp(F.when(F.col("treated"), x)).alias("vt"), F.var_samp(F.when(~F.col("treated"), x)).alias("vc"),
        )
        after = pairs.agg(
            F.avg(x).alias("amt"), F.avg(F.col("c_" + c).cast("double")).alias("amc"),
            F.var_pop(x).alias("avt"), F.var_pop(F.col("c_" + c).cast("double")).alias("avc"),
        )
        den_b = F.sqrt((F.col("vt") + F.col("vc")) / 2)
        den_a = F.sqrt((F.col("avt") + F.col("avc")) / 2)
        rows.append(before.crossJoin(after).select(
            F.lit(c).alias("covariate"),
            safe_div(F.col("mt") - F.col("mc"), den_b).alias("smd_before"),
            safe_div(F.col("amt") - F.col("amc"), den_a).alias("smd_after"),
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("balanced", F.abs("smd_after") <= 0.1)


def _deciles(df: DataFrame, order) -> DataFrame:
    r = rank_within(df.withColumn("_g", F.lit(1)), ["_g"], order, rank_col="_r", size_col="_n")
    return r.withColumn("decile", ntile_from_rank(F.col("_r"), F.col("_n"), 10)).drop("_g", "_r", "_n")


@job
def uplift_deciles(ws: Workspace) -> DataFrame:
    """Qini-style check: treated minus control outcome over the top d deciles of predicted uplift."""
    d = analysis_rows(ws).select("cust_id", "treated", "outcome", scores.h_cust("u").alias("u"))
    dec = _deciles(d, [F.col("u").desc(), F.col("cust_id").asc()])
    g = dec.groupBy("decile").agg(
        F.count_if("treated").alias("_nt"), F.count_if(~F.col("treated")).alias("_nc"),
        F.sum(F.when(F.col("treated"), F.col("outcome")).otherwise(0.0)).alias("_st"),
        F.sum(F.when(~F.col("treated"), F.col("outcome")).otherwise(0.0)).alias("_sc"),
    )
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)  # ten rows
    c = g.select("decile", *[F.sum(x).over(w).alias(x) for x in ("_nt", "_nc", "_st", "_sc")])
    return c.select(
        "decile", F.col("_nt").alias("n_treated"), F.col("_nc").alias("n_control"),
        F.when((F.col("_nt") > 0) & (F.col("_nc") > 0), F.col("_st") / F.col("_nt") - F.col("_sc") / F.col("_nc")).alias(
            "uplift"
        ),
    )


@job
def incremental_revenue_split(ws: Workspace) -> DataFrame:
    """Treated spend split into a base part (stand-in mu0) and an incremental remainder, per store."""
    d = analysis_rows(ws).where(F.col("treated")).withColumn("mu0", F.col("outcome") * scores.h_cust("m"))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("outcome").alias("revenue"), F.sum("mu0").alias("base"),
            F.sum(F.col("outcome") - F.col("mu0")).alias("incremental")]
    g = d.groupBy("dominant_store").agg(*aggs).unionByName(d.agg(*aggs).withColumn("dominant_store", F.lit("ALL")))
    return g.withColumn("incremental_pct", safe_div(100.0 * F.col("incremental"), F.col("revenue")))


@job
def expected_value_deciles(ws: Workspace) -> DataFrame:
    """EV = propensity x uplift per customer; deciles of EV with mean observed outcome and treated share."""
    d = analysis_rows(ws).select(
        "cust_id", "treated", "outcome",
        (scores.h_cust("p") * (F.lit(2.0) * scores.h_cust("u") - 0.5)).alias("ev"),
    )
    dec = _deciles(d, [F.col("ev").desc(), F.col("cust_id").asc()])
    return dec.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ev").alias("mean_ev"), F.min("ev").alias("min_ev"),
        F.max("ev").alias("max_ev"), F.avg("outcome").alias("mean_outcome"),
        F.avg(F.col("treated").cast("double")).alias("treated_share"),
    )


@job
def existing_method_lift(ws: Workspace) -> DataFrame:
    """Current programme method: redeemers vs customers able to redeem (>= 1000 points) by spend quintile,
    after survivorship and P99 outlier filters, with pooled-variance t-tests."""
    d = analysis_rows(ws)
    d = d.where(F.col("treated") | (F.col("stock") >= ws.params.redeemable_points))
    d = d.where((F.col("outcome") > 0) & (F.col("monetary") > 0))
    q_out = exact_percentiles(d, "outcome", [0.99]).select(F.col("outcome").alias("_po"))
    q_mon = exact_percentiles(d, "monetary", [0.99]).select(F.col("monetary").alias("_pm"))
    d = d.crossJoin(F.broadcast(q_out)).crossJoin(F.broadcast(q_mon)).where(
        (F.col("outcome") <= F.col("_po")) & (F.col("monetary") <= F.col("_pm"))
    )
    aggs = [
        F.count_if("treated").alias("n_redeemer"),
        F.count_if(~F.col("treated")).alias("n_potential"),
        F.avg(F.when(F.col("treated"), F.col("outcome"))).alias("mean_redeemer"),
        F.avg(F.when(~F.col("treated"), F.col("outcome"))).alias("mean_potential"),
        F.var_samp(F.when(F.col("treated"), F.col("outcome"))).alias("_vr"),
        F.var_samp(F.when(~F.col("treated"), F.col("outcome"))).alias("_vp"),
        F.sum(F.when(F.col("treated"), F.col("outcome")).otherwise(0.0)).alias("_wr"),
    ]
    per = _quintiles(ws.spark).join(d.groupBy(F.col("q_monetary").alias("quintile")).agg(*aggs), "quintile", "left")
    per = per.withColumn("quintile", F.col("quintile").cast("string")).fillna(0, ["n_redeemer", "n_potential", "_wr"])
    allr = d.agg(*aggs).withColumn("quintile", F.lit("ALL"))
    g = per.unionByName(allr)
    nr, np_ = F.col("n_redeemer"), F.col("n_potential")
    sp2 = ((nr - 1) * F.col("_vr") + (np_ - 1) * F.col("_vp")) / (nr + np_ - 2)
    t = safe_div(F.col("mean_redeemer") - F.col("mean_potential"), F.sqrt(sp2 * (1.0 / nr + 1.0 / np_)))
    lift = 100.0 * (safe_div(F.col("mean_redeemer"), F.col("mean_potential")) - 1)
    g = g.select("quintile", "n_redeemer", "n_potential", "mean_redeemer", "mean_potential", lift.alias("lift_pct"),
                 t.alias("t"), "_wr")
    wl = g.where(F.col("quintile") != "ALL").agg(
        safe_div(F.sum(F.col("lift_pct") * F.col("_wr")), F.sum(F.when(F.col("lift_pct").isNotNull(), F.col("_wr")))).alias(
            "_wl"
        )
    )
    return g.crossJoin(wl).select(
        "quintile", "n_redeemer", "n_potential", "mean_redeemer", "mean_potential", "lift_pct", "t",
        F.when(F.col("quintile") == "ALL", F.col("_wl")).alias("weighted_lift_pct"),
    )


@job
def within_quintile_matched_lift(ws: Workspace) -> DataFrame:
    """Matched lift with controls from the treated row's spend quintile, against the existing method."""
    s = _att_stats(matched_pairs(ws, within_quintile=True), ["q_monetary"]).withColumnRenamed("q_monetary", "quintile")
    ex = existing_method_lift(ws).where(F.col("quintile") != "ALL").select(
        F.col("quintile").try_cast("int").alias("quintile"), F.col("lift_pct").alias("existing_lift_pct")
    )
    d = _quintiles(ws.spark).join(s, "quintile", "left").join(ex, "quintile", "left")
    lift = safe_div(100.0 * F.col("att"), F.col("mean_control"))
    return d.select(
        "quintile", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "att", lift.alias("lift_pct"),
        "existing_lift_pct", (lift - F.col("existing_lift_pct")).alias("difference_pp"),
    )


# Reference SQL (DuckDB dialect) of the naive lift and the caliper-matched ATT with default
# parameters; the matching is stated as a brute-force scan of every treated x control pair.
_ANALYSIS_TAIL = """,
ana AS (
  SELECT g.cust_id, r.post_redemptions > 0 AS treated, p.spend_6m AS outcome,
         CAST('0x' || substr(md5(g.cust_id || '|e'), 1, 8) AS BIGINT) / 4294967296.0 AS e
  FROM grid g JOIN post_red r USING (cust_id, t0) JOIN post_pur p USING (cust_id, t0)
  WHERE g.t0 = DATE '2024-03-01'
)"""

NAIVE_LIFT_TAIL = _ANALYSIS_TAIL + """
SELECT count(*) FILTER (WHERE treated) AS n_treated, count(*) FILTER (WHERE NOT treated) AS n_control,
       avg(outcome) FILTER (WHERE treated) AS mean_treated, avg(outcome) FILTER (WHERE NOT treated) AS mean_control,
       avg(outcome) FILTER (WHERE treated) - avg(outcome) FILTER (WHERE NOT treated) AS diff,
       CASE WHEN avg(outcome) FILTER (WHERE NOT treated) <> 0
            THEN 100.0 * (avg(outcome) FILTER (WHERE treated) - avg(outcome) FILTER (WHERE NOT treated))
                 / avg(outcome) FILTER (WHERE NOT treated) END AS lift_pct
FROM ana
"""

MATCHED_ATT_TAIL = _ANALYSIS_TAIL + """,
support AS (
  SELECT greatest(min(e) FILTER (WHERE treated), min(e) FILTER (WHERE NOT treated)) AS lo,
         least(max(e) FILTER (WHERE treated), max(e) FILTER (WHERE NOT treated)) AS hi
  FROM ana
),
inside AS (SELECT ana.* FROM ana, support WHERE e BETWEEN lo AND hi),
pairs AS (
  SELECT t.cust_id, t.outcome AS y1, c.outcome AS y0, abs(t.e - c.e) AS dist
  FROM inside t JOIN inside c ON t.treated AND NOT c.treated
  QUALIFY row_number() OVER (PARTITION BY t.cust_id ORDER BY abs(t.e - c.e), c.cust_id) = 1
),
matched AS (SELECT y1 - y0 AS diff, y0 FROM pairs WHERE dist <= 0.05),
s AS (SELECT count(*) AS n, avg(diff) AS att, avg(y0) AS mc, stddev_samp(diff) AS sd FROM matched)
SELECT (SELECT count(*) FROM ana WHERE treated) AS n_treated, n AS n_matched,
       CASE WHEN n >= 2 THEN att END AS att,
       CASE WHEN n >= 2 THEN mc END AS mean_control,
       CASE WHEN n >= 2 AND mc <> 0 THEN 100.0 * att / mc END AS lift_pct,
       CASE WHEN n >= 2 AND sd <> 0 THEN att / sd END AS cohens_d,
       CASE WHEN n >= 2 AND sd <> 0 THEN att / (sd / sqrt(n)) END AS t_stat
FROM s
"""


def naive_redeemer_lift_sql() -> str:
    from tierwise.plans.features import LABELS_SQL_BODY
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + LABELS_SQL_BODY.rstrip() + NAIVE_LIFT_TAIL


def matched_att_sql() -> str:
    from tierwise.plans.features import LABELS_SQL_BODY
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + LABELS_SQL_BODY.rstrip() + MATCHED_ATT_TAIL
