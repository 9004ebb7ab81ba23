"""Feature and label groups of the customer x cut-off panel.

Windows are expressed without range joins:

* past 12 months ``[t0 - 12m, t0)``: each monthly roll-up row is sent to the <= 12
  cut-offs whose window holds it (``t0`` in month+1 .. month+12), then summed per
  (customer, t0) -- one hash aggregation, map-side combined;
* forward windows ``[t0, t0 + k months)``: the same, towards month-(k-1) .. month;
* day windows (30/90 days): individual events go to the <= 4 cut-offs within 90 days;
* all history before t0: roll-ups are bucketed at the first cut-off they count for
  and carried forward with a running window over the customer's 27 cut-offs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import DOMINANT_TIE_ORDER, STATES, STORES, UPPER_TIERS
from tierwise.functions.columns import entropy_term, safe_div
from tierwise.functions.dates import month_index
from tierwise.operators.dedupe import latest_per_key
from tierwise.operators.ranking import ntile_from_rank, rank_within
from tierwise.plans import ledger
from tierwise.plans.context import Workspace, job
from tierwise.plans.funnel import monthly_funnel_states, next_state_col, transition_matrix
from tierwise.sources.storage import stored

KEY = ["cust_id", "t0"]


# ---------------------------------------------------------------- window helpers
def _to_cutoffs(df: DataFrame, month: str, lo: int, hi: int, ws: Workspace, deal: bool = True) -> DataFrame:
    """Send each row to the cut-offs t0 = month + lo .. month + hi months inside the grid.

    Rows are dealt out by customer before that, so that sums by (customer, t0) move each row once
    and not once for each cut-off. The number of parts is given, as rows multiply in them.
    Without `deal` they stay where they are, as after a join by customer.
    """
    p = ws.params
    start = F.greatest(F.add_months(F.col(month), lo), F.lit(p.first_t0))
    stop = F.least(F.add_months(F.col(month), hi), F.lit(p.last_t0))
    parts = int(ws.spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.where(start <= stop)
    return (df.repartition(parts, "cust_id") if deal else df).withColumn(
        "t0", F.explode(F.sequence(start, stop, F.expr("interval 1 month")))
    )


def _carry_forward(ws: Workspace, df: DataFrame, month: str, sums: dict[str, Column],
                   maxes: dict[str, Column] | None = None) -> DataFrame:
    """Totals over all history before each cut-off: bucket at the first t0 a row counts for
    (month + 1), then running sums / maxima over the customer's cut-offs."""
    p = ws.params
    maxes = maxes or {}
    b = df.withColumn("t0", F.greatest(F.add_months(F.col(month), 1), F.lit(p.first_t0))).where(
        F.col("t0") <= F.lit(p.last_t0)
    )
    agg = b.groupBy(*KEY).agg(
        *[e.alias(k) for k, e in sums.items()], *[e.alias(k) for k, e in maxes.items()]
    )
    grid = ws.grid().select(*KEY)
    dense = grid.join(agg, KEY, "left")
    w = Window.partitionBy("cust_id").orderBy("t0").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(
        *KEY,
        *[F.coalesce(F.sum(k).over(w), F.lit(0)).alias(k) for k in sums],
        *[F.max(k).over(w).alias(k) for k in maxes],
    )


# ---------------------------------------------------------------- purchase windows
def purchase_window(ws: Workspace) -> DataFrame:
    """All past-12-month purchase aggregates per (customer, t0) with purchases (sparse)."""

    def build():
        pm = _to_cutoffs(ledger.purchase_months(ws), "month", 1, 12, ws)
        last3 = F.col("month") >= F.add_months("t0", -3)
        prev3 = (F.col("month") >= F.add_months("t0", -6)) & ~last3
        aggs = [
            F.sum("n").alias("frequency"),
            F.sum("amt").alias("monetary"),
            F.sum("amt2").alias("amt2"),
            F.sum("pts").alias("points_earned"),
            F.max("last_date").alias("last_date"),
            F.sum(F.when(last3, F.col("amt")).otherwise(0.0)).alias("spend_last_3m"),
            F.sum(F.when(prev3, F.col("amt")).otherwise(0.0)).alias("spend_prev_3m"),
            F.sum("n_store_card").alias("n_store_card"),
            F.sum("n_debit").alias("n_debit"),
            F.size(F.array_distinct(F.flatten(F.collect_list("channels")))).alias("store_count"),
        ]
        for s in STORES:
            aggs += [F.sum(f"spend_{s.lower()}").alias(f"spend_{s.lower()}"),
                     F.sum(f"freq_{s.lower()}").alias(f"freq_{s.lower()}")]
        return pm.groupBy(*KEY).agg(*aggs)

    return ws.stage("purchase_window", build)


def earn_days(ws: Workspace) -> DataFrame:
    """Points earned in the 30 and 90 days before each cut-off (sparse)."""

    def build():
        pv = ledger.sampled_valid_purchases(ws).select(
            "cust_id", "tran_date", F.coalesce("point_amt", F.lit(0.0)).alias("pts")
        )
        p = ws.params
        start = F.greatest(F.add_months(F.trunc("tran_date", "month"), 1), F.lit(p.first_t0))
        stop = F.least(F.trunc(F.date_add("tran_date", 90), "month"), F.lit(p.last_t0))
        ex = pv.where(start <= stop).withColumn("t0", F.explode(F.sequence(start, stop, F.expr("interval 1 month"))))
        return ex.groupBy(*KEY).agg(
            F.sum(F.when(F.col("tran_date") >= F.date_sub("t0", 30), F.col("pts")).otherwise(0.0)).alias("earn_30"),
            F.sum(F.when(F.col("tran_date") >= F.date_sub("t0", 90), F.col("pts")).otherwise(0.0)).alias("earn_90"),
        )

    return ws.stage("earn_days", build)


@job
def rfm_features(ws: Workspace) -> DataFrame:
    """Recency, frequency, monetary and spend dynamics over the 12 months before each cut-off."""

    def build():
        g = ws.grid().select(*KEY)
        d = g.join(purchase_window(ws), KEY, "left").join(earn_days(ws), KEY, "left")
        freq = F.coalesce("frequency", F.lit(0)).cast("bigint")
        mon = F.coalesce("monetary", F.lit(0.0))
        n = F.col("frequency")
        var = (F.col("amt2") - F.col("monetary") * F.col("monetary") / n) / (n - 1)
        cv = F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))) / (F.col("monetary") / n))
        return d.select(
            *KEY,
            F.coalesce(F.datediff("t0", "last_date"), F.lit(999)).cast("int").alias("recency_days"),
            freq.alias("frequency"),
            (freq / 12.0).alias("frequency_monthly"),
            mon.alias("monetary"),
            F.coalesce(safe_div(F.col("monetary"), F.col("frequency")), F.lit(0.0)).alias("avg_ticket"),
            (mon / 12.0).alias("monetary_monthly"),
            F.coalesce("points_earned", F.lit(0.0)).alias("points_earned"),
            F.coalesce("earn_30", F.lit(0.0)).alias("earn_30"),
            F.coalesce("earn_90", F.lit(0.0)).alias("earn_90"),
            F.coalesce("spend_last_3m", F.lit(0.0)).alias("spend_last_3m"),
            F.coalesce("spend_prev_3m", F.lit(0.0)).alias("spend_prev_3m"),
            safe_div(F.col("spend_last_3m"), F.col("spend_prev_3m")).alias("spend_trend"),
            cv.alias("amount_cv"),
        )

    return ws.stage("rfm_features", build)


@job
def channel_features(ws: Workspace) -> DataFrame:
    """Per-store spend and frequency, store count, dominant store, entropy and payment shares."""

    def build():
        g = ws.grid().select(*KEY)
        d = g.join(purchase_window(ws), KEY, "left")
        spend = {s: F.coalesce(F.col(f"spend_{s.lower()}"), F.lit(0.0)) for s in STORES}
        cols = [*KEY]
        cols += [spend[s].alias(f"spend_{s.lower()}") for s in STORES]
        cols += [F.coalesce(F.col(f"freq_{s.lower()}"), F.lit(0)).cast("bigint").alias(f"freq_{s.lower()}") for s in STORES]
        cols.append(F.coalesce("store_count", F.lit(0)).cast("bigint").alias("store_count"))
        top = F.greatest(*spend.values())
        dom = F.when(top <= 0, F.lit("NONE"))
        for s in DOMINANT_TIE_ORDER:
            dom = dom.when(spend[s] == top, F.lit(s))
        cols.append(dom.alias("dominant_store"))
        tot = sum(spend.values(), F.lit(0.0))
        ent = sum((entropy_term(spend[s] / tot) for s in STORES), F.lit(0.0))
        cols.append(F.when(tot > 0, ent).otherwise(F.lit(0.0)).alias("entropy"))
        cols.append(safe_div(F.col("n_store_card"), F.col("frequency")).alias("pct_store_card"))
        cols.append(safe_div(F.col("n_debit"), F.col("frequency")).alias("pct_debit"))
        return d.select(*cols)

    return ws.stage("channel_features", build)


# ---------------------------------------------------------------- redemptions
def redemption_history(ws: Workspace) -> DataFrame:
    """All-history unreturned redemption totals before each cut-off (dense over the grid)."""

    def build():
        rm = ledger.redemption_months(ws)
        return _carry_forward(
            ws,
            rm,
            "month",
            {
                "redeem_count": F.sum("n"),
                "redeem_points": F.sum("pts"),
                "n_catalogue": F.sum("n_catalogue"),
                "n_giftcard": F.sum("n_giftcard"),
                "n_digital": F.sum("n_digital"),
                "n_campaign": F.sum("n_campaign"),
            },
            {"last_redemption": F.max("last_date")},
        )

    return ws.stage("redemption_history", build)


def redemption_window(ws: Workspace) -> DataFrame:
    """Unreturned redemptions in the 12 months before each cut-off (sparse)."""

    def build():
        rm = _to_cutoffs(ledger.redemption_months(ws), "month", 1, 12, ws)
        return rm.groupBy(*KEY).agg(F.sum("n").alias("redeem_count_12m"), F.sum("pts").alias("redeem_points_12m"))

    return ws.stage("redemption_window", build)


def profile_rows(ws: Workspace) -> DataFrame:
    """Snapshot row with the latest partition_date in [t0 - 2 months, t0) per (customer, t0)."""

    def build():
        snaps = ledger.of_sampled(ws, ledger.snapshots(ws))
        ex = _to_cutoffs(snaps.withColumn("_m", F.trunc("partition_date", "month")), "_m", 1, 2, ws, deal=False)
        ex = ex.where(F.col("partition_date") >= F.add_months("t0", -2))
        return latest_per_key(ex.drop("_m"), KEY, ["partition_date"])

    return ws.stage("profile_rows", build)


@job
def points_features(ws: Workspace) -> DataFrame:
    """Balance, expiry, redemption totals, redeem rate, breakage and capacity per (customer, t0)."""
    p = ws.params

    def build():
        g = ws.grid().select(*KEY)
        prof = profile_rows(ws).select(
            *KEY,
            F.col("cust_stock_point_amt").alias("_stock"),
            F.col("exp_point_current_month_amt").alias("_expc"),
            F.col("exp_point_next_month_amt").alias("_expn"),
        )
        pw = purchase_window(ws).select(*KEY, "points_earned")
        d = (
            g.join(prof, KEY, "left")
            .join(redemption_history(ws).select(*KEY, "redeem_count", "redeem_points"), KEY, "left")
            .join(redemption_window(ws), KEY, "left")
            .join(pw, KEY, "left")
            .join(earn_days(ws).select(*KEY, "earn_30"), KEY, "left")
        )
        stock = F.coalesce("_stock", F.lit(0)).cast("bigint")
        earned = F.coalesce("points_earned", F.lit(0.0))
        r12 = F.coalesce("redeem_points_12m", F.lit(0)).cast("bigint")
        to1000 = F.greatest(F.lit(p.redeemable_points) - stock, F.lit(0)).cast("bigint")
        pace = F.coalesce("earn_30", F.lit(0.0)) / 30.0
        return d.select(
            *KEY,
            stock.alias("stock"),
            F.coalesce("_expc", F.lit(0)).cast("bigint").alias("exp_current"),
            F.coalesce("_expn", F.lit(0)).cast("bigint").alias("exp_next"),
            F.coalesce("redeem_count", F.lit(0)).cast("bigint").alias("redeem_count"),
            F.coalesce("redeem_points", F.lit(0)).cast("bigint").alias("redeem_points"),
            F.coalesce("redeem_count_12m", F.lit(0)).cast("bigint").alias("redeem_count_12m"),
            r12.alias("redeem_points_12m"),
            earned.alias("earned"),
            F.when(earned == 0, F.lit(0.0)).otherwise(F.least(F.greatest(r12 / earned, F.lit(0.0)), F.lit(1.0))).alias(
                "redeem_rate"
            ),
            F.greatest(earned - r12, F.lit(0.0)).alias("breakage"),
            (stock >= p.redeemable_points).alias("above_1000"),
            to1000.alias("points_to_1000"),
            F.when(pace > 0, to1000 / pace).otherwise(F.lit(999.0)).alias("days_to_1000"),
            F.when(stock > 0, F.coalesce("_expc", F.lit(0)) / stock).alias("expiring_share"),
        )

    return ws.stage("points_features", build)


@job
def redemption_mix_features(ws: Workspace) -> DataFrame:
    """Catalogue / gift-card / digital shares, mean points and campaign response before each cut-off."""

    def build():
        h = redemption_history(ws)
        n = F.col("redeem_count")
        return h.select(
            *KEY,
            safe_div(F.col("n_catalogue"), n).alias("pct_catalogue"),
            safe_div(F.col("n_giftcard"), n).alias("pct_giftcard"),
            safe_div(F.col("n_digital"), n).alias("pct_digital"),
            safe_div(F.col("redeem_points"), n).alias("avg_points"),
            safe_div(F.col("n_campaign"), n).alias("campaign_response"),
        )

    return ws.stage("redemption_mix_features", build)


# ---------------------------------------------------------------- funnel history
@job
def funnel_history_features(ws: Workspace) -> DataFrame:
    """State at the cut-off, its run length, recent transitions and Markov probabilities."""

    def build():
        st = monthly_funnel_states(ws).select("cust_id", "month_end", "state", "tier")
        w = Window.partitionBy("cust_id").orderBy("month_end")
        mi = month_index(F.col("month_end"))
        st = st.withColumn("_mi", mi).withColumn("_prev_state", F.lag("state").over(w)).withColumn(
            "_prev_mi", F.lag("_mi").over(w)
        )
        adjacent = F.col("_prev_mi") == F.col("_mi") - 1
        # a customer's first month has no predecessor: it starts a run
        same_run = F.coalesce(adjacent & (F.col("_prev_state") == F.col("state")), F.lit(False))
        st = st.withColumn("_new_run", ~same_run).withColumn(
            "_change", F.when(adjacent & (F.col("_prev_state") != F.col("state")), 1).otherwise(0)
        )
        st = st.withColumn(
            "_run_id", F.sum(F.col("_new_run").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
        )
        wr = Window.partitionBy("cust_id", "_run_id").orderBy("month_end")
        w13 = Window.partitionBy("cust_id").orderBy("_mi").rangeBetween(-11, 0)
        st = st.select(
            "cust_id",
            F.date_add("month_end", 1).alias("t0"),
            "state",
            "tier",
            F.row_number().over(wr).alias("run_months"),
            F.sum("_change").over(w13).alias("transitions_13m"),
        )
        g = ws.grid().select(*KEY)
        d = g.join(st, KEY, "left")
        state = F.coalesce("state", F.lit("ENROLLED"))
        group = F.when(F.col("tier").isin(*UPPER_TIERS), "UPPER").otherwise("BASE")
        d = d.select(
            *KEY,
            state.alias("state"),
            group.alias("tier_group"),
            F.coalesce("run_months", F.lit(0)).cast("int").alias("run_months"),
            F.coalesce("transitions_13m", F.lit(0)).cast("int").alias("transitions_13m"),
        )
        # the stored (rounded) matrix value is the probability used downstream
        m = transition_matrix(ws).select("tier_group", "from_state", "to_state", "prob")
        wide = m.groupBy("tier_group", "from_state").agg(
            F.map_from_entries(F.collect_list(F.struct("to_state", "prob"))).alias("_row")
        )  # at most 2 x 6 rows of at most 6 entries
        d = d.join(F.broadcast(wide), (d.tier_group == wide.tier_group) & (d.state == wide.from_state), "left")
        nxt = F.when(F.col("state") == "LAPSED", F.lit("REDEEMED_ONCE")).otherwise(next_state_col(F.col("state")))
        return d.select(
            "cust_id",
            "t0",
            "state",
            "run_months",
            (F.col("run_months") * 30).cast("int").alias("days_in_state"),
            "transitions_13m",
            (F.col("transitions_13m") / 13.0).alias("velocity"),
            F.coalesce(F.col("_row")[nxt], F.lit(0.0)).alias("p_next"),
            F.coalesce(F.col("_row")[F.lit("LAPSED")], F.lit(0.0)).alias("p_lapse"),
        )

    return ws.stage("funnel_history_features", build)


# ---------------------------------------------------------------- profile
@job
def profile_as_of_t0(ws: Workspace) -> DataFrame:
    """Demographics and flags valid at the cut-off, tenure, activity status and calendar flags."""

    def build():
        g = ws.grid()
        prof = profile_rows(ws).select(
            *KEY,
            F.col("cat_cust_name").alias("_tier"),
            F.col("cust_gender_desc").alias("gender"),
            F.col("cust_age_num").alias("age"),
            F.col("city_name").alias("city"),
            F.col("contact_email_flg").alias("_ce"),
            F.col("contact_phone_flg").alias("_cp"),
            F.col("contact_push_flg").alias("_cu"),
            F.col("cust_active_store_card_flg").alias("_sc"),
            F.col("cust_active_deb_flg").alias("_dc"),
            F.col("cust_active_omp_flg").alias("_oc"),
        )
        last_p = purchase_history(ws).select(*KEY, "last_purchase")
        last_r = redemption_history(ws).select(*KEY, "last_redemption")
        d = g.join(prof, KEY, "left").join(last_p, KEY, "left").join(last_r, KEY, "left")
        since = F.date_sub("t0", 365)
        active = F.coalesce(F.col("last_purchase") >= since, F.lit(False)) | F.coalesce(
            F.col("last_redemption") >= since, F.lit(False)
        )

        def f(c):
            return F.coalesce(F.col(c), F.lit(False))

        return d.select(
            *KEY,
            F.coalesce("_tier", "tier").alias("tier"),
            "gender",
            "age",
            "city",
            (month_index(F.col("t0")) - month_index(F.col("enroll_date"))).cast("int").alias("tenure_months"),
            f("_ce").alias("contact_email"),
            f("_cp").alias("contact_phone"),
            f("_cu").alias("contact_push"),
            f("_sc").alias("store_card"),
            f("_dc").alias("debit_card"),
            f("_oc").alias("other_card"),
            active.alias("active"),
            F.month("t0").alias("month"),
            (F.month("t0") == 11).alias("is_november"),
            F.month("t0").isin(12, 1).alias("is_dec_jan"),
        )

    return ws.stage("profile_as_of_t0", build)


def purchase_history(ws: Workspace) -> DataFrame:
    """Last valid purchase date before each cut-off (dense over the grid)."""
    return ws.stage(
        "purchase_history",
        lambda: _carry_forward(ws, ledger.purchase_months(ws), "month", {}, {"last_purchase": F.max("last_date")}),
    )


# ---------------------------------------------------------------- labels and targets
def forward_windows(ws: Workspace) -> DataFrame:
    """Purchases and redemptions in the 12 (and 6) months from each cut-off (sparse)."""

    def build():
        pm = _to_cutoffs(ledger.purchase_months(ws), "month", -11, 0, ws)
        in6 = F.col("month") < F.add_months("t0", 6)
        pur = pm.groupBy(*KEY).agg(
            F.sum("amt").alias("post_revenue"),
            F.sum(F.when(in6, F.col("amt")).otherwise(0.0)).alias("spend_6m"),
            F.sum(F.when(in6, F.col("n")).otherwise(0)).alias("purchases_6m"),
        )
        rm = _to_cutoffs(ledger.redemption_months(ws), "month", -11, 0, ws)
        red = rm.groupBy(*KEY).agg(F.sum("n").alias("post_redemptions"), F.sum("pts").alias("post_points"))
        return pur.join(red, KEY, "full")

    return ws.stage("forward_windows", build)


@job
def redemption_label(ws: Workspace) -> DataFrame:
    """Three-class target: 0 no redemption in the next 12 months, 1 first ever, 2 repeat."""

    def build():
        g = ws.grid().select(*KEY)
        hist = redemption_history(ws).select(*KEY, "redeem_count")
        d = g.join(hist, KEY, "left").join(forward_windows(ws), KEY, "left")
        before = F.coalesce(F.col("redeem_count"), F.lit(0)) > 0
        post = F.coalesce("post_redemptions", F.lit(0)).cast("bigint")
        y = F.when(post == 0, 0).when(~before, 1).otherwise(2)
        return d.select(
            *KEY,
            before.alias("redeemed_before"),
            post.alias("post_redemptions"),
            F.coalesce("post_revenue", F.lit(0.0)).alias("post_revenue"),
            y.cast("int").alias("y"),
        )

    return ws.stage("redemption_label", build)


@job
def cascade_targets(ws: Workspace) -> DataFrame:
    """Preferred redemption retailer and redeemed points in the next 12 months; 6-month spend and purchases."""

    def build():
        r = ledger.sampled_unreturned(ws).where(F.col("channel_name").isNotNull())
        rc = r.groupBy("cust_id", F.trunc("redemption_date", "month").alias("month"), "channel_name").agg(
            F.count(F.lit(1)).alias("n"), F.sum("redemption_points_amt").alias("pts")
        )
        rc = _to_cutoffs(rc, "month", -11, 0, ws).groupBy(*KEY, "channel_name").agg(
            F.sum("n").alias("n"), F.sum("pts").alias("pts")
        )
        best = rc.groupBy(*KEY).agg(
            F.min(F.struct((-F.col("n")).alias("a"), (-F.col("pts")).alias("b"), F.col("channel_name").alias("c"))).alias(
                "_b"
            )
        ).select(*KEY, F.col("_b.c").alias("target_retailer"))
        g = ws.grid().select(*KEY)
        d = g.join(best, KEY, "left").join(forward_windows(ws), KEY, "left")
        return d.select(
            *KEY,
            "target_retailer",
            F.coalesce("post_points", F.lit(0)).cast("bigint").alias("post_points"),
            F.coalesce("spend_6m", F.lit(0.0)).alias("spend_6m"),
            F.coalesce("purchases_6m", F.lit(0)).cast("bigint").alias("purchases_6m"),
        )

    return ws.stage("cascade_targets", build)


@job
def burstiness(ws: Workspace) -> DataFrame:
    """Irregularity of purchase timing (sd/mean of day gaps between purchase days) and earn acceleration."""

    def build():
        days = ledger.sampled_valid_purchases(ws).select("cust_id", "tran_date").distinct()
        w = Window.partitionBy("cust_id").orderBy("tran_date")
        gaps = days.withColumn("gap", F.datediff("tran_date", F.lag("tran_date").over(w))).where(
            F.col("gap").isNotNull()
        )
        gaps = gaps.withColumn("month", F.trunc("tran_date", "month"))
        h = _carry_forward(
            ws,
            gaps,
            "month",
            {"_n": F.count(F.lit(1)), "_s": F.sum("gap"), "_s2": F.sum(F.col("gap") * F.col("gap"))},
        )
        e = earn_days(ws)
        d = h.join(e, KEY, "left")
        mean = F.col("_s") / F.col("_n")
        sd = F.sqrt(F.greatest(F.col("_s2") / F.col("_n") - mean * mean, F.lit(0.0)))
        return d.select(
            *KEY,
            F.col("_n").cast("int").alias("n_gaps"),
            F.when((F.col("_n") >= 2) & (mean != 0), sd / mean).alias("burstiness"),
            safe_div(F.col("earn_30"), F.col("earn_90")).alias("earn_accel"),
        )

    return ws.stage("burstiness", build)


@job
def spend_quintiles(ws: Workspace) -> DataFrame:
    """Quintile (1 lowest) of 12-month spend, balance, frequency and earned points within each cut-off."""

    def build():
        rfm = rfm_features(ws).select(*KEY, "monetary", "frequency", "points_earned")
        pts = points_features(ws).select(*KEY, "stock")
        # each ranking reads its input twice, first for the bounds of the ranges
        out = stored(rfm.join(pts, KEY))
        for col, name in [("monetary", "q_monetary"), ("stock", "q_stock"), ("frequency", "q_frequency"),
                          ("points_earned", "q_points")]:
            r = rank_within(out, ["t0"], [F.col(col).asc(), F.col("cust_id").asc()], rank_col="_r", size_col="_n")
            out = r.withColumn(name, ntile_from_rank(F.col("_r"), F.col("_n"), 5)).drop("_r", "_n", col)
        return out

    return ws.stage("spend_quintiles", build)


# Reference SQL (DuckDB dialect, source tables as views) of rfm_features with default
# parameters, written as a plain range join of purchases to cut-offs; tests compare the job with it.
RFM_FEATURES_SQL_BODY = """,
sample AS (
  SELECT cust_id FROM (
    SELECT s.cust_id, t.target,
           row_number() OVER (PARTITION BY s.stratum ORDER BY md5(s.cust_id || '_sample_v1'), s.cust_id) AS rk
    FROM strata s JOIN targets t USING (stratum)
  ) WHERE rk <= target
),
t0s AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS DATE) AS t0
),
grid AS (SELECT cust_id, t0 FROM sample, t0s),
valid AS (
  SELECT cust_id, tran_id, tran_date, tran_amt, coalesce(point_amt, 0) AS pts FROM purchases
  WHERE tran_type = 'COMPRA' AND tran_amt > 0 AND tran_valid_flg = 1
),
w AS (
  SELECT g.cust_id, g.t0, v.tran_date, v.tran_amt, v.pts
  FROM grid g JOIN valid v
    ON v.cust_id = g.cust_id
   AND v.tran_date >= CAST(g.t0 - INTERVAL 12 MONTH AS DATE) AND v.tran_date < g.t0
),
agg AS (
  SELECT cust_id, t0, max(tran_date) AS last_date, count(*) AS n, sum(tran_amt) AS mon, sum(pts) AS pts,
         sum(CASE WHEN tran_date >= g_t0_30 THEN pts ELSE 0 END) AS earn_30,
         sum(CASE WHEN tran_date >= g_t0_90 THEN pts ELSE 0 END) AS earn_90,
         sum(CASE WHEN tran_date >= t0_3m THEN tran_amt ELSE 0 END) AS last3,
         sum(CASE WHEN tran_date >= t0_6m AND tran_date < t0_3m THEN tran_amt ELSE 0 END) AS prev3,
         stddev_samp(tran_amt) AS sd
  FROM (
    -- day offsets as integer day arithmetic: DuckDB treats INTERVAL 90 DAY and 3 MONTH as equal
    SELECT *, t0 - 30 AS g_t0_30, t0 - 90 AS g_t0_90,
           CAST(t0 - INTERVAL 3 MONTH AS DATE) AS t0_3m, CAST(t0 - INTERVAL 6 MONTH AS DATE) AS t0_6m
    FROM w
  )
  GROUP BY cust_id, t0
)
SELECT g.cust_id, g.t0,
       CAST(coalesce(g.t0 - a.last_date, 999) AS INTEGER) AS recency_days,
       CAST(coalesce(a.n, 0) AS BIGINT) AS frequency,
       coalesce(a.n, 0) / 12.0 AS frequency_monthly,
       coalesce(a.mon, 0.0) AS monetary,
       coalesce(a.mon / a.n, 0.0) AS avg_ticket,
       coalesce(a.mon, 0.0) / 12.0 AS monetary_monthly,
       coalesce(a.pts, 0.0) AS points_earned,
       coalesce(a.earn_30, 0.0) AS earn_30,
       coalesce(a.earn_90, 0.0) AS earn_90,
       coalesce(a.last3, 0.0) AS spend_last_3m,
       coalesce(a.prev3, 0.0) AS spend_prev_3m,
       CASE WHEN a.prev3 <> 0 THEN a.last3 / a.prev3 END AS spend_trend,
       CASE WHEN a.n >= 2 THEN a.sd / (a.mon / a.n) END AS amount_cv
FROM grid g LEFT JOIN agg a USING (cust_id, t0)
"""


def rfm_features_sql() -> str:
    """The full reference query: the population CTEs, then the RFM body."""
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + RFM_FEATURES_SQL_BODY


# Reference SQL (DuckDB dialect) of the labels and cascade targets with default parameters.
LABELS_SQL_BODY = """,
sample AS (
  SELECT cust_id FROM (
    SELECT s.cust_id, t.target,
           row_number() OVER (PARTITION BY s.stratum ORDER BY md5(s.cust_id || '_sample_v1'), s.cust_id) AS rk
    FROM strata s JOIN targets t USING (stratum)
  ) WHERE rk <= target
),
t0s AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS DATE) AS t0
),
grid AS (SELECT cust_id, t0, CAST(t0 + INTERVAL 12 MONTH AS DATE) AS t12, CAST(t0 + INTERVAL 6 MONTH AS DATE) AS t6
         FROM sample, t0s),
valid AS (
  SELECT cust_id, tran_id, tran_date, tran_amt FROM purchases
  WHERE tran_type = 'COMPRA' AND tran_amt > 0 AND tran_valid_flg = 1
),
kept AS (SELECT cust_id, redemption_date, redemption_points_amt AS pts, channel_name FROM redemptions
         WHERE return_flag = false),
before AS (
  SELECT g.cust_id, g.t0, count(k.redemption_date) > 0 AS redeemed_before
  FROM grid g LEFT JOIN kept k ON k.cust_id = g.cust_id AND k.redemption_date < g.t0
  GROUP BY g.cust_id, g.t0
),
post_red AS (
  SELECT g.cust_id, g.t0, count(k.redemption_date) AS post_redemptions, coalesce(sum(k.pts), 0) AS post_points
  FROM grid g LEFT JOIN kept k ON k.cust_id = g.cust_id AND k.redemption_date >= g.t0 AND k.redemption_date < g.t12
  GROUP BY g.cust_id, g.t0
),
post_pur AS (
  SELECT g.cust_id, g.t0, coalesce(sum(v.tran_amt), 0.0) AS post_revenue,
         coalesce(sum(v.tran_amt) FILTER (WHERE v.tran_date < g.t6), 0.0) AS spend_6m,
         count(DISTINCT v.tran_id) FILTER (WHERE v.tran_date < g.t6) AS purchases_6m
  FROM grid g LEFT JOIN valid v ON v.cust_id = g.cust_id AND v.tran_date >= g.t0 AND v.tran_date < g.t12
  GROUP BY g.cust_id, g.t0
),
per_channel AS (
  SELECT g.cust_id, g.t0, k.channel_name, count(*) AS n, sum(k.pts) AS pts
  FROM grid g JOIN kept k ON k.cust_id = g.cust_id AND k.redemption_date >= g.t0 AND k.redemption_date < g.t12
  WHERE k.channel_name IS NOT NULL
  GROUP BY ALL
),
best_channel AS (
  SELECT cust_id, t0, channel_name AS target_retailer FROM per_channel
  QUALIFY row_number() OVER (PARTITION BY cust_id, t0 ORDER BY n DESC, pts DESC, channel_name) = 1
)
"""

REDEMPTION_LABEL_TAIL = """
SELECT g.cust_id, g.t0, b.redeemed_before, r.post_redemptions, p.post_revenue,
       CASE WHEN r.post_redemptions = 0 THEN 0 WHEN NOT b.redeemed_before THEN 1 ELSE 2 END AS y
FROM grid g JOIN before b USING (cust_id, t0) JOIN post_red r USING (cust_id, t0) JOIN post_pur p USING (cust_id, t0)
"""

CASCADE_TARGETS_TAIL = """
SELECT g.cust_id, g.t0, c.target_retailer, CAST(r.post_points AS BIGINT) AS post_points, p.spend_6m,
       p.purchases_6m
FROM grid g JOIN post_red r USING (cust_id, t0) JOIN post_pur p USING (cust_id, t0)
LEFT JOIN best_channel c USING (cust_id, t0)
"""


def redemption_label_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + LABELS_SQL_BODY + REDEMPTION_LABEL_TAIL


def cascade_targets_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + LABELS_SQL_BODY + CASCADE_TARGETS_TAIL


# Reference SQL (DuckDB dialect) of the points and channel features with default parameters.
POINTS_CHANNEL_SQL_BODY = LABELS_SQL_BODY.rstrip() + """,
snaps AS (
  SELECT * FROM member_snapshot
  QUALIFY row_number() OVER (
    PARTITION BY cust_id, partition_date ORDER BY cust_stock_point_amt DESC, (cat_cust_name IS NOT NULL) DESC) = 1
),
profile AS (
  SELECT g.cust_id, g.t0, s.cust_stock_point_amt AS stock, s.exp_point_current_month_amt AS exp_current,
         s.exp_point_next_month_amt AS exp_next
  FROM grid g JOIN snaps s
    ON s.cust_id = g.cust_id AND s.partition_date >= CAST(g.t0 - INTERVAL 2 MONTH AS DATE) AND s.partition_date < g.t0
  QUALIFY row_number() OVER (PARTITION BY g.cust_id, g.t0 ORDER BY s.partition_date DESC) = 1
),
hist AS (
  SELECT g.cust_id, g.t0, count(k.redemption_date) AS redeem_count, coalesce(sum(k.pts), 0) AS redeem_points,
         count(k.redemption_date) FILTER (WHERE k.redemption_date >= CAST(g.t0 - INTERVAL 12 MONTH AS DATE))
           AS redeem_count_12m,
         coalesce(sum(k.pts) FILTER (WHERE k.redemption_date >= CAST(g.t0 - INTERVAL 12 MONTH AS DATE)), 0)
           AS redeem_points_12m
  FROM grid g LEFT JOIN kept k ON k.cust_id = g.cust_id AND k.redemption_date < g.t0
  GROUP BY g.cust_id, g.t0
),
w12 AS (
  SELECT g.cust_id, g.t0, p.tran_id, p.tran_date, p.tran_amt, coalesce(p.point_amt, 0) AS pts, p.channel_name,
         upper(p.payment_method_name) AS pay
  FROM grid g JOIN purchases p
    ON p.cust_id = g.cust_id AND p.tran_date >= CAST(g.t0 - INTERVAL 12 MONTH AS DATE) AND p.tran_date < g.t0
  WHERE p.tran_type = 'COMPRA' AND p.tran_amt > 0 AND p.tran_valid_flg = 1
),
earn AS (
  SELECT cust_id, t0, sum(pts) AS earned, sum(pts) FILTER (WHERE tran_date >= t0 - 30) AS earned_30
  FROM w12 GROUP BY cust_id, t0
),
chan AS (
  SELECT cust_id, t0,
         coalesce(sum(tran_amt) FILTER (WHERE channel_name = 'STOREA'), 0.0) AS spend_storea,
         coalesce(sum(tran_amt) FILTER (WHERE channel_name = 'STOREB'), 0.0) AS spend_storeb,
         coalesce(sum(tran_amt) FILTER (WHERE channel_name = 'STOREC'), 0.0) AS spend_storec,
         coalesce(sum(tran_amt) FILTER (WHERE channel_name = 'STORED'), 0.0) AS spend_stored,
         coalesce(sum(tran_amt) FILTER (WHERE channel_name = 'STOREE'), 0.0) AS spend_storee,
         count(DISTINCT tran_id) FILTER (WHERE channel_name = 'STOREA') AS freq_storea,
         count(DISTINCT tran_id) FILTER (WHERE channel_name = 'STOREB') AS freq_storeb,
         count(DISTINCT tran_id) FILTER (WHERE channel_name = 'STOREC') AS freq_storec,
         count(DISTINCT tran_id) FILTER (WHERE channel_name = 'STORED') AS freq_stored,
         count(DISTINCT tran_id) FILTER (WHERE channel_name = 'STOREE') AS freq_storee,
         count(DISTINCT channel_name) AS store_count,
         count(DISTINCT tran_id) AS n,
         count(DISTINCT tran_id) FILTER (WHERE pay LIKE '%STORE_CARD%') AS n_card,
         count(DISTINCT tran_id) FILTER (WHERE pay LIKE '%DEB%') AS n_debit
  FROM w12 GROUP BY cust_id, t0
)
"""

POINTS_FEATURES_TAIL = """
SELECT g.cust_id, g.t0,
       CAST(coalesce(pr.stock, 0) AS BIGINT) AS stock, CAST(coalesce(pr.exp_current, 0) AS BIGINT) AS exp_current,
       CAST(coalesce(pr.exp_next, 0) AS BIGINT) AS exp_next,
       h.redeem_count, CAST(h.redeem_points AS BIGINT) AS redeem_points, h.redeem_count_12m,
       CAST(h.redeem_points_12m AS BIGINT) AS redeem_points_12m,
       coalesce(e.earned, 0.0) AS earned,
       CASE WHEN coalesce(e.earned, 0) = 0 THEN 0.0
            ELSE least(greatest(h.redeem_points_12m / e.earned, 0.0), 1.0) END AS redeem_rate,
       greatest(coalesce(e.earned, 0.0) - h.redeem_points_12m, 0.0) AS breakage,
       coalesce(pr.stock, 0) >= 1000 AS above_1000,
       CAST(greatest(1000 - coalesce(pr.stock, 0), 0) AS BIGINT) AS points_to_1000,
       CASE WHEN coalesce(e.earned_30, 0) / 30.0 = 0 THEN 999.0
            ELSE greatest(1000 - coalesce(pr.stock, 0), 0) / (e.earned_30 / 30.0) END AS days_to_1000,
       CASE WHEN coalesce(pr.stock, 0) > 0 THEN coalesce(pr.exp_current, 0) / pr.stock END AS expiring_share
FROM grid g JOIN hist h USING (cust_id, t0) LEFT JOIN profile pr USING (cust_id, t0) LEFT JOIN earn e USING (cust_id, t0)
"""

CHANNEL_FEATURES_TAIL = """,
c AS (
  SELECT g.cust_id, g.t0,
         coalesce(spend_storea, 0.0) AS a, coalesce(spend_storeb, 0.0) AS b, coalesce(spend_storec, 0.0) AS c3,
         coalesce(spend_stored, 0.0) AS d, coalesce(spend_storee, 0.0) AS e,
         chan.*
  FROM grid g LEFT JOIN chan USING (cust_id, t0)
)
SELECT cust_id, t0, a AS spend_storea, b AS spend_storeb, c3 AS spend_storec, d AS spend_stored, e AS spend_storee,
       coalesce(freq_storea, 0) AS freq_storea, coalesce(freq_storeb, 0) AS freq_storeb,
       coalesce(freq_storec, 0) AS freq_storec, coalesce(freq_stored, 0) AS freq_stored,
       coalesce(freq_storee, 0) AS freq_storee, coalesce(store_count, 0) AS store_count,
       CASE WHEN a + b + c3 + d + e = 0 THEN 'NONE'
            WHEN c3 >= greatest(a, b, d, e) THEN 'STOREC'
            WHEN a >= greatest(b, d, e) THEN 'STOREA'
            WHEN b >= greatest(d, e) THEN 'STOREB'
            WHEN d >= e THEN 'STORED'
            ELSE 'STOREE' END AS dominant_store,
       CASE WHEN a + b + c3 + d + e = 0 THEN 0.0 ELSE
         - (CASE WHEN a > 0 THEN a / (a + b + c3 + d + e) * ln(a / (a + b + c3 + d + e)) ELSE 0 END
          + CASE WHEN b > 0 THEN b / (a + b + c3 + d + e) * ln(b / (a + b + c3 + d + e)) ELSE 0 END
          + CASE WHEN c3 > 0 THEN c3 / (a + b + c3 + d + e) * ln(c3 / (a + b + c3 + d + e)) ELSE 0 END
          + CASE WHEN d > 0 THEN d / (a + b + c3 + d + e) * ln(d / (a + b + c3 + d + e)) ELSE 0 END
          + CASE WHEN e > 0 THEN e / (a + b + c3 + d + e) * ln(e / (a + b + c3 + d + e)) ELSE 0 END) END AS entropy,
       CASE WHEN n > 0 THEN n_card / n END AS pct_store_card,
       CASE WHEN n > 0 THEN n_debit / n END AS pct_debit
FROM c
"""


def points_features_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + POINTS_CHANNEL_SQL_BODY + POINTS_FEATURES_TAIL


def channel_features_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + POINTS_CHANNEL_SQL_BODY.rstrip() + CHANNEL_FEATURES_TAIL


SPEND_QUINTILES_TAIL = """,
vals AS (
  SELECT g.cust_id, g.t0, coalesce(sum(w.tran_amt), 0.0) AS monetary, count(DISTINCT w.tran_id) AS frequency,
         coalesce(sum(w.pts), 0.0) AS points_earned, coalesce(any_value(pr.stock), 0) AS stock
  FROM grid g LEFT JOIN w12 w USING (cust_id, t0) LEFT JOIN profile pr USING (cust_id, t0)
  GROUP BY g.cust_id, g.t0
)
SELECT cust_id, t0,
       CAST(ntile(5) OVER (PARTITION BY t0 ORDER BY monetary, cust_id) AS INTEGER) AS q_monetary,
       CAST(ntile(5) OVER (PARTITION BY t0 ORDER BY stock, cust_id) AS INTEGER) AS q_stock,
       CAST(ntile(5) OVER (PARTITION BY t0 ORDER BY frequency, cust_id) AS INTEGER) AS q_frequency,
       CAST(ntile(5) OVER (PARTITION BY t0 ORDER BY points_earned, cust_id) AS INTEGER) AS q_points
FROM vals
"""

REDEMPTION_MIX_TAIL = """,
mix AS (
  SELECT g.cust_id, g.t0,
         avg(CASE WHEN lower(r.price_type_desc) LIKE '%catalogo%' OR lower(r.award_family_type_name) LIKE '%catalogo%'
                  THEN 1.0 ELSE 0.0 END) AS pct_catalogue,
         avg(CASE WHEN lower(r.price_type_desc) LIKE '%giftcard%' OR lower(r.award_family_type_name) LIKE '%giftcard%'
                  THEN 1.0 ELSE 0.0 END) AS pct_giftcard,
         avg(CASE WHEN lower(r.tipo_pos) = 'digital' THEN 1.0 ELSE 0.0 END) AS pct_digital,
         avg(r.redemption_points_amt) AS avg_points,
         avg(CASE WHEN r.redemption_campaign_desc IS NOT NULL AND r.redemption_campaign_desc <> '' THEN 1.0 ELSE 0.0 END)
           AS campaign_response
  FROM grid g JOIN redemptions r
    ON r.cust_id = g.cust_id AND r.return_flag = false AND r.redemption_date < g.t0
  GROUP BY g.cust_id, g.t0
)
SELECT g.cust_id, g.t0, m.pct_catalogue, m.pct_giftcard, m.pct_digital, m.avg_points, m.campaign_response
FROM grid g LEFT JOIN mix m USING (cust_id, t0)
"""


def spend_quintiles_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + POINTS_CHANNEL_SQL_BODY.rstrip() + SPEND_QUINTILES_TAIL


def redemption_mix_features_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + LABELS_SQL_BODY.rstrip() + REDEMPTION_MIX_TAIL


PROFILE_TAIL = """,
sample_rows AS (
  SELECT cust_id, tier AS sample_tier, enroll_date FROM (
    SELECT s.cust_id, s.tier, s.enroll_date, t.target,
           row_number() OVER (PARTITION BY s.stratum ORDER BY md5(s.cust_id || '_sample_v1'), s.cust_id) AS rk
    FROM strata s JOIN targets t USING (stratum)
  ) WHERE rk <= target
),
prow AS (
  SELECT g.cust_id, g.t0, s.cat_cust_name, s.cust_gender_desc, s.cust_age_num, s.city_name,
         s.contact_email_flg, s.contact_phone_flg, s.contact_push_flg, s.cust_active_store_card_flg,
         s.cust_active_deb_flg, s.cust_active_omp_flg
  FROM grid g JOIN snaps s
    ON s.cust_id = g.cust_id AND s.partition_date >= CAST(g.t0 - INTERVAL 2 MONTH AS DATE) AND s.partition_date < g.t0
  QUALIFY row_number() OVER (PARTITION BY g.cust_id, g.t0 ORDER BY s.partition_date DESC) = 1
),
act AS (
  SELECT g.cust_id, g.t0 FROM grid g JOIN valid v
    ON v.cust_id = g.cust_id AND v.tran_date >= g.t0 - 365 AND v.tran_date < g.t0
  UNION
  SELECT g.cust_id, g.t0 FROM grid g JOIN kept k
    ON k.cust_id = g.cust_id AND k.redemption_date >= g.t0 - 365 AND k.redemption_date < g.t0
)
SELECT g.cust_id, g.t0, coalesce(p.cat_cust_name, sr.sample_tier) AS tier, p.cust_gender_desc AS gender,
       p.cust_age_num AS age, p.city_name AS city,
       CAST((year(g.t0) * 12 + month(g.t0)) - (year(sr.enroll_date) * 12 + month(sr.enroll_date)) AS INTEGER)
         AS tenure_months,
       coalesce(p.contact_email_flg, false) AS contact_email, coalesce(p.contact_phone_flg, false) AS contact_phone,
       coalesce(p.contact_push_flg, false) AS contact_push, coalesce(p.cust_active_store_card_flg, false) AS store_card,
       coalesce(p.cust_active_deb_flg, false) AS debit_card, coalesce(p.cust_active_omp_flg, false) AS other_card,
       a.cust_id IS NOT NULL AS active,
       CAST(month(g.t0) AS INTEGER) AS month, month(g.t0) = 11 AS is_november, month(g.t0) IN (12, 1) AS is_dec_jan
FROM grid g JOIN sample_rows sr USING (cust_id) LEFT JOIN prow p USING (cust_id, t0) LEFT JOIN act a USING (cust_id, t0)
"""


def profile_as_of_t0_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + POINTS_CHANNEL_SQL_BODY.rstrip() + PROFILE_TAIL


BURSTINESS_TAIL = """,
dates AS (SELECT DISTINCT cust_id, tran_date FROM valid),
gaps AS (
  SELECT g.cust_id, g.t0,
         d.tran_date - lag(d.tran_date) OVER (PARTITION BY g.cust_id, g.t0 ORDER BY d.tran_date) AS gap
  FROM grid g JOIN dates d ON d.cust_id = g.cust_id AND d.tran_date < g.t0
),
bst AS (SELECT cust_id, t0, count(gap) AS n_gaps, stddev_pop(gap) AS sd, avg(gap) AS mg FROM gaps GROUP BY ALL),
acc AS (
  SELECT cust_id, t0, sum(pts) FILTER (WHERE tran_date >= t0 - 30) AS e30,
         sum(pts) FILTER (WHERE tran_date >= t0 - 90) AS e90
  FROM w12 GROUP BY ALL
)
SELECT g.cust_id, g.t0, CAST(coalesce(b.n_gaps, 0) AS INTEGER) AS n_gaps,
       CASE WHEN b.n_gaps >= 2 AND b.mg <> 0 THEN b.sd / b.mg END AS burstiness,
       CASE WHEN a.e90 <> 0 THEN coalesce(a.e30, 0) / a.e90 END AS earn_accel
FROM grid g LEFT JOIN bst b USING (cust_id, t0) LEFT JOIN acc a USING (cust_id, t0)
"""


def burstiness_sql() -> str:
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + POINTS_CHANNEL_SQL_BODY.rstrip() + BURSTINESS_TAIL
