"""Report aggregates over the sources and the panel: profiles, KPIs, trends, drift.

Every report is a grouped aggregation whose output is small (per cut-off, per
state, per feature); the row-level work runs as partial + final hash
aggregates, so nothing is gathered in one task. Features are unpivoted with
``stack`` so one pass serves all of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.config import NEXT_STATE
from tierwise.functions.hashing import hash_unit, key_t0_tag
from tierwise.operators.correlation import pairwise_correlations
from tierwise.operators.quantiles import exact_percentiles
from tierwise.plans import decisions, features, feedback, funnel
from tierwise.plans.context import Workspace, job

SOURCE_TABLES = ("member_snapshot", "purchase_txn", "redemption_txn", "staff_list", "campaign_exec")
# Features watched for drift, with the feature frame each comes from.
DRIFT_FEATURES = (
    ("recency_days", "rfm"),
    ("frequency", "rfm"),
    ("monetary", "rfm"),
    ("stock", "points"),
    ("redeem_count_12m", "points"),
    ("entropy", "channel"),
)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


# -- helpers ---------------------------------------------------------------------


def unpivot(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "feature",
            value: str = "value") -> DataFrame:
    """Long form (*keys, name, value) of `cols` cast to double, one ``stack`` per row."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.select(*keys, F.expr(f"stack({len(cols)}, {pairs}) AS ({name}, {value})"))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in skip]


def feature_frame(ws: Workspace) -> DataFrame:
    """Numeric RFM, points and channel features per (cust_id, t0) with the label y."""

    def build():
        rfm = features.rfm_features(ws)
        pts = features.points_features(ws)
        ch = features.channel_features(ws)
        lab = features.redemption_label(ws).select("cust_id", "t0", "y")
        cols = []
        for df in (rfm, pts, ch):
            cols += [c for c in numeric_columns(df) if c not in cols]
        joined = rfm.join(pts, ["cust_id", "t0"]).join(ch, ["cust_id", "t0"]).join(lab, ["cust_id", "t0"])
        return joined.select("cust_id", "t0", *cols, "y")

    return ws.stage("feature_frame", build)


def panel_feature_names(ws: Workspace) -> list[str]:
    return [c for c in feature_frame(ws).columns if c not in ("cust_id", "t0", "y")]


def _quantile_bins(values: DataFrame, edges_from: DataFrame, by: str = "feature") -> DataFrame:
    """Bin index 0..k of each value against the distinct interpolated 0.1..0.9 quantiles of
    `edges_from` per `by`: bins are right-closed and the two outer ones open."""
    q = exact_percentiles(edges_from, "value", [i / 10 for i in range(1, 10)], by=[by])
    edges = q.groupBy(by).agg(F.array_sort(F.collect_set("value")).alias("_edges"))
    binned = values.join(F.broadcast(edges), by)
    return binned.withColumn(
        "bin", F.size(F.filter(F.col("_edges"), lambda e: e < F.col("value")))
    ).drop("_edges")


# -- source profile --------------------------------------------------------------


@job
def table_profile(ws: Workspace) -> DataFrame:
    """Per source table and column: rows, distinct customers, nulls and zeros (empty text)."""
    out = None
    for name in SOURCE_TABLES:
        df = ws.source(name)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
            if isinstance(f.dataType, _NUMERIC):
                aggs.append(F.count_if(c == 0).alias(f"z_{f.name}"))
            elif isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(c == "").alias(f"z_{f.name}"))
            else:
                aggs.append(F.lit(None).cast("bigint").alias(f"z_{f.name}"))
        totals = df.agg(*aggs)
        distinct = df.where(F.col("cust_id").isNotNull()).groupBy("cust_id").count().agg(
            F.count(F.lit(1)).alias("_dc")
        )
        cells = ", ".join(f"'{f.name}', `n_{f.name}`, `z_{f.name}`" for f in df.schema.fields)
        part = totals.crossJoin(distinct).select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.col("_dc").alias("distinct_customers"),
            F.expr(f"stack({len(df.schema.fields)}, {cells}) AS (column_name, nulls, zeros)"),
        )
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "column_name", "rows", "distinct_customers", "nulls", "zeros")


# -- panel KPIs ------------------------------------------------------------------


@job
def monthly_kpis(ws: Workspace) -> DataFrame:
    """Per cut-off: customers, active share, mean spend and balance, redeemer share, change vs previous."""
    lab = features.redemption_label(ws).select("cust_id", "t0", "y")
    rfm = features.rfm_features(ws).select("cust_id", "t0", "monetary")
    pts = features.points_features(ws).select("cust_id", "t0", "stock")
    prof = features.profile_as_of_t0(ws).select("cust_id", "t0", "active")
    g = (
        lab.join(rfm, ["cust_id", "t0"]).join(pts, ["cust_id", "t0"]).join(prof, ["cust_id", "t0"])
        .groupBy("t0")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("active").cast("double")).alias("active_share"),
            F.avg("monetary").alias("mean_monetary"),
            F.avg("stock").alias("mean_stock"),
            F.avg((F.col("y") >= 1).cast("double")).alias("redeem_share"),
        )
    )
    w = Window.orderBy("t0")
    deltas = [(F.col(c) - F.lag(c).over(w)).alias(f"d_{c}") for c in
              ("active_share", "mean_monetary", "mean_stock", "redeem_share")]
    return g.select("t0", "customers", "active_share", "mean_monetary", "mean_stock", "redeem_share", *deltas)


@job
def state_trend(ws: Workspace) -> DataFrame:
    """Customers per lifecycle state per month end, share of the month, growth first to last month."""
    m = funnel.monthly_funnel_states(ws)
    g = m.groupBy("month_end", "state").agg(F.count(F.lit(1)).alias("n"))
    per_month = Window.partitionBy("month_end")
    per_state = Window.partitionBy("state")
    first_m = F.min("month_end").over(Window.partitionBy())
    last_m = F.max("month_end").over(Window.partitionBy())
    g = g.select(
        "month_end", "state", "n",
        (F.col("n") / F.sum("n").over(per_month)).alias("share"),
        first_m.alias("_first"), last_m.alias("_last"),
    )
    n_first = F.max(F.when(F.col("month_end") == F.col("_first"), F.col("n"))).over(per_state)
    n_last = F.max(F.when(F.col("month_end") == F.col("_last"), F.col("n"))).over(per_state)
    growth = F.when(n_first.isNotNull(), 100.0 * (F.coalesce(n_last, F.lit(0)) / n_first - 1))
    return g.select("month_end", "state", "n", "share", growth.alias("growth_pct"))


@job
def state_advance_rates(ws: Workspace) -> DataFrame:
    """Per state: mean Markov advance and lapse probability against realised moves at the next month end."""
    fh = features.funnel_history_features(ws).select("cust_id", "t0", "state", "p_next", "p_lapse")
    nxt = funnel.monthly_funnel_states(ws).select(
        "cust_id", F.col("month_end").alias("_me"), F.col("state").alias("_next")
    )
    d = fh.join(nxt, (fh["cust_id"] == nxt["cust_id"]) & (F.last_day(fh["t0"]) == nxt["_me"]), "left").drop(
        nxt["cust_id"]
    )
    succ = F.create_map(*[x for kv in NEXT_STATE.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    has_next = F.col("_next").isNotNull()
    return d.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p_next").alias("mean_p_next"),
        F.avg("p_lapse").alias("mean_p_lapse"),
        F.avg(F.when(has_next, (F.col("_next") == succ[F.col("state")]).cast("double"))).alias("real_advance"),
        F.avg(F.when(has_next, (F.col("_next") == "LAPSED").cast("double"))).alias("real_lapse"),
    )


@job
def points_pressure_report(ws: Workspace) -> DataFrame:
    """Per (cut-off, tier, dominant store): customers, balance, expiring share and spend."""
    pts = features.points_features(ws).select("cust_id", "t0", "stock", "expiring_share")
    prof = features.profile_as_of_t0(ws).select("cust_id", "t0", F.coalesce("tier", F.lit("NULL")).alias("tier"))
    ch = features.channel_features(ws).select("cust_id", "t0", "dominant_store")
    rfm = features.rfm_features(ws).select("cust_id", "t0", "monetary")
    d = pts.join(prof, ["cust_id", "t0"]).join(ch, ["cust_id", "t0"]).join(rfm, ["cust_id", "t0"])
    return d.groupBy("t0", "tier", "dominant_store").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("stock").cast("bigint").alias("total_stock"),
        F.avg("expiring_share").alias("mean_expiring_share"),
        F.sum("monetary").alias("total_spend"),
    )


@job
def score_histogram(ws: Workspace, t0: dt.date = dt.date(2025, 3, 1), bins: int = 40) -> DataFrame:
    """Forty-bin histogram of the propensity score per tier, with the tier's mean, median and sd."""
    prof = features.profile_as_of_t0(ws).where(F.col("t0") == F.lit(t0))
    d = prof.select(
        F.coalesce("tier", F.lit("NULL")).alias("tier"),
        hash_unit(key_t0_tag(F.col("cust_id"), F.col("t0"), "p")).alias("score"),
    )
    d = d.withColumn("bin", F.least(F.floor(F.lit(float(bins)) * F.col("score")), F.lit(bins - 1)).cast("int"))
    counts = d.groupBy("tier", "bin").agg(F.count(F.lit(1)).alias("n"))
    stats = d.groupBy("tier").agg(F.avg("score").alias("mean"), F.stddev_samp("score").alias("sd"))
    med = exact_percentiles(d, "score", [0.5], by=["tier"]).select("tier", F.col("score").alias("median"))
    grid = stats.select("tier").crossJoin(ws.spark.range(bins).select(F.col("id").cast("int").alias("bin")))
    return (
        grid.join(counts, ["tier", "bin"], "left")
        .join(stats, "tier")
        .join(med, "tier", "left")
        .select("tier", "bin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "median", "sd")
    )


@job
def variance_ranking(ws: Workspace, top: int = 20) -> DataFrame:
    """The numeric panel features with the largest sample variance (ties by name)."""
    ff = feature_frame(ws)
    cols = panel_feature_names(ws)
    v = ff.agg(*[F.var_samp(F.col(c).cast("double")).alias(c) for c in cols])
    long = unpivot(v, [], cols, "feature", "variance").where(F.col("variance").isNotNull() & ~F.isnan("variance"))
    w = Window.orderBy(F.col("variance").desc(), F.col("feature").asc())
    return long.select("feature", "variance", F.row_number().over(w).alias("rank")).where(F.col("rank") <= top)


@job
def seeded_random_sample(ws: Workspace, n: int = 2000, tag: str = "inspect") -> DataFrame:
    """A repeatable sample of `n` panel rows: the first rows in md5 order of (customer, cut-off, tag)."""
    lab = features.redemption_label(ws).select("cust_id", "t0", "y")
    h = F.md5(key_t0_tag(F.col("cust_id"), F.col("t0"), tag))
    return lab.orderBy(h, "cust_id", "t0").limit(n)


@job
def customer_history_lookup(ws: Workspace, ids: Sequence[str] | DataFrame | None = None,
                            max_ids: int = 1000) -> DataFrame:
    """State trajectory and latest recency for a list of customer ids, compared trimmed and upper-cased.
    More than `max_ids` different ids raise ValueError.

    `ids` is a list or a one-column frame of ids; without it the customers of the
    month's top-expected-value activation list are looked up."""
    if ids is None:
        acts = decisions.activation_lists(ws)
        ids_df = acts.where(F.col("list_name") == F.lit("TOP_EV")).select(F.col("cust_id").alias("_id"))
    elif isinstance(ids, DataFrame):
        ids_df = ids.select(F.col(ids.columns[0]).cast("string").alias("_id"))
    else:
        ids_df = ws.spark.createDataFrame([(str(i),) for i in ids], "_id string")
    folded = ids_df.select(F.upper(F.trim("_id")).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    wanted = [r["_id"] for r in folded.limit(max_ids + 1).collect()]
    if len(wanted) > max_ids:
        raise ValueError(f"at most {max_ids} ids per lookup")
    asked = F.upper(F.trim("cust_id")).isin(*wanted)
    m = funnel.monthly_funnel_states(ws).where(asked)
    rfm = features.rfm_features(ws).where(asked)
    latest = rfm.groupBy("cust_id").agg(F.max_by("recency_days", "t0").alias("latest_t0_recency"))
    return m.join(latest, "cust_id", "left").select(
        "cust_id", "month_end", "state", "purchases", "redemptions", "stock_points",
        F.col("latest_t0_recency").cast("int").alias("latest_t0_recency"),
    )


@job
def global_stats(ws: Workspace, t0: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """Service summary of the scored month: counts by priority, segment and label; score mean, median, p90."""
    rec = decisions.recommendations(ws).where(F.col("t0") == F.lit(t0))
    lab = features.redemption_label(ws).where(F.col("t0") == F.lit(t0)).select("cust_id", "t0", "y")
    d = rec.join(lab, ["cust_id", "t0"], "left")

    def counts(metric: str, col: Column) -> DataFrame:
        return d.groupBy(col.cast("string").alias("category")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(metric).alias("metric"), "category", "n", F.lit(None).cast("double").alias("value")
        )

    mean = d.agg(F.avg("propensity").alias("value")).select(F.lit("mean").alias("category"), "value")
    q = exact_percentiles(d, "propensity", [0.5, 0.9]).select(
        F.when(F.col("p") == 0.5, "median").otherwise("p90").alias("category"), F.col("propensity").alias("value")
    )
    score = mean.unionByName(q).select(
        F.lit("propensity").alias("metric"), "category", F.lit(None).cast("bigint").alias("n"), "value"
    )
    return (
        counts("priority", F.col("priority"))
        .unionByName(counts("segment", F.col("segment")))
        .unionByName(score)
        .unionByName(counts("label", F.col("y")))
    )


# -- modelling inputs ----------------------------------------------------------------


@job
def class_weights(ws: Workspace) -> DataFrame:
    """Inverse-frequency weight n / (k n_c) per label class on the training cut-offs."""
    lab = features.redemption_label(ws).where(F.col("t0") < F.lit(ws.params.train_end))
    c = lab.groupBy("y").agg(F.count(F.lit(1)).alias("n_c"))
    tot = c.agg(F.sum("n_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return c.crossJoin(tot).select("y", "n_c", (F.col("_n") / (F.col("_k") * F.col("n_c"))).alias("weight"))


@job
def correlation_pairs(ws: Workspace, threshold: float = 0.7, top_target: int = 25) -> DataFrame:
    """Pairs of panel features with |Pearson r| above the threshold, and the features most correlated with y.

    Correlations use pairwise-complete rows; all pairs come from one distributed pass."""
    ff = feature_frame(ws)
    cols = sorted(panel_feature_names(ws))
    r = pairwise_correlations(ff, cols + ["y"]).where(F.col("r").isNotNull())
    pair_rows = r.where((F.col("b") != "y") & (F.abs("r") > threshold)).select(
        F.lit("PAIR").alias("kind"), F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "r"
    )
    w = Window.orderBy(F.abs("r").desc(), F.col("a").asc())
    target_rows = (
        r.where(F.col("b") == "y")
        .withColumn("_rk", F.row_number().over(w))
        .where(F.col("_rk") <= top_target)
        .select(F.lit("TARGET").alias("kind"), F.col("a").alias("feature_a"), F.lit("y").alias("feature_b"), "r")
    )
    return pair_rows.unionByName(target_rows)


@job
def mutual_information_ranking(ws: Workspace, top: int = 20) -> DataFrame:
    """Mutual information (nats) between each panel feature, cut at its deciles, and the three-class label."""
    ff = feature_frame(ws)
    cols = panel_feature_names(ws)
    long = unpivot(ff, ["y"], cols).where(F.col("value").isNotNull() & ~F.isnan("value"))
    binned = _quantile_bins(long, long)
    cells = binned.groupBy("feature", "bin", "y").agg(F.count(F.lit(1)).alias("n_by"))
    n = Window.partitionBy("feature")
    cells = cells.select(
        "feature", "n_by",
        F.sum("n_by").over(n).alias("n"),
        F.sum("n_by").over(Window.partitionBy("feature", "bin")).alias("n_b"),
        F.sum("n_by").over(Window.partitionBy("feature", "y")).alias("n_y"),
    )
    term = (F.col("n_by") / F.col("n")) * F.log(F.col("n_by") * F.col("n") / (F.col("n_b") * F.col("n_y")))
    mi = cells.groupBy("feature").agg(F.sum(term).alias("mi"))
    w = Window.orderBy(F.col("mi").desc(), F.col("feature").asc())
    return mi.select("feature", "mi", F.row_number().over(w).alias("rank")).where(F.col("rank") <= top)


# -- drift -----------------------------------------------------------------------


def drift_long(ws: Workspace) -> DataFrame:
    """(t0, feature, value) of the drift features on all panel rows, nulls dropped."""
    rfm = features.rfm_features(ws).select("cust_id", "t0", "recency_days", "frequency", "monetary")
    pts = features.points_features(ws).select("cust_id", "t0", "stock", "redeem_count_12m")
    ch = features.channel_features(ws).select("cust_id", "t0", "entropy")
    d = rfm.join(pts, ["cust_id", "t0"]).join(ch, ["cust_id", "t0"])
    long = unpivot(d, ["t0"], [f for f, _ in DRIFT_FEATURES])
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


@job
def feature_drift_psi(ws: Workspace, expected_t0: dt.date | None = None, actual_t0: dt.date | None = None) -> DataFrame:
    """Population stability index per drift feature between two cut-offs, with a traffic light."""
    p = ws.params
    e_t0 = expected_t0 or p.drift_expected_t0
    a_t0 = actual_t0 or p.drift_actual_t0
    long = drift_long(ws).where(F.col("t0").isin(e_t0, a_t0)).withColumn(
        "_set", F.when(F.col("t0") == F.lit(e_t0), "e").otherwise("a")
    )
    binned = _quantile_bins(long, long.where(F.col("_set") == "e"))
    counts = binned.groupBy("feature").pivot("_set", ["e", "a"]).agg(F.count(F.lit(1)))
    cells = binned.groupBy("feature", "bin").pivot("_set", ["e", "a"]).agg(F.count(F.lit(1)))
    cells = cells.join(counts.select("feature", F.col("e").alias("n_e"), F.col("a").alias("n_a")), "feature")
    floor = F.lit(0.001)
    es = F.greatest(F.coalesce(F.col("e"), F.lit(0)) / F.col("n_e"), floor)
    as_ = F.greatest(F.coalesce(F.col("a"), F.lit(0)) / F.col("n_a"), floor)
    psi = cells.groupBy("feature").agg(
        F.first("n_e").alias("n_expected"), F.first("n_a").alias("n_actual"),
        F.sum((as_ - es) * F.log(as_ / es)).alias("psi"),
    )
    status = F.when(F.col("psi") <= 0.1, "GREEN").when(F.col("psi") <= 0.2, "YELLOW").otherwise("RED")
    return psi.select(
        "feature", F.col("n_expected").cast("bigint").alias("n_expected"),
        F.col("n_actual").cast("bigint").alias("n_actual"), "psi", status.alias("status"),
    )


@job
def mean_shift_drift(ws: Workspace, reference_t0: dt.date | None = None, limit_sd: float = 0.5) -> DataFrame:
    """Per feature and cut-off: mean and its shift from the reference cut-off in reference sd units."""
    ref_t0 = reference_t0 or ws.params.first_t0
    g = drift_long(ws).groupBy("feature", "t0").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("_sd"))
    ref = g.where(F.col("t0") == F.lit(ref_t0)).select("feature", F.col("mean").alias("_rm"), F.col("_sd").alias("_rsd"))
    shift = F.when((F.col("_rsd") != 0) & ~F.isnan("_rsd"), (F.col("mean") - F.col("_rm")) / F.col("_rsd"))
    return g.join(F.broadcast(ref), "feature", "left").select(
        "feature", "t0", "mean", shift.alias("shift"), F.coalesce(F.abs(shift) > limit_sd, F.lit(False)).alias("alert")
    )


@job
def retrain_decision(ws: Workspace, model_age_months: int | None = None, window: int = 6) -> DataFrame:
    """Retrain or review the models from drift, holdout significance, lift size and model age."""
    age = ws.params.model_age_months if model_age_months is None else model_age_months
    drift = feature_drift_psi(ws).agg(
        F.count_if(F.col("status") == "RED").alias("_red"), F.count_if(F.col("status") == "YELLOW").alias("_yellow")
    )
    sig = feedback.ab_significance(ws).where(F.col("window_months") == window).select("z", "lift_pp")
    sig1 = sig.agg(F.first("z").alias("z"), F.first("lift_pp").alias("lift_pp"))
    d = drift.crossJoin(sig1)
    reasons = [
        ("DRIFT_RED", F.col("_red") > 0),
        ("DRIFT_YELLOW", F.col("_yellow") >= 3),
        ("NOT_SIGNIFICANT", F.col("z").isNull() | (F.abs("z") < 1.96)),
        ("LOW_LIFT", F.coalesce(F.col("lift_pp") < 2, F.lit(False))),
        ("AGE_12", F.lit(age >= 12)),
        ("AGE_6", F.lit(age >= 6)),
    ]
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in reasons]))
    d = d.select(codes.alias("_codes"))
    hard = ["DRIFT_RED", "NOT_SIGNIFICANT", "LOW_LIFT", "AGE_12"]
    return d.select(
        F.exists("_codes", lambda c: c.isin(*hard)).alias("retrain"),
        (F.size("_codes") > 0).alias("review"),
        F.array_join("_codes", ",").alias("reasons"),
    )


def _table_profile_sql() -> str:
    from tierwise.sources.schemas import SCHEMAS

    parts = []
    for name in SOURCE_TABLES:
        for f in SCHEMAS[name].fields:
            col = f'"{f.name}"'
            if isinstance(f.dataType, _NUMERIC):
                zeros = f"count(*) FILTER (WHERE {col} = 0)"
            elif isinstance(f.dataType, T.StringType):
                zeros = f"count(*) FILTER (WHERE {col} = '')"
            else:
                zeros = "CAST(NULL AS BIGINT)"
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"(SELECT count(DISTINCT cust_id) FROM {name}) AS distinct_customers, "
                f"count(*) - count({col}) AS nulls, {zeros} AS zeros FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect, source tables as views) of table_profile: one
# aggregate per declared column of the five source tables.
TABLE_PROFILE_SQL = _table_profile_sql()


CLASS_WEIGHTS_TAIL = """,
lab AS (
  SELECT CASE WHEN r.post_redemptions = 0 THEN 0 WHEN NOT b.redeemed_before THEN 1 ELSE 2 END AS y
  FROM grid g JOIN before b USING (cust_id, t0) JOIN post_red r USING (cust_id, t0)
  WHERE g.t0 < DATE '2024-10-01'
),
c AS (SELECT y, count(*) AS n_c FROM lab GROUP BY y)
SELECT CAST(y AS INTEGER) AS y, n_c, (SELECT sum(n_c) FROM c) / ((SELECT count(*) FROM c) * n_c) AS weight FROM c
"""


def class_weights_sql() -> str:
    """Reference SQL (DuckDB dialect) of class_weights with default parameters."""
    from tierwise.plans.features import LABELS_SQL_BODY
    from tierwise.plans.population import _POPULATION_CTES

    return _POPULATION_CTES.rstrip() + LABELS_SQL_BODY.rstrip() + CLASS_WEIGHTS_TAIL
