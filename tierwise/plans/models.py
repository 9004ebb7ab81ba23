"""Model training and scoring on the panel with ``pyspark.ml``.

Rows are the customer x cut-off panel; the split is temporal (train before
``train_end``, validation to ``valid_end``, test after). Models learn from the
columns of ``model_inputs`` (targets never included), nulls filled with 0 and
assembled once into a vector that every model shares. A model that is stored is
loaded and never fitted again, in this session or another; otherwise it is fitted
on the training cut-offs and stored with its metadata. ``retrain`` makes new
versions. Models are applied to panel rows with ``transform``, a map-only stage.
"""

from __future__ import annotations

import datetime as dt
import json
import warnings
from collections.abc import Callable, Sequence

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.operators.ranking import rank_within
from tierwise.plans import panel as panel_mod
from tierwise.plans.context import Workspace, job
from tierwise.plans.model_inputs import TRAIN, VALIDATION, input_names, model_inputs, model_root
from tierwise.sources import model_store
from tierwise.sources.model_store import StoredModels
from tierwise.sources.storage import pinned

KEY = ["cust_id", "t0"]
RETAILER_CLASSES = ("STOREA", "STOREB", "STOREC", "STORED")
FOREST = {"numTrees": 40, "maxDepth": 8, "seed": 42, "subsamplingRate": 0.8}
BOOSTED = {"maxIter": 30, "maxDepth": 5, "seed": 42}


# -- shared inputs ---------------------------------------------------------------


def model_rows(ws: Workspace) -> DataFrame:
    """Panel keys, the feature vector, targets and the temporal split."""

    def build():
        names = input_names(ws)
        filled = model_inputs(ws).select(*KEY, "split", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(filled).select(*KEY, "features", "split")
        targets = panel_mod.customer_snapshot_panel(ws).select(*KEY, *panel_mod.TARGET_COLUMNS)
        return vectors.join(targets, KEY)

    return ws.stage("model_rows", build)


def stored(ws: Workspace, name: str) -> StoredModels | None:
    """The newest stored version of `name`, read once for a workspace."""
    held = ws.__dict__.setdefault("_models", {})
    root = model_root(ws)
    if name not in held and root:
        found = model_store.latest(ws.spark, root, name)
        if found:
            held[name] = found
    return held.get(name)


def store(ws: Workspace, name: str, models: Sequence[Model], metadata: dict) -> StoredModels:
    """Keep `models` as the newest version of `name`."""
    known = {**metadata, "params": {k: str(v) for k, v in ws.params.__dict__.items()}}
    root = model_root(ws)
    made = model_store.save(ws.spark, root, name, models, known) if root else StoredModels(0, json.loads(json.dumps(known, default=str)), list(models))
    ws.__dict__.setdefault("_models", {})[name] = made
    return made


def fitted(ws: Workspace, name: str, fit: Callable[[], tuple[Sequence[Model], dict]]) -> StoredModels:
    """The stored models of `name`. They are fitted only if none are stored, and ``Params.extra['fit'] = False``
    forbids even that (LookupError)."""
    found = stored(ws, name)
    if found is None:
        if not ws.params.extra.get("fit", True):
            raise LookupError(f"no stored model {name!r} under {model_root(ws)}")
        models, metadata = fit()
        found = store(ws, name, models, {"features": input_names(ws), **metadata})
    return found


def scoring_rows(ws: Workspace, model: StoredModels, t0: dt.date | None = None) -> DataFrame:
    """Panel rows (of one cut-off, if given) with the features in the order that `model` was fitted with.

    A feature that the panel no longer has counts as 0, with a warning; new ones are left out.
    """
    rows = model_rows(ws) if t0 is None else model_rows(ws).where(F.col("t0") == F.lit(t0))
    names, wanted = input_names(ws), model.metadata["features"]
    if names == wanted:
        return rows
    missing = sorted(set(wanted) - set(names))
    if missing:
        warnings.warn(f"features missing from the panel count as 0: {missing}", stacklevel=2)
    values = vector_to_array("features")
    return rows.withColumn("features", array_to_vector(F.array(*[values[names.index(c)] if c in names else F.lit(0.0) for c in wanted])))


def _train(ws: Workspace) -> DataFrame:
    return model_rows(ws).where(F.col("split") == TRAIN)


def probabilities(df: DataFrame, k: int, col: str = "probability") -> list[Column]:
    """Class probabilities of a fitted classifier, renormalised to sum to 1."""
    arr = vector_to_array(F.col(col))
    # a class absent from the training rows has no slot in the vector: probability 0
    probs = [F.coalesce(F.try_element_at(arr, F.lit(i + 1)), F.lit(0.0)) for i in range(k)]
    total = sum(probs, F.lit(0.0))
    return [F.when(total > 0, q / total).otherwise(F.lit(1.0 / k)) for q in probs]


# -- step 1: propensity ------------------------------------------------------------


def class_weight_col(ws: Workspace, rows: DataFrame) -> DataFrame:
    """Add weight n / (k n_c) of the row's class (computed on `rows`)."""
    c = rows.groupBy("y").agg(F.count(F.lit(1)).alias("_nc"))
    tot = c.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = c.crossJoin(tot).select("y", (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("w"))
    return rows.join(F.broadcast(w), "y")


def fit_one_vs_rest(train: DataFrame, settings: dict, classes: int = 3) -> list[Model]:
    """One class-weighted boosted-tree model per class (label == k against the rest).

    ``GBTClassifier`` is binary, so the three-class propensity is three binary
    models whose probabilities are renormalised to sum to one."""
    out = []
    for k in range(classes):
        rows = train.withColumn("label_k", (F.col("y") == k).cast("double"))
        gbt = GBTClassifier(featuresCol="features", labelCol="label_k", weightCol="w", **settings)
        out.append(gbt.fit(rows))
    return out


def propensity_fit(ws: Workspace) -> StoredModels:
    """One model for each class, with the settings that the last search found best."""

    def fit():
        best = stored(ws, "propensity_settings")
        settings = best.metadata["setting"] if best else BOOSTED
        return fit_one_vs_rest(class_weight_col(ws, _train(ws)), settings), {
            "kind": "three-class redemption propensity, one-vs-rest boosted trees", "settings": settings,
        }

    return fitted(ws, "propensity", fit)


def score_propensity(class_models: list[Model], rows: DataFrame) -> DataFrame:
    """p0, p1, p2 (renormalised one-vs-rest probabilities), p_any and the predicted class."""
    s = rows
    for k, m in enumerate(class_models):
        m = m.copy()
        m.setProbabilityCol(f"_prob{k}").setRawPredictionCol(f"_raw{k}").setPredictionCol(f"_pred{k}")
        s = m.transform(s)
    raw = [vector_to_array(f"_prob{k}")[1] for k in range(len(class_models))]
    total = sum(raw, F.lit(0.0))
    probs = [F.when(total > 0, q / total).otherwise(F.lit(1.0 / len(raw))) for q in raw]
    out = s.select(*KEY, *[q.alias(f"p{k}") for k, q in enumerate(probs)], *[c for c in rows.columns if c not in KEY])
    pred = F.when((F.col("p0") >= F.col("p1")) & (F.col("p0") >= F.col("p2")), 0).when(F.col("p1") >= F.col("p2"), 1).otherwise(2)
    return out.withColumn("p_any", 1 - F.col("p0")).withColumn("pred", pred.cast("int"))


@job
def propensity_model(ws: Workspace, t0: dt.date | None = None) -> DataFrame:
    """Three-class redemption propensity (class-weighted one-vs-rest boosted trees) scored on every panel row,
    or those of one cut-off."""
    model = propensity_fit(ws)
    return score_propensity(model.models, scoring_rows(ws, model, t0)).select(*KEY, "p0", "p1", "p2", "p_any", "pred")


@job
def propensity_logistic_fallback(ws: Workspace) -> DataFrame:
    """Binary logistic model of any redemption in the next 12 months."""

    def fit():
        train = _train(ws).withColumn("label", (F.col("y") >= 1).cast("double"))
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, standardization=True)
        return [lr.fit(train)], {"kind": "binary logistic fallback"}

    model = fitted(ws, "propensity_logistic", fit)
    return model.models[0].transform(scoring_rows(ws, model)).select(*KEY, vector_to_array("probability")[1].alias("p_any"))


# -- steps 2-4: retailer, points, revenue --------------------------------------------


@job
def retailer_model(ws: Workspace, classes: Sequence[str] = RETAILER_CLASSES, t0: dt.date | None = None) -> DataFrame:
    """Retailer of the next redemptions: top two stores and the first one's probability."""
    classes = list(classes)

    def fit():
        idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("target_retailer")) - 1
        train = _train(ws).where(F.col("target_retailer").isin(*classes)).withColumn("label", idx.cast("double"))
        rf = RandomForestClassifier(featuresCol="features", labelCol="label", **FOREST)
        return [rf.fit(train)], {"kind": "retailer", "classes": classes}

    model = fitted(ws, "retailer", fit)
    names = F.array(*[F.lit(c) for c in model.metadata["classes"]])
    s = model.models[0].transform(scoring_rows(ws, model, t0))
    probs = probabilities(s, len(model.metadata["classes"]))
    ranked = F.array_sort(F.array(*[F.struct((-q).alias("q"), F.lit(i).alias("i")) for i, q in enumerate(probs)]))
    s = s.select(*KEY, ranked.alias("_r"))
    return s.select(
        *KEY,
        F.element_at(names, F.col("_r")[0]["i"] + 1).alias("retailer_1"),
        F.element_at(names, F.col("_r")[1]["i"] + 1).alias("retailer_2"),
        (-F.col("_r")[0]["q"]).alias("confidence"),
    )


def points_if_redeemed(ws: Workspace, t0: dt.date | None = None) -> DataFrame:
    """Points a customer redeems in the next 12 months, supposing they redeem."""

    def fit():
        train = _train(ws).where(F.col("post_points") > 0).withColumn("label", F.col("post_points").cast("double"))
        rf = RandomForestRegressor(featuresCol="features", labelCol="label", **FOREST)
        return [rf.fit(train)], {"kind": "redeemed points on redeemers"}

    model = fitted(ws, "redeemed_points", fit)
    s = model.models[0].transform(scoring_rows(ws, model, t0))
    return s.select(*KEY, F.greatest(F.col("prediction"), F.lit(0.0)).alias("points_if_redeem"))


@job
def redeemed_points_model(ws: Workspace, t0: dt.date | None = None) -> DataFrame:
    """Points redeemed in the next 12 months if the customer redeems, and weighted by propensity."""
    s = points_if_redeemed(ws, t0).join(propensity_model(ws, t0).select(*KEY, "p_any"), KEY)
    return s.select(*KEY, "points_if_redeem", (F.col("points_if_redeem") * F.col("p_any")).alias("expected_points"))


@job
def revenue_model(ws: Workspace, t0: dt.date | None = None) -> DataFrame:
    """Two-stage revenue: P(any revenue) times the amount predicted on the log scale."""

    def fit():
        any_revenue = _train(ws).withColumn("label", (F.col("post_revenue") > 0).cast("double"))
        amount = _train(ws).where(F.col("post_revenue") > 0).withColumn("label", F.log1p("post_revenue"))
        stages = [RandomForestClassifier(featuresCol="features", labelCol="label", **FOREST).fit(any_revenue),
                  RandomForestRegressor(featuresCol="features", labelCol="label", **FOREST).fit(amount)]
        return stages, {"kind": "revenue: any revenue, then log amount on positives"}

    model = fitted(ws, "revenue", fit)
    rows = scoring_rows(ws, model, t0).select(*KEY, "features")
    s1 = model.models[0].transform(rows).select(*KEY, "features", vector_to_array("probability")[1].alias("p_revenue"))
    s2 = model.models[1].transform(s1).select(*KEY, "p_revenue", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("revenue_if_any"))
    return s2.withColumn("expected_revenue", F.col("p_revenue") * F.col("revenue_if_any"))


@job
def cascade_forecast(ws: Workspace, t0: dt.date | None = None, threshold: float = 0.3) -> DataFrame:
    """Whether, where and how much each customer redeems in the 12 months after a cut-off, and their revenue.

    Retailer and points are forecast only for customers whose propensity exceeds `threshold`; revenue for all.
    """
    t0 = t0 or ws.params.last_t0
    passes = F.col("p_any") > threshold
    d = propensity_model(ws, t0).select(*KEY, "p_any", passes.alias("passes"))
    d = d.join(retailer_model(ws, t0=t0), KEY).join(points_if_redeemed(ws, t0), KEY).join(revenue_model(ws, t0), KEY)
    return d.select(
        *KEY, "p_any", "passes", F.when(F.col("passes"), F.col("retailer_1")).alias("retailer"),
        F.when(F.col("passes"), F.col("points_if_redeem")).otherwise(0.0).alias("points"), F.col("expected_revenue").alias("revenue"),
    )


# -- tuning, importance, monthly scoring ----------------------------------------------

SEARCH_GRID = (
    {"maxIter": 20, "maxDepth": 3},
    {"maxIter": 30, "maxDepth": 5},
    {"maxIter": 40, "maxDepth": 6, "stepSize": 0.05},
)


def _macro_f1(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Macro F1 of (y, pred) per group of `by`, from per-class counts."""
    by = list(by)
    rows = []
    for k in range(3):
        rows.append(
            scored.groupBy(*by).agg(
                F.count_if((F.col("y") == k) & (F.col("pred") == k)).alias("tp"),
                F.count_if((F.col("y") != k) & (F.col("pred") == k)).alias("fp"),
                F.count_if((F.col("y") == k) & (F.col("pred") != k)).alias("fn"),
            )
        )
    out = None
    for r in rows:
        f1 = F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
                    2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0)
        r = r.select(*by, f1.alias("f1"))
        out = r if out is None else out.unionByName(r)
    return out.groupBy(*by).agg(F.avg("f1").alias("macro_f1"))


@job
def hyperparameter_search(ws: Workspace) -> DataFrame:
    """Boosted-tree settings of the propensity model fitted on the training cut-offs and compared by
    macro F1 on the validation cut-offs."""
    valid = model_rows(ws).where(F.col("split") == VALIDATION)
    train = class_weight_col(ws, _train(ws))
    out = []
    for i, setting in enumerate(SEARCH_GRID):
        s = score_propensity(fit_one_vs_rest(train, {**setting, "seed": ws.params.seed}), valid)
        f1 = _macro_f1(s).first()["macro_f1"]
        out.append((i, json.dumps(setting, sort_keys=True), float(f1) if f1 is not None else None))
    best = max((r for r in out if r[2] is not None), key=lambda r: (r[2], -r[0]), default=None)
    if best:  # the next fit of the propensity model uses it
        store(ws, "propensity_settings", [], {"setting": {**SEARCH_GRID[best[0]], "seed": ws.params.seed}, "macro_f1": best[2]})
    df = ws.spark.createDataFrame(out, "setting_id int, setting string, macro_f1 double")
    best = F.max("macro_f1").over(Window.partitionBy())
    return df.withColumn("best", F.col("macro_f1") == best)


@job
def permutation_importance(ws: Workspace, repeats: int = 3) -> DataFrame:
    """Drop in validation macro F1 when one feature is shuffled across rows, averaged over permutations.

    All (feature, repeat) permutations are built in one job: the validation rows are
    ranked by key and, per (feature, repeat), by an md5 draw; the row at key rank r
    takes the feature value of the row at draw rank r."""
    model = propensity_fit(ws).models
    feats = input_names(ws)
    valid = model_rows(ws).where(F.col("split") == VALIDATION).select(*KEY, "y", vector_to_array("features").alias("x"))
    base = _macro_f1(score_propensity(model, valid.select(*KEY, "y", _vec("x")))).first()["macro_f1"]
    fr = ws.spark.createDataFrame([(i, f, r) for i, f in enumerate(feats) for r in range(repeats)],
                                  "fi int, feature string, rep int")
    cross = valid.crossJoin(F.broadcast(fr))
    draw = F.md5(F.concat_ws("|", "cust_id", F.date_format("t0", "yyyy-MM-dd"), "feature", F.col("rep").cast("string")))
    # one window partition per (feature, repeat): the validation rows, spread over tasks by group
    g = Window.partitionBy("fi", "rep")
    by_key = cross.withColumn("_r", F.row_number().over(g.orderBy("cust_id", "t0")))
    by_draw = cross.select("fi", "rep", F.col("x")[F.col("fi")].alias("_v"), F.row_number().over(
        g.orderBy(draw, F.col("cust_id"), F.col("t0"))).alias("_r"))
    perm = by_key.join(by_draw.select("fi", "rep", "_r", "_v"), ["fi", "rep", "_r"])
    swapped = F.transform("x", lambda v, i: F.when(i == F.col("fi"), F.col("_v")).otherwise(v))
    perm = perm.select(*KEY, "y", "fi", "feature", "rep", _vec(swapped))
    f1 = _macro_f1(score_propensity(model, perm), ["feature", "rep"])
    imp = f1.groupBy("feature").agg((F.lit(base) - F.avg("macro_f1")).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return imp.select("feature", "importance", F.row_number().over(w).alias("rank"))


def _vec(arr) -> Column:
    return array_to_vector(F.col(arr) if isinstance(arr, str) else arr).alias("features")


@job
def monthly_scoring(ws: Workspace, month: dt.date | None = None) -> DataFrame:
    """Score one cut-off's customers with the stored models: class probabilities, retailer, expected points and
    revenue, the uplift of redeeming, and the priority, action, channel and timing that the rules make of them.
    Ranked by expected value (p_any x expected revenue)."""
    from tierwise.plans import decisions, segmentation, uplift

    t0 = month or ws.params.last_t0
    d = propensity_model(ws, t0).join(retailer_model(ws, t0=t0), KEY).join(points_if_redeemed(ws, t0), KEY)
    d = d.join(revenue_model(ws, t0), KEY).join(uplift.predicted_uplift(ws, t0), KEY)
    seg = segmentation.kmeans_segments(ws).where(F.col("t0") == F.lit(t0)).select(*KEY, "cluster")
    d = d.join(seg, KEY).join(F.broadcast(segmentation.segment_names(ws)), "cluster", "left")
    d = d.withColumn("expected_points", F.col("points_if_redeem") * F.col("p_any"))
    d = d.withColumn("expected_value", F.col("p_any") * F.col("expected_revenue"))
    scores = d.select(*KEY, F.col("p_any").alias("propensity"), "uplift", F.col("segment_name").alias("segment"))
    rules = decisions.with_rules(decisions.rule_inputs(ws, t0, uplift.uplift_thresholds(ws)).join(scores, KEY))
    d = d.join(rules.select(*KEY, "priority", "action", "channel", "timing"), KEY)
    ranked = rank_within(d, [], [F.col("expected_value").desc(), F.col("cust_id").asc()], rank_col="rank")
    return ranked.select(
        *KEY, "rank", "p0", "p1", "p2", "p_any", "pred", "retailer_1", "retailer_2", "confidence",
        "points_if_redeem", "expected_points", "p_revenue", "expected_revenue", "expected_value", "uplift", "cluster",
        "segment_name", "priority", "action", "channel", "timing", F.lit(ws.params.run_date).alias("scoring_date"),
    )


def write_scored(scored: DataFrame, table_path: str, csv_path: str) -> None:
    """Add the month's scored list to the scored table, by cut-off (a rerun replaces its own month only), and
    write a CSV copy for the marketing upload, its files in rank order."""
    scored = pinned(scored)
    scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("t0").parquet(table_path)
    scored.orderBy("rank").write.mode("overwrite").option("header", True).csv(csv_path)
