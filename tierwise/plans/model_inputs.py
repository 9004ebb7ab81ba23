"""The panel as model inputs: text as codes, flags and numbers as numbers, no targets.

A text feature becomes the position of its value among those of the training cut-offs, in
code-point order with null last; a value that training never saw is -1. The lists of values are
stored beside the models, so that scoring gives a value the code the models were fitted with.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tierwise.operators.ranking import rank_within
from tierwise.plans import panel as panel_mod
from tierwise.plans.context import Workspace, job
from tierwise.sources.storage import path_exists

KEY = ["cust_id", "t0"]
CODED = ("tier", "gender", "city", "dominant_store", "state")
TRAIN, VALIDATION, TEST = "TRAIN", "VALIDATION", "TEST"


def split_col(ws: Workspace) -> Column:
    """Which part of the temporal split a cut-off belongs to."""
    p = ws.params
    return F.when(F.col("t0") < p.train_end, TRAIN).when(F.col("t0") < p.valid_end, VALIDATION).otherwise(TEST)


def model_root(ws: Workspace) -> str | None:
    """Where models and code lists are kept: ``Params.extra['model_dir']``, or a folder for these tables in
    the session's checkpoint folder. None if there is neither."""
    root = ws.params.extra.get("model_dir")
    folder = ws.spark.sparkContext.getCheckpointDir()
    return root or (os.path.join(folder, "models", ws.base.strip("/").replace("/", "_").replace(":", "_")) if folder else None)


def learned_codes(rows: DataFrame) -> DataFrame:
    """(feature, value, code) of the distinct values of every coded column of `rows`."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CODED]))
    values = rows.select(cells.alias("c")).select("c.*").distinct()
    ranked = rank_within(values, ["feature"], [F.col("value").isNull().asc(), F.col("value").asc()], rank_col="code")
    return ranked.select("feature", "value", (F.col("code") - 1).cast("int").alias("code"))


def code_lists(ws: Workspace) -> DataFrame:
    """The stored lists; learned from the training cut-offs and stored if there are none yet."""

    def build():
        return learned_codes(panel_mod.customer_snapshot_panel(ws).where(F.col("t0") < ws.params.train_end))

    root = model_root(ws)
    if root is None:
        return ws.stage("code_lists", build)
    path = f"{root}/code_lists"
    if not path_exists(ws.spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return ws.spark.read.schema("feature string, value string, code int").parquet(path)


def encoded(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """`rows` with `<feature>_code` in place of each coded column."""
    for c in CODED:
        values = codes.where(F.col("feature") == c).select(F.col("value").alias("_value"), F.col("code").alias(f"{c}_code"))
        rows = rows.join(F.broadcast(values), F.col(c).eqNullSafe(F.col("_value")), "left").drop("_value", c)
        rows = rows.withColumn(f"{c}_code", F.coalesce(f"{c}_code", F.lit(-1)))
    return rows


def model_inputs(ws: Workspace) -> DataFrame:
    """cust_id, t0, split, the codes, flags as 0 or 1, and all numeric features. Nulls stay null."""

    def build():
        panel = panel_mod.customer_snapshot_panel(ws)
        flags = {f.name for f in panel.schema.fields if isinstance(f.dataType, BooleanType)}
        numbers = [F.col(c).cast("int").alias(c) if c in flags else F.col(c) for c in panel_mod.feature_columns(panel)]
        found = encoded(panel.select(*KEY, split_col(ws).alias("split"), *CODED, *numbers), code_lists(ws))
        without_targets(found.columns)
        return found

    return ws.stage("model_inputs", build)


def without_targets(columns: list[str]) -> list[str]:
    """`columns`; raises ValueError if what happens after the cut-off is among them."""
    leaked = sorted(set(columns) & {*panel_mod.TARGET_COLUMNS, "redeemed_before"})
    if leaked:
        raise ValueError(f"target columns among model inputs: {leaked}")
    return columns


def input_names(ws: Workspace) -> list[str]:
    """The columns that models learn from."""
    return [c for c in model_inputs(ws).columns if c not in (*KEY, "split")]


def write_model_inputs(ws: Workspace, path: str) -> None:
    """Write the whole input table by cut-off; a rerun replaces its own cut-offs."""
    table = model_inputs(ws).hint("rebalance", "t0")
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("t0").parquet(path)


@job
def model_input_table(ws: Workspace) -> DataFrame:
    """Codes of the text features and the activity flag of every panel row, with its part of the temporal split."""
    return model_inputs(ws).select(*KEY, "split", *[f"{c}_code" for c in CODED], "active")
