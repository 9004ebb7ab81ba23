"""Loading raw monthly extracts into the partitioned ledgers, with a quarantine.

Each ledger has a key (tran_id, redemption_id, or customer x month end), a
partition column and a rule that picks the current row among rows sharing the
key. Loading a batch is a merge:

1. rows failing the checks go to the quarantine with the first failed reason;
2. the ledger partitions touched by the batch - the batch's own partitions and
   those already holding one of its keys - are read back, unioned with the
   batch and reduced to one row per key with the pick rule;
3. only those partitions are overwritten (dynamic partition overwrite).

The snapshot table is keyed inside its partition (customer x month end), so a
reloaded month simply replaces that month. A stream can't tell a reload from the
second file of one load, so it merges snapshot months too.

The pick rule is a total order, so the merge is associative and idempotent:
loading months in any order, rerunning a month, or replaying a batch after a
stop gives the same ledger as loading the whole table at once. The merged
frame is checkpointed to the session's checkpoint folder before the write, so
the partitions being replaced are never read while they are written.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.dedupe import latest_per_key
from tierwise.plans.context import Workspace, job
from tierwise.sources.schemas import SCHEMAS
from tierwise.sources.storage import path_exists


@dataclass(frozen=True)
class LedgerSpec:
    """How one source table becomes a ledger."""

    source: str
    keys: tuple[str, ...]
    partition: str
    order: tuple  # pick rule: largest tuple wins
    required: tuple[str, ...]
    date_col: str | None  # load month must not precede this date's month
    replace_partitions: bool = False  # a reload replaces its partitions instead of merging into them


def _not_null_tier() -> Column:
    return F.col("cat_cust_name").isNotNull()


PURCHASES = LedgerSpec(
    source="purchase_txn", keys=("tran_id",), partition="mes", order=("mes", "tran_amt"),
    required=("cust_id", "tran_id", "tran_date", "mes", "tran_amt"), date_col="tran_date",
)
REDEMPTIONS = LedgerSpec(
    source="redemption_txn", keys=("redemption_id",), partition="mes", order=("mes", "redemption_points_amt"),
    required=("cust_id", "redemption_id", "redemption_date", "mes", "redemption_points_amt"), date_col="redemption_date",
)
SNAPSHOTS = LedgerSpec(
    source="member_snapshot", keys=("cust_id", "partition_date"), partition="partition_date",
    order=("cust_stock_point_amt", "_tier_known"), required=("cust_id", "partition_date"), date_col=None,
    replace_partitions=True,
)


def _reason(spec: LedgerSpec) -> Column:
    """First failed check of a row, null when the row is accepted."""
    r = F.lit(None).cast("string")
    checks: list[tuple[Column, str]] = [(F.col(c).isNull(), f"NULL_{c.upper()}") for c in spec.required]
    if spec.date_col:
        checks.append((F.col("mes") < F.trunc(F.col(spec.date_col), "month"), "LOAD_BEFORE_EVENT_MONTH"))
    if spec.source == SNAPSHOTS.source:
        checks.append((F.col("partition_date") != F.last_day("partition_date"), "NOT_MONTH_END"))
    for cond, code in reversed(checks):
        r = F.when(cond, F.lit(code)).otherwise(r)
    return r


def split_checked(raw: DataFrame, spec: LedgerSpec) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a `reason` column)."""
    tagged = raw.withColumn("_reason", _reason(spec))
    accepted = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, rejected


def current_rows(accepted: DataFrame, spec: LedgerSpec) -> DataFrame:
    """One row per key by the pick rule (remaining columns break exact ties)."""
    cols = accepted.columns
    order = [F.col(o) if o != "_tier_known" else _not_null_tier() for o in spec.order]
    return latest_per_key(accepted, list(spec.keys), order).select(*cols)


def ingest_table(spark: SparkSession, base: str, spec: LedgerSpec) -> DataFrame:
    """The ledger built from the whole source table at once."""
    from tierwise.sources.tables import read_source

    accepted, _ = split_checked(read_source(spark, base, spec.source), spec)
    return current_rows(accepted, spec)


def _materialize(df: DataFrame) -> DataFrame:
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) before merging into a ledger")
    return df.checkpoint(eager=True)


def merge_batch(batch: DataFrame, spec: LedgerSpec, ledger_path: str, quarantine_path: str) -> None:
    """Merge one batch of raw rows into the ledger at `ledger_path` (see module notes)."""
    spark = batch.sparkSession
    schema = SCHEMAS[spec.source]
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    accepted, rejected = split_checked(batch, spec)
    # quarantine: rejects are kept once each (replaying a batch adds nothing), by load partition
    part = "load_partition"
    rej = rejected.withColumn(part, F.coalesce(F.col(spec.partition).cast("string"), F.lit("unknown")))
    if path_exists(spark, quarantine_path):
        prev = spark.read.schema(rej.schema).parquet(quarantine_path)
        rej = rej.unionByName(prev.join(F.broadcast(rej.select(part).distinct()), part, "left_semi"))
    _materialize(rej.distinct()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        part
    ).parquet(quarantine_path)
    new, touched = accepted, set()
    if not spec.replace_partitions and path_exists(spark, ledger_path):
        old = spark.read.schema(schema).parquet(ledger_path)
        keys = list(spec.keys)
        touched_keys = old.join(new.select(*keys).distinct(), keys, "left_semi")
        touched = {r[0] for r in touched_keys.select(spec.partition).distinct().collect()}  # months
        parts = touched | {r[0] for r in new.select(spec.partition).distinct().collect()}
        new = new.unionByName(old.where(F.col(spec.partition).isin(*parts)) if parts else old.limit(0))
    # rebalanced, a large month is written by many tasks and a small one by a single task
    merged = _materialize(current_rows(new, spec).hint("rebalance", spec.partition))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(spec.partition).parquet(
        ledger_path
    )
    # a month whose rows have all been restated into others is left without rows
    kept = {r[0] for r in merged.select(spec.partition).distinct().collect()} if touched else set()
    nothing = spark.createDataFrame([], schema).drop(spec.partition)
    for emptied in sorted(touched - kept):
        nothing.write.mode("overwrite").parquet(f"{ledger_path}/{spec.partition}={emptied.isoformat()}")


def load_months(spark: SparkSession, raw: DataFrame, spec: LedgerSpec, ledger_path: str, quarantine_path: str,
                months: Sequence | None = None) -> None:
    """Load the raw rows of the given load months (all when None) one month at a time."""
    if months is None:
        months = [r[0] for r in raw.select(spec.partition).distinct().orderBy(spec.partition).collect()]
    for m in months:
        cond = F.col(spec.partition).isNull() if m is None else F.col(spec.partition) == F.lit(m)
        merge_batch(raw.where(cond), spec, ledger_path, quarantine_path)


def ledger_paths(root: str, spec: LedgerSpec) -> tuple[str, str]:
    return os.path.join(root, spec.source, "ledger"), os.path.join(root, spec.source, "quarantine")


@job
def ingest_purchases(ws: Workspace) -> DataFrame:
    """Purchase ledger: checked rows, one current row per tran_id (latest load, then largest amount)."""
    return ingest_table(ws.spark, ws.base, PURCHASES)


@job
def ingest_redemptions(ws: Workspace) -> DataFrame:
    """Redemption ledger: checked rows, one current row per redemption_id."""
    return ingest_table(ws.spark, ws.base, REDEMPTIONS)


@job
def ingest_member_snapshot(ws: Workspace) -> DataFrame:
    """Snapshot table: checked month-end rows, one per (customer, month end), largest balance then known tier."""
    return ingest_table(ws.spark, ws.base, SNAPSHOTS)


def _ledger_sql(spec: LedgerSpec) -> str:
    """Reference SQL (DuckDB dialect) of a whole-table ledger load: checks, then one row per key,
    remaining columns breaking ties in the order of the declared schema."""
    names = SCHEMAS[spec.source].fieldNames()
    checks = [f"{c} IS NOT NULL" for c in spec.required]
    if spec.date_col:
        checks.append(f"mes >= CAST(date_trunc('month', {spec.date_col}) AS DATE)")
    if spec is SNAPSHOTS:
        checks.append("partition_date = last_day(partition_date)")
    order = [f"{o} DESC" for o in spec.order if o != "_tier_known"]
    if "_tier_known" in spec.order:
        order.append("(cat_cust_name IS NOT NULL) DESC")
    order += [f"{c} DESC NULLS LAST" for c in names if c not in spec.keys]
    return (
        f"SELECT {', '.join(names)} FROM {spec.source}\n"
        f"WHERE {' AND '.join(checks)}\n"
        f"QUALIFY row_number() OVER (PARTITION BY {', '.join(spec.keys)} ORDER BY {', '.join(order)}) = 1"
    )


# Reference SQL of the three ledgers loaded from whole tables; tests compare the jobs with it.
INGEST_PURCHASES_SQL = _ledger_sql(PURCHASES)
INGEST_REDEMPTIONS_SQL = _ledger_sql(REDEMPTIONS)
INGEST_MEMBER_SNAPSHOT_SQL = _ledger_sql(SNAPSHOTS)
