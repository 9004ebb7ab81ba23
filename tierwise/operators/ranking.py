"""Distributed rank within a few large groups, running totals, and ntile on top of them.

A window ``row_number().over(partitionBy(g).orderBy(k))`` sends a whole group to
one task; with a handful of groups (cut-offs, strata) each holding millions of
rows that is a single-task bottleneck. Instead rows are range-partitioned on
(group, order) and sorted, and that frame is stored once. Each partition's
per-group offset is the count of that group in the partitions before it. All
tasks share the work and no group meets one task whole.

The ranged frame must be stored: two branches of one plan would each draw their
own range boundaries, and offsets of one don't fit the rows of the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.sources.storage import stored

_HELPERS = ("_part", "_row", "_first", "_before", "_size")


def _ranged(df: DataFrame, by: list[str], order: Sequence[Column], weight: Column) -> DataFrame:
    """Rows with their partition, row id, the group's first row id there, the group's `weight` in
    earlier partitions and in all. The offsets have at most one row for each partition and group."""
    keys = [F.col(b).asc() for b in by] + list(order)
    rows = stored(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    sums = rows.groupBy("_part", *by).agg(F.min("_row").alias("_low"), F.sum(weight).alias("_own"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("_part").alias("_p"),
        *[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)],
        F.col("_low").alias("_first"),
        F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_own").over(Window.partitionBy(*by)).alias("_size"),
    )
    same = F.col("_part") == F.col("_p")
    for i, b in enumerate(by):
        same &= F.col(b).eqNullSafe(F.col(f"_by{i}"))
    return rows.join(F.broadcast(offsets), same).drop("_p", *[f"_by{i}" for i in range(len(by))])


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], rank_col: str = "rank",
                size_col: str | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of the row inside its `by` group under `order`.

    `order` must be a total order inside a group (append key columns as tie-breaks).
    `by` should have few distinct values (cut-offs, strata); null is a group of its own.
    With ``size_col`` the group size is added too.
    """
    out = _ranged(df, list(by), order, F.lit(1))
    out = out.withColumn(rank_col, F.col("_before") + F.col("_row") - F.col("_first") + 1)
    if size_col:
        out = out.withColumn(size_col, F.col("_size"))
    return out.drop(*_HELPERS)


def running_total(df: DataFrame, by: Sequence[str], order: Sequence[Column], weight: str, total_col: str,
                  size_col: str) -> DataFrame:
    """Add the sum of `weight` over the group's rows up to and with this one, and over the whole group."""
    here = Window.partitionBy("_part", *by).orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    out = _ranged(df, list(by), order, F.col(weight))
    out = out.withColumn(total_col, F.col("_before") + F.sum(weight).over(here)).withColumn(size_col, F.col("_size"))
    return out.drop(*_HELPERS)


def ntile_from_rank(rank: Column, size: Column, n: int) -> Column:
    """Tile 1..n of a 1-based rank in a group of `size` rows; tiles differ by at most one row,
    larger tiles first (the SQL NTILE rule)."""
    q = F.floor(size / n)
    r = size - q * n
    big = r * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rank - big - 1) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")
