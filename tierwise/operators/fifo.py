"""Settle withdrawals against the oldest deposits, without walking through either one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Amounts are added exactly; six decimals leave room for 10^32.
EXACT = "decimal(28,6)"


def oldest_first(deposits: DataFrame, withdrawals: DataFrame, key: str, day: str, amount: str) -> DataFrame:
    """Parts of deposits with the day that used them: `key`, deposited, withdrawn (null: never used), amount.

    In order of days, a withdrawal uses its key's oldest unused deposits among those of its day or
    before. What they don't cover uses up nothing later. Rows of one day are one deposit and one
    withdrawal, so their order doesn't matter, and a key has no more rows than days however busy it is.
    Null, negative and non-finite amounts count as 0; rows without a day are left out; deposits
    without a key are never used.

    By any day the total used is the total asked for, less the largest shortfall up to then. Deposits
    and withdrawals then cover the same line from 0 upwards, and each piece between two neighbouring
    ends belongs to the first deposit and the first withdrawal that reach it.
    """
    exact = F.greatest(F.coalesce(F.col(amount).try_cast(EXACT), F.lit(0).cast(EXACT)), F.lit(0).cast(EXACT))
    none = F.lit(0).cast(EXACT)
    paid = deposits.select(key, F.col(day).alias("day"), exact.alias("paid"), none.alias("asked"))
    asked = withdrawals.where(F.col(key).isNotNull()).select(key, F.col(day).alias("day"), none.alias("paid"), exact.alias("asked"))
    days = paid.unionByName(asked).where("day is not null").groupBy(key, "day").agg(F.sum("paid").alias("paid"), F.sum("asked").alias("asked"))

    so_far = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.select(key, "day", F.sum("paid").over(so_far).alias("paid"), F.sum("asked").over(so_far).alias("asked"))
    shortfall = F.least(F.min(F.col("paid") - F.col("asked")).over(so_far), F.lit(0))
    totals = totals.select(key, "day", "paid", (F.col("asked") + shortfall).alias("used"))

    no_day = F.lit(None).cast("date")
    ends = F.array(
        F.struct(F.col("paid").alias("end"), F.col("day").alias("deposited"), no_day.alias("withdrawn")),
        F.struct(F.col("used").alias("end"), no_day.alias("deposited"), F.col("day").alias("withdrawn")),
    )
    down = Window.partitionBy(key).orderBy(F.col("end").desc())  # rows with the same end count as one
    pieces = totals.select(key, F.inline(ends)).select(
        key,
        F.min("deposited").over(down).alias("deposited"),
        F.min("withdrawn").over(down).alias("withdrawn"),
        (F.col("end") - F.coalesce(F.lead("end").over(down), F.lit(0))).alias("amount"),
    )
    return pieces.where("amount > 0")
