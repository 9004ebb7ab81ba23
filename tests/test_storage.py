"""Stored tables: how later joins treat them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierwise.sources import storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_rows_in_small_files_are_not_broadcast(spark):
    rows = spark.range(storage.MANY_ROWS + 1).withColumn("y", F.lit(0))
    many = storage.stored(rows)
    joined = many.join(storage.stored(rows).select("id", F.col("y").alias("z")), "id", "left")
    assert "Broadcast" not in _plan(joined)
    assert joined.count() == storage.MANY_ROWS + 1


def test_few_rows_and_named_tables_are_broadcast(spark):
    few = storage.stored(spark.range(10))
    many = storage.stored(spark.range(storage.MANY_ROWS + 1))
    assert "BroadcastHashJoin" in _plan(spark.range(1000).join(few, "id"))
    assert "BroadcastHashJoin" in _plan(spark.range(1000).join(F.broadcast(many), "id", "left_semi"))
