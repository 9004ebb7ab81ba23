"""Read a source table of a folder with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.sources.schemas import SCHEMAS
from tierwise.sources.storage import path_exists

#: Tables that a programme may do without; they count as empty.
OPTIONAL = ("staff_list",)


def table_path(spark: SparkSession, base: str, name: str) -> str | None:
    """`<base>/<name>.parquet`, or `<base>/<name>` (a partitioned folder), whichever is there."""
    return next((p for p in (f"{base}/{name}.parquet", f"{base}/{name}") if path_exists(spark, p)), None)


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table `name` under `base` with the declared schema (column pruning and
    filter pushdown reach the parquet scan). An optional table that isn't there is empty."""
    path = table_path(spark, base, name)
    if path is None and name in OPTIONAL:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path or f"{base}/{name}.parquet")
