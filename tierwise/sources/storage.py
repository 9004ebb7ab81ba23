"""Stored tables: whether a path exists, and frames that are stored once and read many times."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: A stored table with more rows isn't broadcast unless a join asks for it.
MANY_ROWS = 100_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reaches."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def pinned(df: DataFrame) -> DataFrame:
    """`df` computed once: every later read sees the same rows in the same partitions.

    With ``spark.checkpoint.dir`` set (a shared folder on a cluster) it is a reliable
    checkpoint without lineage; otherwise it is persisted and can be recomputed.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and kept as Parquet in the session's checkpoint folder.

    Later reads take only the columns they need. Without a checkpoint folder it is persisted
    and can be recomputed.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{folder}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    held = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    # Millions of rows with few values take a few MB of files. Spark goes by those, and the rows wouldn't fit its driver.
    return held.hint("merge") if held.count() > MANY_ROWS else held
