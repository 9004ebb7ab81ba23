"""Helpers shared by the operators: staged tables in the cluster's shared folder, connected components."""

from __future__ import annotations

import ctypes
import functools
import gc
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that `stage` made in this process, by the table that it returned.
_STAGED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the cluster's checkpoint folder, which every executor can reach.

    A local session without that setting gets a checkpoint folder of its own; on a cluster it is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{context.getCheckpointDir()}/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back: lost executors cost no recomputation.

    Its shuffle files go as soon as it is written, not when the driver next collects its garbage.
    """
    spark = df.sparkSession
    path, before = shared_folder(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    staged = spark.read.schema(df.schema).parquet(path)
    _STAGED[staged] = path
    return staged


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that `stage` returned, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_STAGED.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def freeing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """`work` over a partition's batches, after which the Python worker gives freed memory back to the system.

    Workers live on for later stages, and would otherwise keep what the largest of them took.
    """

    @functools.wraps(work)
    def run(batches):
        try:
            yield from work(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
            if trim:
                trim(0)

    return run


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b: long); component is its smallest reachable node.

    Each round hangs a node's neighbours, and the node, below the smallest of them (large and
    small stars by turns), so a chain of n nodes needs about log n rounds and no round makes
    more edges than nodes and edges before it. A round's edges are checkpointed. Nodes without
    an edge don't occur; an edge from a node to itself makes a component of one.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(lowest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links.groupBy("a").agg(F.min("b").alias("b")), F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
