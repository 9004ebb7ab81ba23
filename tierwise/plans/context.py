"""Workspace: the source tables of one folder plus memoised stage tables.

Jobs share large intermediate results (clean ledgers, the sample, monthly
roll-ups, the state series, the feature frames). The workspace builds each once
per session and materialises it: with ``spark.checkpoint.dir`` set (a shared
folder on a cluster) it is stored there as Parquet, so that later jobs read only
the columns they need; otherwise the stage is persisted
memory-and-disk and can be recomputed from its lineage if an executor is lost.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import Params
from tierwise.functions.dates import t0_grid
from tierwise.sources.schemas import SCHEMAS
from tierwise.sources.storage import stored
from tierwise.sources.tables import read_source, table_path

_WORKSPACES: dict[tuple, tuple["Workspace", tuple]] = {}


def source_version(spark: SparkSession, base: str) -> tuple:
    """Change times, sizes and file counts of the tables under `base`: a new load changes them."""
    found = []
    for name in SCHEMAS:
        path = table_path(spark, base, name)
        if path:
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            files = target.getFileSystem(spark._jsc.hadoopConfiguration())
            held = files.getContentSummary(target)
            found.append((name, files.getFileStatus(target).getModificationTime(), held.getLength(), held.getFileCount()))
    return tuple(found)


def workspace(spark: SparkSession, base: str, params: Params | None = None) -> "Workspace":
    """Workspace for the tables under `base`, shared by all jobs of the same session until a table changes."""
    params = params or Params()
    key = (spark.sparkContext.applicationId, id(spark), base, params, repr(sorted(params.extra.items())))
    version = source_version(spark, base)
    ws, known = _WORKSPACES.get(key, (None, None))
    if ws is None or version != known:
        ws = Workspace(spark, base, params)
        _WORKSPACES[key] = ws, version
    return ws


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job be called as ``fn(ws, ...)`` or ``fn(spark, base, ...)``."""

    @functools.wraps(fn)
    def run(first, *args, **kwargs):
        if isinstance(first, Workspace):
            return fn(first, *args, **kwargs)
        base, *rest = args
        return fn(workspace(first, base), *rest, **kwargs)

    return run


class Workspace:
    def __init__(self, spark: SparkSession, base: str, params: Params):
        self.spark = spark
        self.base = base
        self.params = params
        self._stages: dict[str, DataFrame] = {}

    # -- sources -----------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base, name)

    # -- stage memo ----------------------------------------------------------
    def stage(self, name: str, build: Callable[[], DataFrame], materialize: bool = True) -> DataFrame:
        """Build stage `name` once; materialise it when `materialize`."""
        df = self._stages.get(name)
        if df is None:
            df = build()
            if materialize:
                df = stored(df)
            self._stages[name] = df
        return df

    def release(self) -> None:
        """Unpersist every persisted stage of this workspace."""
        for df in self._stages.values():
            if df.storageLevel.useMemory or df.storageLevel.useDisk:
                df.unpersist()
        self._stages.clear()

    # -- grids ---------------------------------------------------------------
    def t0s(self) -> DataFrame:
        p = self.params
        return t0_grid(self.spark, p.first_t0, p.last_t0)

    def grid(self) -> DataFrame:
        """Panel keys: every sampled customer x every cut-off (sizes bounded by parameters)."""
        from tierwise.plans import population

        def build():
            s = population.stratified_sample(self).select("cust_id", "tier", "enroll_date")
            return s.crossJoin(F.broadcast(self.t0s()))

        return self.stage("grid", build)
