"""Pairwise-complete Pearson correlations of many columns in one distributed pass.

A separate ``corr`` aggregate per pair grows the generated code with the square
of the column count. Here every partition turns its rows into moment sums for
all pairs at once with matrix products (rows where either value is null do not
count for that pair), emits one small row per pair, and a final grouped sum
adds the partitions up. Columns are centred on their global means first so
the sums of squares do not lose precision on large values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STATS = ("n", "sa", "sb", "saa", "sbb", "sab")


def _moment_sums(cols: Sequence[str], means: np.ndarray):
    k = len(cols)
    ia, ib = np.triu_indices(k, 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype="float64", na_value=np.nan) - means
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            part = np.stack([m.T @ m, x0.T @ m, m.T @ x0, (x0 * x0).T @ m, m.T @ (x0 * x0), x0.T @ x0])
            acc = part if acc is None else acc + part
        if acc is None:
            return
        yield pd.DataFrame(
            {"a": [cols[i] for i in ia], "b": [cols[j] for j in ib],
             **{s: acc[t][ia, ib] for t, s in enumerate(_STATS)}}
        )

    return run


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(a, b, r) for every pair a before b in `cols` order: Pearson r over rows where both are non-null.
    r is null where it is undefined (fewer than two rows or a constant column)."""
    cols = list(cols)
    data = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    data = data.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in cols])
    means_row = data.agg(*[F.avg(c).alias(c) for c in cols]).first()
    means = np.array([0.0 if means_row[c] is None else means_row[c] for c in cols])
    schema = "a string, b string, " + ", ".join(f"{s} double" for s in _STATS)
    parts = data.mapInPandas(_moment_sums(cols, means), schema)
    tot = parts.groupBy("a", "b").agg(*[F.sum(s).alias(s) for s in _STATS])
    n = F.col("n")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    clipped = F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0))
    return tot.select("a", "b", F.when((n >= 2) & (va > 0) & (vb > 0), clipped).alias("r"))
