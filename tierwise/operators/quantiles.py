"""Exact, linearly interpolated quantiles without gathering a large group in one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer.
Here each distinct value is counted first, so a value that fills a third of the
rows is one row from then on; running totals of the counts, spread over range
partitions, then tell which values hold the wanted ranks. Interpolation follows
the usual rule:
pos = p (n - 1), value = v[floor(pos)] + frac(pos) (v[floor(pos)+1] - v[floor(pos)]).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.operators.ranking import running_total


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Per group of `by`, one row per p in `probs`: columns (*by, p, <value>), the interpolated quantile.

    Nulls in `value` are ignored; groups without values give no row.
    """
    by = list(by)
    rows = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = rows.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_total(counted, by, [F.col("_v").asc()], "_c", "_upto", "_n")

    def at(rank: Column) -> Column:
        """The value that holds a rank counted from 0."""
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_c") <= rank), F.col("_v")))

    last = F.col("_n") - 1
    aggs = []
    for i, p in enumerate(probs):
        low = F.floor(F.lit(float(p)) * last)
        aggs += [at(low).alias(f"_low{i}"), at(F.least(low + 1, last)).alias(f"_high{i}")]
    found = ranked.groupBy(*by).agg(F.max(last).alias("_last"), *aggs).where(F.col("_last").isNotNull())
    cells = []
    for i, p in enumerate(probs):
        place = F.lit(float(p)) * F.col("_last")
        between = F.col(f"_low{i}") + (place - F.floor(place)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))
        cells.append(F.struct(F.lit(float(p)).alias("p"), between.alias(value)))
    return found.select(*by, F.inline(F.array(*cells)))


def approx_percentile_value(df: DataFrame, value: str, p: float, accuracy: int = 10_000) -> DataFrame:
    """One-row frame with the sketch quantile of `value` (rank error at most n/accuracy)."""
    return df.agg(F.percentile_approx(F.col(value).cast("double"), p, accuracy).alias(value))
