"""Keep one row per key, chosen by an ordering, with one aggregation.

``max(struct(order..., rest...))`` is a partial + final aggregate: repeats
collapse map-side before the shuffle, and the remaining columns break exact ties so the choice never depends on partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per `keys`: the row with the largest `order` tuple (later entries break ties).

    `order` items are columns or expressions; rows equal on them are told apart by
    the remaining columns so the result is deterministic.
    """
    cols = [c for c in df.columns if c not in keys]
    order_exprs = [F.col(o) if isinstance(o, str) else o for o in order]
    ordered = [e.alias(f"_o{i}") for i, e in enumerate(order_exprs)]
    best = F.max(F.struct(*ordered, *[F.col(c) for c in cols])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols]).select(
        *df.columns
    )
