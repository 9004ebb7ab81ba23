"""Calendar helpers: month indexes and the cut-off grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_index(d: Column) -> Column:
    """year*12 + month: months can be compared and subtracted as integers."""
    return F.year(d) * 12 + F.month(d)


def months_between_idx(later: Column, earlier: Column) -> Column:
    """Month boundaries crossed from `earlier` to `later` (calendar difference of months)."""
    return month_index(later) - month_index(earlier)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def t0_grid(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per cut-off (first day of month) between `first` and `last`; size set by parameters."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("t0")
    )


def month_end_grid(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month end between `first` and `last`."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(dt.date(first.year, first.month, 1)), F.lit(last), F.expr("interval 1 month"))
        ).alias("m")
    ).select(F.last_day("m").alias("month_end"))
