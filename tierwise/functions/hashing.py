"""Deterministic hash draws.

All repeatable randomness (sampling order, holdout groups, stand-in scores,
bootstrap weights) comes from md5 of a text key, so a run gives the same result
on any cluster size and DuckDB can state the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2**32)


def md5_prefix_int(text: Column, digits: int) -> Column:
    """First `digits` hex digits of md5(text) read as a non-negative integer (digits <= 15)."""
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def hash_unit(text: Column) -> Column:
    """Uniform draw in [0, 1): first 8 hex digits of md5(text) / 2^32."""
    return md5_prefix_int(text, 8).cast("double") / F.lit(TWO_32)


def hash_bucket(text: Column, n: int) -> Column:
    """Bucket 0..n-1 from the first 15 hex digits of md5(text)."""
    return F.pmod(md5_prefix_int(text, 15), F.lit(n)).cast("int")


def key_t0_tag(cust_id: Column, t0: Column, tag: str) -> Column:
    """Text key ``cust_id|yyyy-MM-dd|tag`` used by per-row stand-in scores."""
    return F.concat_ws("|", cust_id, F.date_format(t0, "yyyy-MM-dd"), F.lit(tag))
