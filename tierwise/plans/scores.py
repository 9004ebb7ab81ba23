"""Deterministic stand-in scores.

Rules, reports and metrics are exercised before (or without) trained models
with scores drawn from md5 of the row key, so every run and every engine gives
the same values. Each draw is h(tag) = first 8 hex digits of
md5(cust_id|yyyy-MM-dd|tag) / 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.config import SEGMENTS, STORES
from tierwise.functions.hashing import hash_unit, key_t0_tag, md5_prefix_int


def h(tag: str, cust: str = "cust_id", t0: str = "t0") -> Column:
    return hash_unit(key_t0_tag(F.col(cust), F.col(t0), tag))


def h_cust(tag: str, cust: str = "cust_id") -> Column:
    """Per-customer draw: md5(cust_id|tag)."""
    return hash_unit(F.concat(F.col(cust), F.lit("|" + tag)))


def propensity(cust="cust_id", t0="t0") -> Column:
    return h("p", cust, t0)


def uplift(cust="cust_id", t0="t0") -> Column:
    return F.lit(2.0) * h("u", cust, t0) - F.lit(0.5)


def segment_index(cust="cust_id", t0="t0") -> Column:
    return F.floor(F.lit(6.0) * h("s", cust, t0)).cast("int")


def segment_name(cust="cust_id", t0="t0") -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in SEGMENTS]), segment_index(cust, t0) + 1)


def class_probabilities() -> tuple[Column, Column, Column]:
    """Three-class probabilities p0, p1, p2 from draws a, b, c normalised to sum 1."""
    a, b, c = h("a"), h("b"), h("c")
    s = a + b + c
    return a / s, b / s, c / s


def predicted_class(p0: Column, p1: Column, p2: Column) -> Column:
    """Class with the largest probability, ties to the lower class."""
    return F.when((p0 >= p1) & (p0 >= p2), 0).when(p1 >= p2, 1).otherwise(2).cast("int")


def store_draws() -> list[Column]:
    """Per-store integer draws md5(cust_id|t0|store) for retailer stand-ins."""
    return [md5_prefix_int(key_t0_tag(F.col("cust_id"), F.col("t0"), s), 8) for s in STORES]
