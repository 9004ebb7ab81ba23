"""Row-level predicates and null-safe arithmetic used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_purchase(tran_type: str = "tran_type", amt: str = "tran_amt", flag: str = "tran_valid_flg") -> Column:
    """A counted purchase: type exactly COMPRA, positive amount, valid flag 1 (nulls are not valid)."""
    return (F.col(tran_type) == "COMPRA") & (F.col(amt) > 0) & (F.col(flag) == 1)


def is_unreturned(flag: str = "return_flag") -> Column:
    """Redemption kept: return flag explicitly false (a null flag is neither returned nor kept)."""
    return F.col(flag).eqNullSafe(F.lit(False))


def is_returned(flag: str = "return_flag") -> Column:
    return F.col(flag).eqNullSafe(F.lit(True))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)


def clip01(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def entropy_term(p: Column) -> Column:
    """-p ln p with 0 ln 0 = 0."""
    return F.when(p > 0, -p * F.log(p)).otherwise(F.lit(0.0))


def stars(stat: Column) -> Column:
    """Significance stars of a normal statistic (empty text when not significant or null)."""
    a = F.abs(stat)
    return (
        F.when(a >= 3.29, "***").when(a >= 2.58, "**").when(a >= 1.96, "*").otherwise("")
    )
