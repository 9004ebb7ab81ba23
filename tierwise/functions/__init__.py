"""Column expressions shared by the jobs: hashing, calendar arithmetic, safe maths."""

from tierwise.functions.columns import (
    clip01,
    entropy_term,
    is_unreturned,
    is_valid_purchase,
    safe_div,
    stars,
)
from tierwise.functions.dates import month_index, months_between_idx, t0_grid
from tierwise.functions.hashing import hash_bucket, hash_unit, md5_prefix_int

__all__ = [
    "clip01",
    "entropy_term",
    "is_unreturned",
    "is_valid_purchase",
    "safe_div",
    "stars",
    "month_index",
    "months_between_idx",
    "t0_grid",
    "hash_bucket",
    "hash_unit",
    "md5_prefix_int",
]
