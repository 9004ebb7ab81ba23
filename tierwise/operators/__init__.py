"""Reusable DataFrame operators: dedupe, distributed ranking, exact quantiles, as-of matching."""

from tierwise.operators.dedupe import latest_per_key
from tierwise.operators.quantiles import exact_percentiles
from tierwise.operators.ranking import ntile_from_rank, rank_within

__all__ = ["latest_per_key", "exact_percentiles", "ntile_from_rank", "rank_within"]
