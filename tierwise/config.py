"""Run parameters shared by every job (cut-offs, windows, thresholds, run date)."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Lifecycle state names, in funnel order.
STATES = ("ENROLLED", "ACTIVE", "REDEEMABLE", "REDEEMED_ONCE", "REPEAT", "LAPSED")
# Next state on the funnel path of each state (LAPSED comes back as a first redeemer).
NEXT_STATE = {
    "ENROLLED": "ACTIVE",
    "ACTIVE": "REDEEMABLE",
    "REDEEMABLE": "REDEEMED_ONCE",
    "REDEEMED_ONCE": "REPEAT",
    "REPEAT": "REPEAT",
    "LAPSED": "REDEEMED_ONCE",
}
# Programme tiers; PREMIUM and ELITE form the upper tier group.
TIERS = ("NORMAL", "FAN", "PREMIUM", "ELITE")
UPPER_TIERS = ("PREMIUM", "ELITE")
# Stores in the ledger, and the order in which equal spends pick the dominant one.
STORES = ("STOREA", "STOREB", "STOREC", "STORED", "STOREE")
DOMINANT_TIE_ORDER = ("STOREC", "STOREA", "STOREB", "STORED", "STOREE")
# Behavioural segment names, indexed by segment number.
SEGMENTS = ("DEAL_HUNTERS", "EXPLORERS", "HEAVY_USERS", "DORMANT", "DIGITAL", "AT_RISK")
# Action per segment (same order as SEGMENTS).
SEGMENT_ACTIONS = (
    "PERSONAL_DISCOUNT",
    "EDUCATE",
    "PREMIUM_EXPERIENCE",
    "REACTIVATION_OFFER",
    "DIGITAL_OFFER",
    "BONUS_RETENTION",
)
# Objective per lifecycle state.
STATE_OBJECTIVES = {
    "ENROLLED": "ACTIVATE",
    "ACTIVE": "ACCUMULATE",
    "REDEEMABLE": "FIRST_REDEMPTION",
    "REDEEMED_ONCE": "REPEAT",
    "REPEAT": "RETAIN",
    "LAPSED": "REACTIVATE",
}
PRIORITY_ORDER = ("HIGH", "MEDIUM", "LOW", "DO_NOT_CONTACT")
# Exclusion reasons, highest priority first.
EXCLUSION_REASONS = ("STAFF", "RETURN_FRAUD", "EXTREME_TICKET", "GHOST")


@dataclass(frozen=True)
class Params:
    """Parameters of one monthly run. Defaults reproduce the standard panel."""

    run_date: dt.date = dt.date(2026, 4, 1)
    # ledger window used by the exclusion rules (on the load month `mes`)
    window_start: dt.date = dt.date(2022, 1, 1)
    window_end: dt.date = dt.date(2026, 3, 31)
    # monthly state grid
    first_month_end: dt.date = dt.date(2022, 1, 31)
    last_month_end: dt.date = dt.date(2026, 3, 31)
    matrix_last_month_end: dt.date = dt.date(2025, 3, 31)
    # cut-off grid (first days of month)
    first_t0: dt.date = dt.date(2023, 1, 1)
    last_t0: dt.date = dt.date(2025, 3, 1)
    train_end: dt.date = dt.date(2024, 10, 1)  # train t0 < train_end
    valid_end: dt.date = dt.date(2025, 1, 1)  # validation train_end <= t0 < valid_end
    # sample
    sample_size: int = 500_000
    sample_min_per_stratum: int = 100
    sample_salt: str = "_sample_v1"
    # exclusion rules
    extreme_ticket_quantile: float = 0.999
    fraud_rate: float = 0.5
    fraud_min_redemptions: int = 5
    # funnel rules
    redeemable_points: int = 1000
    lapse_days: int = 365
    lapse_days_upper: int = 730
    snapshot_lookback_days: int = 7
    # causal analysis
    analysis_t0: dt.date = dt.date(2024, 3, 1)
    caliper: float = 0.05
    # feedback loop
    scoring_month: dt.date = dt.date(2025, 3, 1)
    as_of: dt.date = dt.date(2026, 4, 1)
    holdout_pct: int = 10
    outcome_windows: tuple = (1, 3, 6, 12)
    # drift
    drift_expected_t0: dt.date = dt.date(2024, 3, 1)
    drift_actual_t0: dt.date = dt.date(2025, 3, 1)
    model_age_months: int = 8
    # reproducibility
    seed: int = 42
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def n_t0(self) -> int:
        return (self.last_t0.year - self.first_t0.year) * 12 + self.last_t0.month - self.first_t0.month + 1
