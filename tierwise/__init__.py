"""tierwise: customer analytics for a points programme, built on Spark DataFrames.

From purchase, redemption and customer-snapshot tables the library builds
exclusion lists, a stratified sample, monthly lifecycle states with their
transition matrix and a customer x cut-off feature panel with leakage-safe
labels. On that panel it trains propensity, retailer, points and revenue
models, behavioural segments and uplift estimates, turns scores into
prioritised actions, and measures the outcome with holdouts, matching, lift,
drift and return-on-investment reports.

Every job is a function ``(Workspace) -> DataFrame`` (see ``tierwise.plans``);
``tierwise.plans.workspace(spark, path)`` binds the source tables of one folder.
"""

from tierwise.config import Params

__all__ = ["Params"]
