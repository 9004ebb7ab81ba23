"""Jobs of the monthly pipeline. Each public job takes a Workspace and returns a DataFrame."""

from tierwise.plans.context import Workspace, workspace

__all__ = ["Workspace", "workspace"]
