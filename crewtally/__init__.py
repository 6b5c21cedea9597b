"""Bonus, penalty and notification jobs for field-service crews, on Apache Spark."""

from crewtally.periods import Fortnight
from crewtally.policy import CollectiveGoals, Policy, SwapTier
from crewtally.session import build_session
from crewtally.sources.inputs import Sources

__all__ = [
    "CollectiveGoals",
    "Fortnight",
    "Policy",
    "Sources",
    "SwapTier",
    "build_session",
]
