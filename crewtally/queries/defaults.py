"""Default dates, goals and what-if scenarios for the built-in queries."""

from datetime import UTC, date, datetime

from crewtally.policy import DEFAULT_POLICY, CollectiveGoals, Policy, SwapTier

REPORT_DATE = date(2025, 8, 20)
EVENT_TIME = datetime(2025, 8, 22, 12, tzinfo=UTC)
RUN_START = datetime(2025, 8, 23, 1, 30, tzinfo=UTC)
FIRST_LOAD_END = datetime(2025, 8, 22)

TRAINING_CUTOFF = date(2025, 8, 16)
FORECAST_START = date(2025, 8, 25)

GOALS = CollectiveGoals(min_sla_share=0.9, min_recovery_rate=0.1)
SLA_GOAL_PERCENTS = (70, 80, 85, 90, 95)
RECOVERY_GOAL_PERCENTS = (0, 10, 20, 30)

# Tier scenarios: the current tiers, the current plus the two disabled tiers, and no tiers.
TIER_POLICIES = {
    "current": DEFAULT_POLICY.swap_tiers,
    "four_tiers": (
        SwapTier(0.15, 2.5),
        SwapTier(0.20, 2),
        SwapTier(0.30, 2),
        SwapTier(0.40, 1.5),
    ),
    "flat": (),
}

# Target scenarios: one point lower, one point higher, the same target for both vehicles, and a
# lower target bonus with a higher rate per extra point.
TARGET_POLICIES = {
    "easier": Policy(car_target=5, moto_target=4),
    "harder": Policy(car_target=7, moto_target=6),
    "one_target": Policy(moto_target=6),
    "smoother": Policy(target_bonus=20, extra_point_bonus=20),
}
