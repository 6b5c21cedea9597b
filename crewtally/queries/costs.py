"""Queries for bonus costs, worker earnings and what-if policy analysis."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from crewtally.analytics import driving, earnings, what_if
from crewtally.operators.branches import compute_branch_day_metrics
from crewtally.policy import Policy, SwapTier
from crewtally.queries.common import (
    build_bonus_rows,
    cast_decimals_to_double,
    open_sources,
)
from crewtally.queries.defaults import (
    RECOVERY_GOAL_PERCENTS,
    SLA_GOAL_PERCENTS,
    TARGET_POLICIES,
    TIER_POLICIES,
)


def bonus_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bonus cost, earners and cost per point by fortnight, branch and vehicle."""
    return cast_decimals_to_double(
        earnings.bonus_cost_rollup(build_bonus_rows(open_sources(spark, data_dir)))
    )


def branch_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three earners per branch and fortnight."""
    return cast_decimals_to_double(
        earnings.branch_leaderboard(build_bonus_rows(open_sources(spark, data_dir)))
    )


def target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each worker's longest and current streak of working days on target."""
    return earnings.target_streaks(build_bonus_rows(open_sources(spark, data_dir)))


def speed_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost difference between the announced and the enforced speeding rules."""
    sources = open_sources(spark, data_dir)
    return cast_decimals_to_double(
        driving.speed_rule_gap(build_bonus_rows(sources), sources.telemetry)
    )


def swap_tier_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    policies: Mapping[str, Iterable[SwapTier]] = TIER_POLICIES,
) -> DataFrame:
    """Recompute all historical bonuses under alternative swap-ratio tiers."""
    bonuses = build_bonus_rows(open_sources(spark, data_dir))
    return cast_decimals_to_double(what_if.swap_tier_comparison(bonuses, policies))


def target_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    policies: Mapping[str, Policy] = TARGET_POLICIES,
) -> DataFrame:
    """Recompute all bonuses under alternative targets and rates, showing who gains and loses."""
    bonuses = build_bonus_rows(open_sources(spark, data_dir))
    return cast_decimals_to_double(what_if.target_comparison(bonuses, policies))


def collective_goal_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    sla_percents: Sequence[int] = SLA_GOAL_PERCENTS,
    recovery_percents: Sequence[int] = RECOVERY_GOAL_PERCENTS,
) -> DataFrame:
    """Compute the bonus released under each combination of SLA and recovery goals."""
    sources = open_sources(spark, data_dir)
    metrics = compute_branch_day_metrics(sources.services, sources.shifts)
    return cast_decimals_to_double(
        what_if.collective_goal_sweep(
            build_bonus_rows(sources), metrics, sla_percents, recovery_percents
        )
    )


def budget_bonus_cap(
    spark: SparkSession, data_dir: str, *, budget_percent: int = 90
) -> DataFrame:
    """Find the highest daily bonus cap that fits a reduced budget, per branch and fortnight."""
    bonuses = build_bonus_rows(open_sources(spark, data_dir))
    return cast_decimals_to_double(what_if.budget_bonus_cap(bonuses, budget_percent))
