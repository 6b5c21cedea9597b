"""Column expressions that convert worker-day point totals into bonus amounts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import decimal_lit, to_money, rounded_ratio
from crewtally.policy import Policy, SwapTier


def is_car() -> Column:
    return F.col("vehicle") == codes.CAR


def effective_points() -> Column:
    """Return points plus cancelled recoveries for cars, or plus likely swaps for motos."""
    extra_points = F.when(is_car(), F.col("cancelled_recoveries")).otherwise(
        F.col("likely_swaps")
    )
    return F.col("points") + extra_points


def target_margin(policy: Policy) -> Column:
    """Return ``effective_points`` minus the vehicle's target; negative if the target is missed."""
    target = F.when(is_car(), policy.car_target).otherwise(policy.moto_target)
    return F.col("effective_points") - target


def target_bonus(margin: Column, policy: Policy) -> Column:
    return to_money(F.when(margin >= 0, decimal_lit(policy.target_bonus)).otherwise(0))


def extra_bonus(margin: Column, policy: Policy) -> Column:
    amount = margin.cast("decimal(16,2)") * decimal_lit(policy.extra_point_bonus)
    return to_money(F.when(margin > 0, amount).otherwise(0))


def display_swap_ratio() -> Column:
    """Return the swap ratio to two decimals, or 0 for motos. For display only, never for pay."""
    return F.when(is_car(), rounded_ratio(*_swap_ratio_terms(), places=2)).otherwise(
        0.0
    )


def gross_bonus(tiers: Iterable[SwapTier]) -> Column:
    """Sum ``target_bonus`` and ``extra_bonus``, with a multiplier for cars with low swap ratios."""
    return _apply_tier_multiplier(F.col("target_bonus") + F.col("extra_bonus"), tiers)


def gross_bonus_for_policy(policy: Policy) -> Column:
    """Compute gross bonus from ``effective_points`` using a policy's targets, rates and tiers."""
    margin = target_margin(policy)
    base_bonus = target_bonus(margin, policy) + extra_bonus(margin, policy)
    return _apply_tier_multiplier(base_bonus, policy.swap_tiers)


def _apply_tier_multiplier(base_bonus: Column, tiers: Iterable[SwapTier]) -> Column:
    """Apply the lowest tier whose threshold exceeds the unrounded ratio; none for a null ratio."""
    ratio = F.when(is_car(), F.try_divide(*_swap_ratio_terms()))
    gross = to_money(base_bonus)
    for threshold, multiplier in sorted(tiers, reverse=True):
        gross = F.when(
            ratio < threshold, to_money(base_bonus * decimal_lit(multiplier))
        ).otherwise(gross)
    return gross


def _swap_ratio_terms() -> tuple[Column, Column]:
    """Return the numerator (vehicles collected from customers) and denominator (support work)."""
    return (
        F.expr("swaps + support_pickups"),
        F.expr("points - recovery_points - cancelled_recoveries"),
    )
