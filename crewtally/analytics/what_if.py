"""What-if analysis of historical bonuses under alternative policies, in a single pass per report."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.functions.dates import fortnight_id
from crewtally.functions.pay import gross_bonus, gross_bonus_for_policy
from crewtally.policy import DEFAULT_POLICY, Policy, SwapTier
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize


def swap_tier_comparison(
    bonus: DataFrame, policies: Mapping[str, Iterable[SwapTier]]
) -> DataFrame:
    """Return the cost and its change from actual bonuses, per named tier list and fortnight."""
    worker_costs = _reprice_bonus(
        bonus, {name: gross_bonus(tiers) for name, tiers in policies.items()}
    )
    return worker_costs.groupBy("policy", "fortnight").agg(
        *sum_columns("cost", "cost_change", "changed_rows"),
        *alias_columns(changed_workers="count_if(changed_rows > 0)"),
    )


def target_comparison(bonus: DataFrame, policies: Mapping[str, Policy]) -> DataFrame:
    """Return the cost and counts of workers who would earn, gain or lose, per policy and fortnight.

    Only a policy's targets, rates and tiers apply. Completed work and its points are held constant.
    """
    worker_costs = _reprice_bonus(
        bonus,
        {name: gross_bonus_for_policy(policy) for name, policy in policies.items()},
    )
    return worker_costs.groupBy("policy", "fortnight").agg(
        *sum_columns("cost", "cost_change"),
        *alias_columns(
            earners="count_if(cost > 0)",
            better_off="count_if(cost_change > 0)",
            worse_off="count_if(cost_change < 0)",
        ),
    )


def collective_goal_sweep(
    bonus: DataFrame,
    metrics: DataFrame,
    sla_percents: Sequence[int],
    recovery_percents: Sequence[int],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the bonus released by each pair of collective goals, given daily branch ``metrics``.

    Each branch-day is reduced to the highest SLA and recovery goals it meets. Bonuses are
    pre-aggregated by worker and those goals before being exploded to the qualifying goal pairs.
    """
    goal_cols = ["min_sla_pct", "min_recovery_pct"]
    goal_met_cols = ["sla_met", "recovery_met"]
    goal_pairs = F.array(
        *(
            F.struct(
                *alias_columns(min_sla_pct=F.lit(sla), min_recovery_pct=F.lit(recovery))
            )
            for sla, recovery in product(sla_percents, recovery_percents)
        )
    )

    def get_highest_goal_met(metric_col: str, percents: Sequence[int]):
        return F.array_max(
            F.filter(
                F.lit(list(percents)), lambda goal: F.col(metric_col) >= goal / 100
            )
        )

    def explode_met_goal_pairs(df: DataFrame) -> DataFrame:
        return df.select("*", F.inline(goal_pairs)).filter(
            "min_sla_pct <= sla_met AND min_recovery_pct <= recovery_met"
        )

    branch_days = materialize(
        metrics.filter(F.col("headcount") >= policy.min_branch_staff).select(
            "branch",
            *alias_columns(
                business_date="service_date",
                sla_met=get_highest_goal_met("sla_share", sla_percents),
                recovery_met=get_highest_goal_met("recovery_rate", recovery_percents),
            ),
        )
    )
    day_counts = explode_met_goal_pairs(
        branch_days.groupBy(*goal_met_cols).agg(*alias_columns(days="count(*)"))
    )
    eligible_bonus = lookup_join(
        bonus.filter("gross_bonus > 0"),
        branch_days,
        ["branch", "business_date"],
        "inner",
    )
    worker_totals = (
        explode_met_goal_pairs(
            eligible_bonus.groupBy("worker_id", *goal_met_cols).agg(
                *sum_columns("gross_bonus")
            )
        )
        .groupBy("worker_id", *goal_cols)
        .agg(*sum_columns("gross_bonus"))
    )
    return (
        bonus.sparkSession.range(1)
        .select(F.inline(goal_pairs))
        .unionByName(day_counts, allowMissingColumns=True)
        .unionByName(worker_totals, allowMissingColumns=True)
        .groupBy(*goal_cols)
        .agg(
            *alias_columns(
                passing_branch_days="coalesce(sum(days), 0)",
                released_bonus="coalesce(sum(gross_bonus), 0)",
                paid_workers="count(worker_id)",
            )
        )
    )


def budget_bonus_cap(bonus: DataFrame, budget_percent: int = 90) -> DataFrame:
    """Find the highest integer per-row bonus cap within budget for each branch and fortnight.

    No iterative search is needed. Each distinct amount yields one candidate cap, assuming rows at
    or above that amount are capped and the rest are paid in full. The result is their maximum.
    """
    if not 0 <= budget_percent < 100:
        raise ValueError(
            "the budget must be a cut: from 0 up to but excluding 100 percent"
        )
    group_keys = ["branch", "fortnight"]
    group_window = Window.partitionBy(*group_keys)
    cumulative_window = group_window.orderBy(F.desc("gross_bonus"))
    # Pre-aggregate so the windows process one row per distinct amount, regardless of branch size.
    amounts = (
        bonus.filter("gross_bonus > 0 AND branch IS NOT NULL")
        .groupBy(
            "branch", fortnight_id("business_date").alias("fortnight"), "gross_bonus"
        )
        .agg(*alias_columns(size="count(*)", paid="sum(gross_bonus)"))
        .withColumns(
            {
                "cost": F.sum("paid").over(group_window),
                "paid_upward": F.sum("paid").over(cumulative_window),
                "rows_upward": F.sum("size").over(cumulative_window),
            }
        )
    )
    candidate_cap_sql = (
        f"(100 * paid_upward - {100 - budget_percent:d} * cost) DIV (100 * rows_upward)"
    )
    return (
        amounts.withColumn(
            "daily_cap", F.max(F.expr(candidate_cap_sql)).over(group_window)
        )
        .groupBy(*group_keys, "cost", "daily_cap")
        .agg(
            *alias_columns(
                capped_cost="sum(if(gross_bonus > daily_cap, size * daily_cap, paid))",
                capped_rows="sum(if(gross_bonus > daily_cap, size, 0))",
            )
        )
    )


def _reprice_bonus(bonus: DataFrame, bonus_exprs: Mapping[str, Column]) -> DataFrame:
    """Return the cost and its change from actual, per bonus expression, fortnight and worker."""
    scenarios = [
        F.struct(*alias_columns(policy=F.lit(name), repriced=expr))
        for name, expr in bonus_exprs.items()
    ]
    return (
        bonus.select("*", F.inline(F.array(*scenarios)))
        .groupBy(
            "policy", fortnight_id("business_date").alias("fortnight"), "worker_id"
        )
        .agg(
            *alias_columns(
                cost="sum(repriced)",
                cost_change="sum(repriced - gross_bonus)",
                changed_rows="count_if(repriced <> gross_bonus)",
            )
        )
    )
