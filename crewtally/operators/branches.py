"""Branch performance metrics and eligibility for the bonus scheme."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import null_as_false, alias_columns
from crewtally.functions.tickets import is_recovery, within_sla
from crewtally.operators.tickets import filter_completed_tickets
from crewtally.policy import DEFAULT_POLICY, Policy

BRANCH_DAY = ["branch", "service_date"]
COLLECTIVE_METRICS = ["headcount", "sla_share", "recovery_rate"]


def filter_branch_tickets(services: DataFrame) -> DataFrame:
    """Return the completed tickets used for branch metrics, regardless of worker."""
    return filter_completed_tickets(services).filter("branch IS NOT NULL")


def sla_aggregates(policy: Policy) -> list[Column]:
    """Return ``tickets``, ``within_sla`` and ``sla_share`` aggregates for completed tickets."""
    ticket_count = F.count("*")
    within_sla_count = F.count_if(within_sla(policy))
    return alias_columns(
        tickets=ticket_count,
        within_sla=within_sla_count,
        sla_share=within_sla_count / ticket_count,
    )


def compute_branch_day_metrics(
    services: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute SLA compliance, recovery rate and rostered headcount per branch and completion date.

    The headcount includes absent and off-duty workers. Both sides are aggregated before the join
    to avoid fan-out.
    """
    recovery_rate = F.count_if(is_recovery(codes.DONE)) / F.count("*")
    ticket_metrics = (
        filter_branch_tickets(services)
        .groupBy(*BRANCH_DAY)
        .agg(*sla_aggregates(policy), recovery_rate.alias("recovery_rate"))
    )
    headcounts = shifts.groupBy(
        "branch", F.col("shift_date").alias("service_date")
    ).agg(*alias_columns(headcount="count(DISTINCT worker_id)"))
    return ticket_metrics.join(headcounts, BRANCH_DAY, "left").fillna({"headcount": 0})


def branch_metrics_from_presence(merged_presence: DataFrame, *by: str) -> DataFrame:
    """Like :func:`compute_branch_day_metrics`, but from an existing ``merge_presence`` result."""
    valid_presence = merged_presence.filter("branch IS NOT NULL AND day IS NOT NULL")
    branch_days = valid_presence.groupBy(
        "branch", F.col("day").alias("service_date"), *by
    )
    metrics = alias_columns(
        tickets="sum(completed)",
        within_sla="sum(within_sla)",
        sla_share="sum(within_sla) / sum(completed)",
        recovery_rate="zeroifnull(sum(recoveries)) / sum(completed)",
        headcount="count(worker_id) FILTER (WHERE rostered)",
    )
    return branch_days.agg(*metrics).filter("tickets > 0")


def filter_eligible_branches(
    branch_plan: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return branches that meet the minimum planned staffing and are in a participating region."""
    has_min_staff = F.col("planned_staff") >= policy.min_branch_staff
    is_excluded = null_as_false(
        F.col("regional_manager").isin(*policy.excluded_managers)
    )
    return (
        branch_plan.filter(has_min_staff & ~is_excluded)
        .select("branch")
        .dropna()
        .distinct()
    )


def branch_snapshot(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Extract metrics from one day's bonus rows for branches that meet the minimum headcount."""
    staffed = daily.filter(F.col("headcount") >= policy.min_branch_staff)
    return staffed.select("branch", *COLLECTIVE_METRICS).distinct()
