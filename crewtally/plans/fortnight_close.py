"""Close fortnights by writing the penalty ledger, payouts and branch charges.

All three tables are partitioned by fortnight. Closing a fortnight again overwrites its partition
and leaves the others unchanged.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewtally.functions.dates import date_of, date_in
from crewtally.operators.attendance import find_attendance_incidents
from crewtally.operators.charges import allocate_payout_charges, compute_served_points
from crewtally.operators.daily import filter_tickets_for_dates
from crewtally.operators.penalties import (
    compute_eligible_bonus,
    build_net_and_gross_ledger,
)
from crewtally.operators.settlement import fortnight_payout, payout_corrections
from crewtally.operators.tickets import exclude_workers, prune_roster
from crewtally.periods import Fortnight, days_between
from crewtally.policy import DEFAULT_POLICY, CollectiveGoals, Policy
from crewtally.sources.inputs import Sources
from crewtally.sources.table import Table


def store_penalty_ledger(
    daily: DataFrame,
    sources: Sources,
    warehouse: str,
    fortnights: Collection[Fortnight] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> Table:
    """Write the closing penalty ledger, net and gross, for the given fortnights (default: all)."""
    bonuses = _filter_to_fortnights(daily, "business_date", fortnights)
    incidents = find_attendance_incidents(
        _filter_to_fortnights(sources.shifts, "shift_date", fortnights)
    )
    eligible = compute_eligible_bonus(bonuses, sources.branch_plan, policy)
    ledger = build_net_and_gross_ledger(eligible, incidents)
    return _write_fortnights(ledger, warehouse, "penalty_ledger", fortnights)


def settle_fortnights(
    daily: DataFrame,
    sources: Sources,
    goals: CollectiveGoals,
    fortnights: Collection[Fortnight] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute payouts from the daily bonus rows for the given fortnights (default: all)."""
    return fortnight_payout(
        compute_eligible_bonus(
            _filter_to_fortnights(daily, "business_date", fortnights),
            sources.branch_plan,
            policy,
        ),
        _filter_to_fortnights(sources.shifts, "shift_date", fortnights),
        _filter_to_fortnights(sources.tool_losses, "loss_date", fortnights),
        goals,
        policy,
    )


def store_payouts(
    daily: DataFrame,
    sources: Sources,
    warehouse: str,
    goals: CollectiveGoals,
    fortnights: Collection[Fortnight] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> Table:
    """Write payouts as exact decimal amounts for the given fortnights (default: all)."""
    payouts = settle_fortnights(daily, sources, goals, fortnights, policy)
    return _write_fortnights(payouts, warehouse, "payouts", fortnights)


def store_charges(
    payouts: DataFrame,
    sources: Sources,
    warehouse: str,
    fortnights: Collection[Fortnight] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> Table:
    """Write each served branch's share of the payouts for the given fortnights (default: all)."""
    services = exclude_workers(sources.services, sources.excluded_workers)
    shifts = sources.shifts
    if fortnights is not None:
        payouts = payouts.filter(
            payouts["fortnight"].isin([period.id for period in fortnights])
        )
        services = filter_tickets_for_dates(_fortnight_dates(fortnights), services)
        shifts = prune_roster(
            shifts, services.withColumn("shift_date", date_of("opened_at"))
        )
    served_points = compute_served_points(services, shifts, sources.branch_plan, policy)
    return _write_fortnights(
        allocate_payout_charges(payouts, served_points),
        warehouse,
        "branch_charges",
        fortnights,
    )


def reconcile_payouts(
    daily: DataFrame,
    sources: Sources,
    warehouse: str,
    goals: CollectiveGoals,
    fortnights: Collection[Fortnight] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the differences between stored and recomputed payouts, without modifying the table.

    Covers the given fortnights, or by default all that have a stored payout.
    """
    table = payouts_table(sources.spark, warehouse)
    if fortnights is None:
        fortnights = [
            Fortnight.parse(name) for name in table.partitions_of(table.read())
        ]
    stored_payouts = table.read([period.id for period in fortnights])
    return payout_corrections(
        stored_payouts, settle_fortnights(daily, sources, goals, fortnights, policy)
    )


def payouts_table(spark: SparkSession, warehouse: str) -> Table:
    return _open_table(spark, warehouse, "payouts")


def _filter_to_fortnights(
    df: DataFrame, date_col: str, fortnights: Collection[Fortnight] | None
) -> DataFrame:
    return (
        df
        if fortnights is None
        else df.filter(date_in(date_col, _fortnight_dates(fortnights)))
    )


def _fortnight_dates(fortnights: Collection[Fortnight]) -> list[date]:
    return [
        day for period in fortnights for day in days_between(period.first, period.last)
    ]


def _write_fortnights(
    df: DataFrame, warehouse: str, name: str, fortnights: Collection[Fortnight] | None
) -> Table:
    table = _open_table(df.sparkSession, warehouse, name)
    table.replace(
        df, None if fortnights is None else [period.id for period in fortnights]
    )
    return table


def _open_table(spark: SparkSession, warehouse: str, name: str) -> Table:
    return Table(spark, warehouse, name, "fortnight")
