"""Build the daily bonus table, enriched with worker conduct flags and branch metrics."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.functions.dates import date_of, timestamp_in_dates, date_in
from crewtally.functions.pay import is_car
from crewtally.functions.text import deeplink, title_case
from crewtally.functions.tickets import is_countable, ticket_dates
from crewtally.operators.attendance import activity_flags_from_presence
from crewtally.operators.branches import (
    COLLECTIVE_METRICS,
    branch_metrics_from_presence,
)
from crewtally.operators.presence import merge_presence, build_presence, split_presence
from crewtally.operators.speeding import compute_speed_flags
from crewtally.operators.tickets import ROSTER_DAY, exclude_workers, prune_roster
from crewtally.operators.worker_days import (
    DURATIONS,
    TIMED_SUMS,
    WORKER_DAY,
    deduplicate_roster,
    join_to_roster,
    price_worker_days,
    build_ticket_tallies,
    aggregate_worker_days,
    with_slots,
)
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.skewsafe.sizing import deal, estimate_input_bytes
from crewtally.sources.scratch import materialize

DAILY_COLUMNS = [
    "business_date",
    "shift_kind",
    "vehicle",
    "worker_id",
    "branch",
    "worker_name",
    "speeding",
    "severe_speeding",
    "points",
    "swaps",
    "recovery_points",
    "cancelled_recoveries",
    "support_pickups",
    "likely_swaps",
    "target_bonus",
    "extra_bonus",
    "swap_ratio",
    "gross_bonus",
    *DURATIONS,
    "activity_late",
    "activity_early",
    *COLLECTIVE_METRICS,
    "deeplink",
]


def with_speed_flags(
    bonus: DataFrame, telemetry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add daily speeding flags (null if no trips). Motorcycles are exempt from the lower limit."""
    flags = compute_speed_flags(telemetry, policy).withColumnRenamed(
        "trip_date", "business_date"
    )
    speeding = F.when(is_car(), F.col("speeding")).otherwise(0)
    return bonus.join(flags, WORKER_DAY, "left").withColumn("speeding", speeding)


def with_activity_flags(bonus: DataFrame, flags: DataFrame) -> DataFrame:
    """Add daily activity flags (null if the worker completed no tickets on a rostered date)."""
    return bonus.join(
        flags.withColumnRenamed("shift_date", "business_date"), WORKER_DAY, "left"
    )


def with_branch_metrics(bonus: DataFrame, metrics: DataFrame, *by: str) -> DataFrame:
    """Add the rostered branch's collective metrics (null if it completed no tickets that day).

    The result is range-partitioned by date, ready for a partitioned write. A join would spread each
    date across all partitions, so the write would need another shuffle of the output rows.
    """
    keys = ["business_date", "branch", *by]
    metric_rows = metrics.selectExpr(
        "branch", "service_date AS business_date", *by, *COLLECTIVE_METRICS
    )
    combined = bonus.withColumn("is_bonus", F.lit(True)).unionByName(
        metric_rows, allowMissingColumns=True
    )
    metric_columns = {
        name: F.max(name).over(Window.partitionBy(*keys)) for name in COLLECTIVE_METRICS
    }
    return (
        combined.repartitionByRange(*keys)
        .withColumns(metric_columns)
        .filter("is_bonus")
        .drop("is_bonus")
    )


def daily_bonus(
    services: DataFrame,
    shifts: DataFrame,
    telemetry: DataFrame,
    excluded_workers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Build the daily bonus table for the full history or for the business dates in ``days``.

    The result is range-partitioned by date.
    """
    roster = shifts
    if days is not None:
        services = filter_tickets_for_dates(days, services)
        roster = prune_roster(
            shifts, services.withColumn("shift_date", date_of("opened_at"))
        )
        shifts = shifts.filter(date_in("shift_date", days))
        telemetry = telemetry.filter(timestamp_in_dates("started_at", days))

    # Reuse one aggregate for pay, conduct and branch metrics. Only ID counts rescan the tickets.
    presence = build_presence(with_slots(services, policy), shifts, policy)
    presence = split_presence(presence, "slot", *TIMED_SUMS)
    presence = materialize(merge_presence(presence, "slot", sums=TIMED_SUMS))
    payable = exclude_workers(presence.filter("slot IS NOT NULL"), excluded_workers)
    sums = payable.select("worker_id", "slot.*", *TIMED_SUMS)
    tallies = build_ticket_tallies(exclude_workers(services, excluded_workers), policy)
    # Roster deduplication and the roster join share this shuffle.
    roster = deal(roster, ROSTER_DAY, estimate_input_bytes(tallies, roster))
    totals = aggregate_worker_days(
        join_to_roster(tallies, deduplicate_roster(roster), sums=sums)
    )
    if days is not None:
        totals = totals.filter(date_in("business_date", days))

    totals = with_speed_flags(totals, telemetry, policy)
    totals = with_activity_flags(totals, activity_flags_from_presence(presence))
    # Amounts and display text are derived from other columns, so add them after the last shuffle.
    bonus = price_worker_days(
        with_branch_metrics(totals, branch_metrics_from_presence(presence)), policy
    )
    display_columns = {
        "worker_name": title_case("worker_name"),
        "deeplink": deeplink(policy.link_base, "vehicle", "business_date", "worker_id"),
    }
    return bonus.withColumns(display_columns).selectExpr(*DAILY_COLUMNS)


def get_affected_dates(
    services: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the distinct ``business_date`` values whose daily rows these tickets can affect."""
    dates = ticket_dates(policy)
    finish_date = dates["finish_date"]
    previous_date = F.when(
        is_countable() & dates["before_cutoff"], F.date_sub(finish_date, 1)
    )
    return (
        services.filter(is_countable() | F.col("completed_at").isNotNull())
        .select(F.explode(F.array(finish_date, previous_date)).alias("business_date"))
        .dropna()
        .distinct()
    )


def sort_newest_first(daily: DataFrame) -> DataFrame:
    """Sort daily rows for display, by business date descending and then by worker ID."""
    return daily.orderBy(F.desc("business_date"), "worker_id")


def compute_control_totals(daily: DataFrame) -> DataFrame:
    """Compute control totals per business date for reconciling two versions of the table."""
    counts = alias_columns(bonus_rows="count(*)", workers="count(DISTINCT worker_id)")
    return daily.groupBy("business_date").agg(
        *counts, *sum_columns("points", "gross_bonus")
    )


def filter_tickets_for_dates(days: Collection[date], services: DataFrame) -> DataFrame:
    """Keep tickets that finished on one of ``days`` or the next day, to cover night shifts."""
    finish_days = {*days, *(day + timedelta(days=1) for day in days if day < date.max)}
    return services.filter(
        timestamp_in_dates("completed_at", finish_days)
        | (
            F.col("completed_at").isNull()
            & timestamp_in_dates("opened_at", finish_days)
        )
    )
