"""Ticket-level filtering, scoring and business date assignment."""

from pyspark.sql import Column, DataFrame

from crewtally.functions.columns import alias_columns
from crewtally.functions.conduct import shift_kind
from crewtally.functions.dates import date_of, date_in
from crewtally.functions.tickets import (
    business_date,
    is_countable,
    ticket_dates,
    ticket_scores,
)
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.skewsafe.joins import lookup_join

ROSTER_DAY = ["worker_id", "shift_date"]


def filter_completed_tickets(services: DataFrame) -> DataFrame:
    """Keep tickets of any status with a completion time, adding its date as ``service_date``."""
    return services.filter("completed_at IS NOT NULL").withColumn(
        "service_date", date_of("completed_at")
    )


def exclude_workers(df: DataFrame, excluded_workers: DataFrame) -> DataFrame:
    """Drop rows whose ``worker_id`` is null or on the deny-list."""
    return lookup_join(
        df.filter("worker_id IS NOT NULL"), excluded_workers, ["worker_id"], "anti"
    )


def prune_roster(shifts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Filter the roster to the ``shift_date`` values in ``tickets``, for incremental jobs.

    A ticket can be opened any time before it finishes, so a fixed lookback window is not enough.
    """
    # Distinct dates are few enough to collect, and the resulting filter is pushed down to the scan.
    days = [
        day for (day,) in tickets.select("shift_date").dropna().distinct().collect()
    ]
    return shifts.filter(date_in("shift_date", days))


def roster_entry_columns() -> list[Column | str]:
    """Return the roster join key plus the shift kind, branch and worker name columns."""
    return [*ROSTER_DAY, shift_kind().alias("shift_kind"), "branch", "worker_name"]


def score_tickets(
    services: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Score tickets for the bonus, returning one row per countable ticket and matching roster row.

    A ticket with no roster row for its opening date earns nothing and is dropped. A ticket with
    several is paid once per match.
    """
    tickets = services.filter(is_countable()).select(
        "service_id",
        "worker_id",
        "vehicle",
        *alias_columns(**ticket_dates(policy), **ticket_scores(policy)),
    )
    return tickets.join(shifts.select(*roster_entry_columns()), ROSTER_DAY).select(
        "service_id",
        business_date().alias("business_date"),
        "shift_kind",
        "branch",
        "worker_name",
        "worker_id",
        "vehicle",
        "points",
        "recovery_points",
    )
