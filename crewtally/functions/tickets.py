"""Column expressions for per-ticket points and durations on ``services``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.dates import date_of, minutes_between, coalesce_to_midnight
from crewtally.policy import Policy

# Start and end timestamp columns for each ticket stage.
STAGES = {
    "total": ("opened_at", "completed_at"),
    "on_site": ("arrived_at", "completed_at"),
    "travel": ("dispatched_at", "arrived_at"),
    "accept": ("opened_at", "dispatched_at"),
}


def is_countable() -> Column:
    """Check whether a ticket has any closed status, which is required to earn points."""
    return F.col("status").isin(*codes.COUNTABLE_STATUSES)


def is_done() -> Column:
    return F.col("status") == codes.DONE


def is_recovery(status: int) -> Column:
    """Check whether a ticket is a vehicle recovery with the given ``status``."""
    return (F.col("service_group") == codes.RECOVERY) & (F.col("status") == status)


def is_likely_swap(policy: Policy) -> Column:
    return F.col("service_type").isin(*policy.likely_swap_types)


def ticket_points(policy: Policy) -> Column:
    """Return 0.5 for a ``half_point_type`` recovery, 1 for support or other recoveries, else 0."""
    group = F.col("service_group")
    is_half_point = (group == codes.RECOVERY) & (
        F.col("service_type") == policy.half_point_type
    )
    return (
        F.when(is_half_point, 0.5)
        .when(group.isin(codes.SUPPORT, codes.RECOVERY), 1.0)
        .otherwise(0.0)
    )


def ticket_scores(policy: Policy) -> dict[str, Column]:
    """Return a ticket's ``points`` and ``recovery_points`` (completed recoveries only)."""
    points = ticket_points(policy)
    return {
        "points": points,
        "recovery_points": F.when(is_recovery(codes.DONE), points).otherwise(0.0),
    }


def counter_conditions(policy: Policy) -> dict[str, Column]:
    """Map each daily ticket counter to the predicate for the tickets it counts."""
    return {
        "swaps": F.col("swap_done") == 1,
        "cancelled_recoveries": is_recovery(codes.CANCELLED),
        "support_pickups": (F.col("service_group") == codes.SUPPORT)
        & (F.col("pickup_done") == 1),
        "likely_swaps": is_likely_swap(policy),
    }


def ticket_dates(policy: Policy) -> dict[str, Column]:
    """Return the columns used to assign a ticket to a shift and a business date.

    The opening date (``shift_date``) is the roster join key, and the finish time determines the
    business date. A missing completion time defaults to 00:00 on the opening date.
    """
    finished_at = coalesce_to_midnight("completed_at", "opened_at")
    return {
        "shift_date": date_of("opened_at"),
        "finish_date": date_of(finished_at),
        "before_cutoff": F.hour(finished_at) < policy.night_cutoff_hour,
    }


def business_date() -> Column:
    """Derive a ticket's business date from :func:`ticket_dates` and the roster's ``shift_kind``."""
    is_previous_night = (F.col("shift_kind") == codes.NIGHT_SHIFT) & F.col(
        "before_cutoff"
    )
    return F.date_sub("finish_date", is_previous_night.cast("int"))


def stage_minutes() -> dict[str, Column]:
    """Return whole minutes per stage as ``<stage>_min``. Null timestamps can make them negative."""
    timestamps = {
        name: coalesce_to_midnight(name, "opened_at")
        for name in set().union(*STAGES.values())
    }
    return {
        f"{stage}_min": minutes_between(timestamps[start], timestamps[end])
        for stage, (start, end) in STAGES.items()
    }


def within_sla(policy: Policy) -> Column:
    """Whether a completed ticket took less than the service level allows."""
    opened_at = coalesce_to_midnight("opened_at", "completed_at")
    return minutes_between(opened_at, "completed_at") < policy.sla_minutes
