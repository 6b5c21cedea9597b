"""Aggregate tickets and roster rows into one presence summary for conduct and branch metrics."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.functions.dates import date_of
from crewtally.functions.tickets import is_recovery, within_sla
from crewtally.policy import DEFAULT_POLICY, Policy


def build_presence(
    services: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Union tickets and roster rows into records of a worker's presence at a branch on a ``day``.

    A ticket's ``day`` is its completion date, or null if it has none. Ticket rows hold the ticket
    measures and roster rows hold the planned times. All other columns pass through.
    """
    ticket_rows = services.withColumns(
        {
            "day": date_of("completed_at"),
            "completed": F.lit(1),
            "within_sla": within_sla(policy).cast("int"),
            "recoveries": is_recovery(codes.DONE).cast("int"),
            "first_opened": F.col("opened_at"),
            "last_completed": F.col("completed_at"),
        }
    )
    roster_rows = shifts.withColumns(
        {"day": F.col("shift_date"), "rostered": F.lit(True)}
    )
    return ticket_rows.unionByName(roster_rows, allowMissingColumns=True)


def split_presence(presence: DataFrame, *pay_columns: str) -> DataFrame:
    """Explode :func:`build_presence` rows into one row per use case, with unused columns nulled.

    Merging the result gives one narrow row per worker and day, per branch and day, and per rostered
    worker, instead of a wide row for every combination. ``pay_columns`` are kept at worker grain.
    """
    time_columns = ["first_opened", "last_completed", "start_s", "end_s"]
    columns_by_use = {
        "conduct": ["worker_id", "day", "completed", "rostered", *time_columns],
        "service": ["branch", "day", "completed", "within_sla", "recoveries"],
        "staff": ["branch", "day", "worker_id", "rostered"],
        "pay": ["worker_id", *pay_columns],
    }
    uses_expr = (
        "if(rostered, array('conduct', 'staff'), array('conduct', 'service', 'pay'))"
    )
    projection = {
        name: F.when(
            F.col("use").isin(
                [use for use in columns_by_use if name in columns_by_use[use]]
            ),
            F.col(name),
        )
        for name in dict.fromkeys(chain(*columns_by_use.values()))
    }
    return presence.withColumn("use", F.explode(F.expr(uses_expr))).select(
        *alias_columns(**projection)
    )


def merge_presence(
    presence: DataFrame, *by: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Aggregate presence by worker, branch, day and ``by``, also summing the ``sums`` columns."""
    return presence.groupBy("worker_id", "branch", "day", *by).agg(
        *sum_columns("completed", "within_sla", "recoveries", *sums),
        *alias_columns(
            first_opened="min(first_opened)",
            last_completed="max(last_completed)",
            rostered="bool_or(rostered)",
            start_s="min(start_s)",
            end_s="max(end_s)",
        )
    )
