"""Shift utilisation: the share of each scheduled workday spent on tickets."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import to_flag, alias_columns
from crewtally.functions.conduct import duty_period
from crewtally.functions.dates import timestamp_ntz_lit
from crewtally.operators.attendance import filter_workday_shifts
from crewtally.operators.tickets import ROSTER_DAY
from crewtally.skewsafe.running import running_max
from crewtally.sources.scratch import materialize

_SECONDS_PER_DAY = 86_400


def shift_utilisation(services: DataFrame, shifts: DataFrame) -> DataFrame:
    """Compute duty seconds, busy seconds and the longest idle gap per worker and roster date.

    A worker is busy from a ticket's dispatch to its completion, and overlapping time counts once.
    An idle gap can only end at a dispatch or at the end of duty, so only those events are
    evaluated. Processing cost is therefore independent of ticket duration.
    """
    duty_intervals = materialize(_merge_duty_intervals(shifts))
    day_buckets = F.expr(
        f"explode(sequence(start DIV {_SECONDS_PER_DAY}, end DIV {_SECONDS_PER_DAY}))"
    )
    is_idle_gap_end = "at = end OR (is_dispatch AND start < at AND at < end)"
    idle_seconds = "greatest(at - greatest(start, busy_until), 0)"
    return (
        duty_intervals.withColumn("day", day_buckets)
        .join(_build_timeline_events(services, duty_intervals), ["worker_id", "day"])
        .filter(is_idle_gap_end)
        .groupBy(*ROSTER_DAY)
        .agg(
            *alias_columns(
                duty_s="sum(if(at = end, end - start, 0))",
                busy_s=f"duty_s - sum({idle_seconds})",
                utilisation="busy_s / duty_s",
                longest_idle_s=f"max({idle_seconds})",
            )
        )
    )


def _merge_duty_intervals(shifts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` duty intervals per worker and roster date."""
    start, end = map(_to_seconds, duty_period())
    periods = filter_workday_shifts(shifts).select(
        *ROSTER_DAY, *alias_columns(start=start, end=end)
    )
    # Window partitions are bounded: at most one row per start second of the day.
    roster_day_window = Window.partitionBy(*ROSTER_DAY).orderBy("start")
    previous_max_end = F.max("end").over(
        roster_day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.filter("start < end")
        .groupBy(*ROSTER_DAY, "start")
        .agg(*alias_columns(end="max(end)"))
        .withColumn("after_break", to_flag(F.col("start") > previous_max_end))
        .withColumn("stretch", F.sum("after_break").over(roster_day_window))
        .groupBy(*ROSTER_DAY, "stretch")
        .agg(*alias_columns(start="min(start)", end="max(end)"))
    )


def _build_timeline_events(services: DataFrame, duty_intervals: DataFrame) -> DataFrame:
    """Return dispatch and end-of-duty events, each with the latest end of the worker's earlier tickets."""
    time_cols = alias_columns(
        at=_to_seconds(F.col("dispatched_at")), until=_to_seconds(F.col("completed_at"))
    )
    tickets = services.select("worker_id", *time_cols).filter(
        "worker_id IS NOT NULL AND at < until"
    )
    events = (
        tickets.unionByName(
            duty_intervals.selectExpr("worker_id", "end AS at"),
            allowMissingColumns=True,
        )
        .groupBy("worker_id", "at")
        .agg(*alias_columns(latest="max(until)"))
    )
    # Each event gets a null-`until` row that sorts first, so its running max covers only earlier tickets.
    exploded_events = events.selectExpr(
        "worker_id",
        "at",
        "latest IS NOT NULL AS is_dispatch",
        "explode(array_distinct(array(NULL, latest))) AS until",
    )
    timeline = running_max(
        exploded_events, ["worker_id"], ["at", "until"], busy_until=F.col("until")
    )
    return timeline.filter("until IS NULL").withColumn(
        "day", F.expr(f"at DIV {_SECONDS_PER_DAY}")
    )


def _to_seconds(moment: Column) -> Column:
    """Convert a timestamp to whole seconds since ``date.min`` (0001-01-01)."""
    return (moment - timestamp_ntz_lit(date.min)).cast("interval second").cast("bigint")
