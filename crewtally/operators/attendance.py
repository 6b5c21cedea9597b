"""Derive attendance from roster statuses, clock times and ticket activity.

Statuses drive deductions (:func:`find_attendance_incidents`), clock times are reported in messages
(:func:`clock_flags`) and ticket activity is stored in the daily table
(:func:`compute_activity_flags`). Clock and activity flags do not handle midnight rollover.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import to_flag, alias_columns
from crewtally.functions.conduct import is_workday, was_absent, was_late_or_left_early
from crewtally.functions.dates import combine_date_time, fortnight_id
from crewtally.operators.presence import merge_presence, build_presence
from crewtally.operators.tickets import ROSTER_DAY
from crewtally.policy import DEFAULT_POLICY, Policy

WORKER_FORTNIGHT = ["worker_id", "fortnight"]
# Maps each distinct-day count column to its bitmask column, where bit n is day n of the month.
DAY_BITMASK_COLUMNS = {
    "workdays": "work_bits",
    "absent_days": "absent_bits",
    "late_days": "late_bits",
}
CLEAR = "clear"


def filter_valid_shifts(shifts: DataFrame) -> DataFrame:
    """Return roster rows with a non-null worker and date."""
    return shifts.filter("worker_id IS NOT NULL AND shift_date IS NOT NULL")


def filter_workday_shifts(shifts: DataFrame) -> DataFrame:
    """Return roster rows for days on which the worker was scheduled to work."""
    return filter_valid_shifts(shifts).filter(is_workday())


def clock_flags(shifts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flag roster days with a late login or early logout beyond the grace period (whole minutes)."""
    threshold_s = (policy.clock_grace_minutes + 1) * 60
    flags = alias_columns(
        clock_late=to_flag(F.expr("max(bigint(login_s) - start_s)") >= threshold_s),
        clock_early=to_flag(F.expr("max(bigint(end_s) - logout_s)") >= threshold_s),
    )
    return filter_valid_shifts(shifts).groupBy(*ROSTER_DAY).agg(*flags)


def compute_activity_flags(services: DataFrame, shifts: DataFrame) -> DataFrame:
    """Flag ticket activity that starts late or ends early, per roster day with completed tickets."""
    valid_presence = build_presence(services, shifts).filter(
        "worker_id IS NOT NULL AND day IS NOT NULL"
    )
    return activity_flags_from_presence(
        merge_presence(valid_presence.withColumn("branch", F.lit(None)))
    )


def activity_flags_from_presence(merged_presence: DataFrame) -> DataFrame:
    """Like :func:`compute_activity_flags`, but from merged presence with one row per worker-day."""
    flags = alias_columns(
        activity_late=to_flag(
            F.col("first_opened") > combine_date_time("day", "start_s")
        ),
        activity_early=to_flag(
            F.col("last_completed") < combine_date_time("day", "end_s")
        ),
    )
    valid_presence = merged_presence.filter("worker_id IS NOT NULL AND day IS NOT NULL")
    worked_days = valid_presence.filter("rostered AND completed > 0")
    return worked_days.select("worker_id", F.col("day").alias("shift_date"), *flags)


def find_attendance_incidents(shifts: DataFrame) -> DataFrame:
    """Return workdays on which a worker was ``absent`` or ``late`` (including leaving early)."""
    is_absent = was_absent()
    is_late = was_late_or_left_early()
    return (
        filter_workday_shifts(shifts)
        .filter(is_absent | is_late)
        .groupBy(*ROSTER_DAY)
        .agg(
            *alias_columns(
                fortnight=fortnight_id("shift_date"),
                absent=F.bool_or(is_absent),
                late=F.bool_or(is_late),
            )
        )
    )


def attendance_standing(shifts: DataFrame) -> DataFrame:
    """Compute ``DAY_BITMASK_COLUMNS`` and ``standing`` per worker and fortnight with a workday."""
    day_bit = F.expr("shiftleft(1L, day(shift_date))")
    day_cols = alias_columns(
        fortnight=fortnight_id("shift_date"),
        work_bits=day_bit,
        absent_bits=day_bit * to_flag(was_absent()),
        late_bits=day_bit * to_flag(was_late_or_left_early()),
    )
    return merge_standings(filter_workday_shifts(shifts).select("worker_id", *day_cols))


def merge_standings(standings: DataFrame) -> DataFrame:
    """Merge standings by worker and fortnight, counting duplicate dates once."""
    standing = (
        F.when(F.col("absent_days") > 0, codes.ABSENCE)
        .when(F.col("late_days") > 0, codes.LATENESS)
        .otherwise(CLEAR)
    )
    counts = {
        count_col: f"bigint(bit_count(bit_or({mask_col})))"
        for count_col, mask_col in DAY_BITMASK_COLUMNS.items()
    }
    bitmasks = {
        mask_col: f"bit_or({mask_col})" for mask_col in DAY_BITMASK_COLUMNS.values()
    }
    merged = standings.groupBy(*WORKER_FORTNIGHT).agg(
        *alias_columns(**counts, **bitmasks)
    )
    return merged.withColumn("standing", standing)
