"""Column expressions for attendance rules on ``shifts`` and speed rules on ``telemetry``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import null_as_false
from crewtally.functions.dates import combine_date_time

MAX_PLAUSIBLE_KMH = 250


def is_night_shift() -> Column:
    """Check whether a shift is scheduled to end on the day after it starts."""
    return null_as_false(F.col("start_s") > F.col("end_s"))


def shift_kind() -> Column:
    return F.when(is_night_shift(), codes.NIGHT_SHIFT).otherwise(codes.DAY_SHIFT)


def duty_period() -> tuple[Column, Column]:
    """Return a shift's scheduled start and end as ``timestamp_ntz`` columns."""
    end_date = F.date_add("shift_date", is_night_shift().cast("int"))
    return combine_date_time("shift_date", "start_s"), combine_date_time(
        end_date, "end_s"
    )


def is_workday() -> Column:
    return F.col("day_type") == codes.WORKDAY


def was_absent() -> Column:
    return null_as_false(F.col("login_status") == codes.ABSENT)


def came_late() -> Column:
    return null_as_false(F.col("login_status") == codes.CAME_LATE)


def left_early() -> Column:
    return null_as_false(F.col("logout_status") == codes.LEFT_EARLY)


def was_late_or_left_early() -> Column:
    """Check for a late arrival or early departure, which the scheme treats as equivalent."""
    return came_late() | left_early()


def trip_speed() -> Column:
    """Return a trip's top speed with NaN as null, since Spark orders NaN above any speed limit."""
    return F.expr("nanvl(max_speed_kmh, NULL)")


def has_plausible_speed() -> Column:
    """Check whether a trip has a speed reading within the valid range for a working tracker."""
    return null_as_false(trip_speed().between(0, MAX_PLAUSIBLE_KMH))
