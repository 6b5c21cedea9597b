"""Daily speeding flags from trip telemetry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import to_flag, alias_columns
from crewtally.functions.conduct import trip_speed
from crewtally.functions.dates import date_of
from crewtally.policy import DEFAULT_POLICY, Policy

TRIP_DAY = ["worker_id", "trip_date"]


def filter_valid_trips(telemetry: DataFrame) -> DataFrame:
    """Keep trips with a worker ID and a start time, adding the start date as ``trip_date``."""
    trips = telemetry.filter("worker_id IS NOT NULL AND started_at IS NOT NULL")
    return trips.select(
        "worker_id",
        "started_at",
        "max_speed_kmh",
        date_of("started_at").alias("trip_date"),
    )


def compute_top_speeds(telemetry: DataFrame) -> DataFrame:
    """Compute ``top_speed_kmh`` per worker and day (null if no trip that day has a reading)."""
    return (
        filter_valid_trips(telemetry)
        .groupBy(*TRIP_DAY)
        .agg(*alias_columns(top_speed_kmh=F.max(trip_speed())))
    )


def speeding_flag_columns(top_speed: Column, policy: Policy) -> list[Column]:
    """Return the ``speeding`` and ``severe_speeding`` flag columns for a top speed."""
    return alias_columns(
        speeding=to_flag(top_speed >= policy.speeding_kmh),
        severe_speeding=to_flag(top_speed >= policy.severe_speeding_kmh),
    )


def compute_speed_flags(
    telemetry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag speeding and severe speeding for each worker and day with a trip."""
    return compute_top_speeds(telemetry).select(
        *TRIP_DAY, *speeding_flag_columns(F.col("top_speed_kmh"), policy)
    )
