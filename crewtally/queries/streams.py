"""Queries that run each streaming job until it has processed all available input.

When rerun with the same ``warehouse``, a query resumes from its checkpoint and reads only new
files.
"""

from pyspark.sql import DataFrame, SparkSession

from crewtally.queries.common import (
    cast_decimals_to_double,
    open_sources,
    resolve_output_folder,
)
from crewtally.streaming.driving import (
    DrivingSessionStream,
    SpeedFlagStream,
    SpeedingAlertStream,
)
from crewtally.streaming.earnings import AttendanceStream, WorkerBonusStream
from crewtally.streaming.job import StreamJob
from crewtally.streaming.tickets import (
    BranchSlaStream,
    TicketDedupStream,
    TicketStateStream,
)


def stream_speed_flags(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Update each worker's daily maximum speed and speeding flags as trips arrive."""
    return _run_catch_up(SpeedFlagStream, spark, data_dir, warehouse)


def stream_driving_sessions(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Group incoming trips into driving sessions."""
    return _run_catch_up(DrivingSessionStream, spark, data_dir, warehouse)


def stream_speeding_en_route(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Join the trip and ticket streams to alert on speeding en route to a ticket."""
    return _run_catch_up(SpeedingAlertStream, spark, data_dir, warehouse)


def stream_branch_sla(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Each branch's service level over sliding three-hour windows."""
    return _run_catch_up(BranchSlaStream, spark, data_dir, warehouse)


def stream_ticket_dedup(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate and store incoming tickets."""
    return _run_catch_up(TicketDedupStream, spark, data_dir, warehouse)


def stream_ticket_state(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Track each ticket's latest state from out-of-order change events."""
    return _run_catch_up(TicketStateStream, spark, data_dir, warehouse)


def stream_worker_day_bonus(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Update each worker's daily bonus as tickets arrive."""
    return cast_decimals_to_double(
        _run_catch_up(WorkerBonusStream, spark, data_dir, warehouse)
    )


def stream_attendance_standing(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Update each worker's attendance status for the fortnight as time clock records arrive."""
    return _run_catch_up(AttendanceStream, spark, data_dir, warehouse)


def _run_catch_up(
    job: type[StreamJob], spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    return job(
        open_sources(spark, data_dir), resolve_output_folder(spark, warehouse)
    ).catch_up()
