"""Audit queries for pay errors, missing notifications and anomalies that need review."""

from pyspark.sql import DataFrame, SparkSession

from crewtally.analytics import audit, driving, pay_errors
from crewtally.queries.common import (
    build_bonus_rows,
    cast_decimals_to_double,
    open_sources,
)


def unrostered_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countable tickets silently left unpaid because no roster row matches, with reasons."""
    sources = open_sources(spark, data_dir)
    return pay_errors.unrostered_tickets(sources.services, sources.shifts)


def duplicate_overpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bonus overpayments caused by duplicate ticket and roster rows."""
    sources = open_sources(spark, data_dir)
    return cast_decimals_to_double(
        pay_errors.duplicate_overpayment(
            sources.services, sources.shifts, sources.excluded_workers
        )
    )


def night_spillover_backpay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute back pay for night-shift tickets dropped because they were opened after midnight."""
    sources = open_sources(spark, data_dir)
    tables = (sources.services, sources.shifts, sources.excluded_workers)
    return cast_decimals_to_double(pay_errors.night_spillover_backpay(*tables))


def feed_bonus_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bonuses that would change if the feed's corrections and new tickets were applied."""
    sources = open_sources(spark, data_dir)
    tables = (
        sources.services,
        sources.ticket_feed,
        sources.shifts,
        sources.excluded_workers,
    )
    return cast_decimals_to_double(pay_errors.feed_bonus_changes(*tables))


def double_paid_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts over- or underpaid because the roster lists multiple branches or spellings."""
    sources = open_sources(spark, data_dir)
    tables = (sources.services, sources.shifts, sources.excluded_workers)
    return cast_decimals_to_double(pay_errors.double_paid_shifts(*tables))


def bonus_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bonuses changed by late-arriving tickets after workers were notified."""
    sources = open_sources(spark, data_dir)
    return cast_decimals_to_double(
        pay_errors.bonus_restatements(
            sources.services, sources.shifts, sources.excluded_workers
        )
    )


def reporting_lag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of worker-days with all tickets loaded at each reporting lag."""
    sources = open_sources(spark, data_dir)
    tables = (sources.services, sources.shifts, sources.excluded_workers)
    return pay_errors.reporting_lag_coverage(*tables)


def unnotified_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workers who earn a bonus but are never notified, with the reason."""
    sources = open_sources(spark, data_dir)
    return cast_decimals_to_double(
        pay_errors.unnotified_earners(build_bonus_rows(sources), sources.employees)
    )


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets with overlapping on-site intervals for the same worker."""
    return audit.overlapping_visits(open_sources(spark, data_dir).services)


def target_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each worker narrowly meets versus narrowly misses the daily target."""
    return audit.target_bunching(build_bonus_rows(open_sources(spark, data_dir)))


def bonus_audit_sample(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Draw a reproducible 10% sample of paid days, stratified by branch and fortnight."""
    bonuses = build_bonus_rows(open_sources(spark, data_dir))
    return cast_decimals_to_double(audit.bonus_audit_sample(bonuses, seed=seed))


def off_shift_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips outside scheduled working hours, including any speeding."""
    sources = open_sources(spark, data_dir)
    return driving.off_shift_trips(sources.telemetry, sources.shifts)


def speeding_trip_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each speeding trip to the worker's most recently dispatched ticket, for appeals."""
    sources = open_sources(spark, data_dir)
    return driving.speeding_trip_tickets(sources.telemetry, sources.services)


def unapproved_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active field staff who drive without an approved licence document."""
    sources = open_sources(spark, data_dir)
    return driving.unapproved_drivers(
        sources.employees, sources.submissions, sources.telemetry
    )
