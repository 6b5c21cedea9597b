"""Queries for service levels, demand and staffing."""

from pyspark.sql import DataFrame, SparkSession

from crewtally.analytics import demand, service_levels, utilisation, workforce
from crewtally.queries.common import (
    build_eligible_bonus_rows,
    open_sources,
    resolve_output_folder,
)
from crewtally.sources.table import Table


def branch_sla_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's service level over the trailing seven days, against the seven before."""
    return service_levels.branch_sla_rolling(open_sources(spark, data_dir).services)


def hourly_ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open tickets per branch and hour."""
    return service_levels.hourly_ticket_backlog(open_sources(spark, data_dir).services)


def stage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail durations per branch and ticket stage."""
    return service_levels.stage_duration_percentiles(
        open_sources(spark, data_dir).services
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail ticket durations per service type and overall, in a single pass."""
    return service_levels.duration_quantiles(open_sources(spark, data_dir).services)


def service_type_swap_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bonus scheme's likely-swap service types with observed swap rates."""
    return demand.service_type_swap_rates(open_sources(spark, data_dir).services)


def approx_frequent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (branch, service type) pairs that are heavy hitters by share of total demand."""
    return demand.frequent_demand(open_sources(spark, data_dir).services)


def approx_distinct_activity(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write sketches per branch and day, and use them to estimate distinct tickets and workers."""
    sketch_table = Table(
        spark, resolve_output_folder(spark, warehouse), "activity_sketches", "fortnight"
    )
    sketch_table.replace(
        demand.activity_sketches(open_sources(spark, data_dir).services)
    )
    return demand.distinct_activity(sketch_table.read())


def staffing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned, rostered and present headcount per branch and day."""
    sources = open_sources(spark, data_dir)
    return workforce.staffing_gaps(sources.shifts, sources.branch_plan)


def shift_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each planned workday spent on tickets, and its longest idle interval."""
    sources = open_sources(spark, data_dir)
    return utilisation.shift_utilisation(sources.services, sources.shifts)


def attendance_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the three definitions of late arrival and early departure."""
    sources = open_sources(spark, data_dir)
    return workforce.attendance_rule_agreement(sources.services, sources.shifts)


def forfeit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retention and repeat offences among penalised earners in the next fortnight."""
    sources = open_sources(spark, data_dir)
    return workforce.forfeit_retention(
        build_eligible_bonus_rows(sources), sources.shifts
    )


def employee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link employee records that belong to the same person across rehires."""
    return workforce.employee_identity_groups(open_sources(spark, data_dir).employees)


def branch_staff_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group branches that share workers, directly or transitively."""
    sources = open_sources(spark, data_dir)
    return workforce.branch_staff_pools(sources.shifts, sources.excluded_workers)
