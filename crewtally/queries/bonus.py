"""Queries for the daily bonus table and its intermediate results."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.operators import attendance, branches, speeding, tickets, worker_days
from crewtally.operators.daily import compute_control_totals, sort_newest_first
from crewtally.periods import Fortnight, days_between
from crewtally.plans.daily_table import DailyBonusTable
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.queries.common import (
    build_bonus_rows,
    cast_decimals_to_double,
    open_sources,
    resolve_output_folder,
    get_or_build_daily_table,
)
from crewtally.queries.defaults import FIRST_LOAD_END, REPORT_DATE
from crewtally.sources.scratch import materialize


def scored_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each countable ticket with its roster shift, business date and points."""
    sources = open_sources(spark, data_dir)
    return tickets.score_tickets(sources.services, sources.shifts)


def worker_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, ticket counts and vehicle per worker, business date and shift."""
    sources = open_sources(spark, data_dir)
    return worker_days.build_worker_days(sources.services, sources.shifts).selectExpr(
        *worker_days.BONUS_KEY, "vehicle", *worker_days.POINTS, *worker_days.COUNTERS
    )


def worker_day_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean minutes per ticket stage for each worker, business date and shift."""
    sources = open_sources(spark, data_dir)
    return worker_days.worker_day_durations(sources.services, sources.shifts)


def worker_day_bonus(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the gross bonus and its components per worker, business date and shift."""
    bonuses = build_bonus_rows(open_sources(spark, data_dir), policy)
    return cast_decimals_to_double(bonuses.selectExpr(*worker_days.BONUS_COLUMNS))


def speed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag speeding and severe speeding per worker and day."""
    return speeding.compute_speed_flags(open_sources(spark, data_dir).telemetry)


def branch_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's daily service level, recovery rate and rostered headcount."""
    sources = open_sources(spark, data_dir)
    return branches.compute_branch_day_metrics(sources.services, sources.shifts)


def activity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag roster days where ticket activity began after shift start or ended before shift end."""
    sources = open_sources(spark, data_dir)
    return attendance.compute_activity_flags(sources.services, sources.shifts)


def clock_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag roster days with a late login or an early logout."""
    return attendance.clock_flags(open_sources(spark, data_dir).shifts)


def daily_bonus_rebuild(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Run a full rebuild of the daily bonus table and return its rows."""
    daily_table = DailyBonusTable(
        open_sources(spark, data_dir), resolve_output_folder(spark, warehouse)
    )
    daily_table.rebuild()
    return cast_decimals_to_double(daily_table.read())


def daily_bonus_late_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_end: datetime = FIRST_LOAD_END,
    warehouse: str | None = None,
) -> DataFrame:
    """Build the daily table as of an earlier load, then incrementally merge later tickets."""
    sources = open_sources(spark, data_dir)
    warehouse = resolve_output_folder(spark, warehouse)
    DailyBonusTable(sources.before_load(first_load_end), warehouse).rebuild(
        incremental=True
    )
    daily_table = DailyBonusTable(sources, warehouse)
    daily_table.catch_up()
    return cast_decimals_to_double(daily_table.read())


def daily_bonus_live_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_end: datetime = FIRST_LOAD_END,
    catalog_name: str = "daily_bonus_rehearsal",
    warehouse: str | None = None,
) -> DataFrame:
    """Simulate an interrupted refresh and rerun, returning the catalog table's totals per stage."""
    sources = open_sources(spark, data_dir)
    warehouse = resolve_output_folder(spark, warehouse)

    def snapshot_totals(stage: str) -> DataFrame:
        totals = compute_control_totals(spark.table(catalog_name))
        return materialize(totals.select(F.lit(stage).alias("stage"), "*"))

    initial_sources = sources.before_load(first_load_end)
    DailyBonusTable(initial_sources, warehouse, catalog_name=catalog_name).rebuild()
    initial_totals = snapshot_totals("before")
    # Simulate an interruption: write the data files without committing them.
    DailyBonusTable(sources, warehouse).prepare_rebuild()
    interrupted_totals = snapshot_totals("stopped")
    DailyBonusTable(sources, warehouse).rebuild()
    return cast_decimals_to_double(
        initial_totals.union(interrupted_totals).union(snapshot_totals("after"))
    )


def daily_bonus_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date | None = None,
    last: date = REPORT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Return daily bonus rows for a date range (default: fortnight to date), newest first."""
    first = first or Fortnight.of(last).first
    daily_table = get_or_build_daily_table(
        open_sources(spark, data_dir), warehouse, days_between(first, last)
    )
    return sort_newest_first(cast_decimals_to_double(daily_table.read(first, last)))


def branch_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Return one day's collective metrics for branches that meet the minimum rostered headcount."""
    daily_table = get_or_build_daily_table(
        open_sources(spark, data_dir), warehouse, [report_date]
    )
    return branches.branch_snapshot(daily_table.read(report_date))
