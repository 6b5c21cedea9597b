"""Shared helpers for the built-in queries."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.operators.daily import with_speed_flags
from crewtally.operators.penalties import Basis, compute_eligible_bonus
from crewtally.operators.worker_days import worker_day_bonus
from crewtally.periods import fortnight_to_date
from crewtally.plans.daily_report import DailyReport
from crewtally.plans.daily_table import DailyBonusTable
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.sources.inputs import Sources
from crewtally.sources.scratch import new_scratch_path


def open_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources.in_folder(spark, data_dir)


def resolve_output_folder(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or new_scratch_path(spark)


def build_bonus_rows(sources: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return worker_day_bonus(
        sources.services, sources.shifts, sources.excluded_workers, policy
    )


def build_flagged_bonus_rows(sources: Sources) -> DataFrame:
    return with_speed_flags(build_bonus_rows(sources), sources.telemetry)


def build_eligible_bonus_rows(sources: Sources) -> DataFrame:
    return compute_eligible_bonus(
        build_flagged_bonus_rows(sources), sources.branch_plan
    )


def get_or_build_daily_table(
    sources: Sources, warehouse: str | None, dates: Collection[date]
) -> DailyBonusTable:
    """Return the daily bonus table to report from.

    If ``warehouse`` is given, its table is used without modification. Otherwise, the table is built
    for ``dates`` in a new scratch directory.
    """
    if warehouse is not None:
        return DailyBonusTable(sources, warehouse)
    daily_table = DailyBonusTable(sources, new_scratch_path(sources.spark))
    daily_table.refresh(dates)
    return daily_table


def load_daily_report(
    sources: Sources, report_date: date, warehouse: str | None, basis: Basis
) -> DailyReport:
    """Load the report for ``report_date`` using :func:`get_or_build_daily_table`."""
    daily_table = get_or_build_daily_table(
        sources, warehouse, fortnight_to_date(report_date)
    )
    return DailyReport(daily_table, report_date, basis)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all arithmetic is done."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
