"""Queries for penalties, other deductions and final payouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewtally.analytics.pay_errors import late_ticket_corrections
from crewtally.functions.conduct import has_plausible_speed
from crewtally.operators import attendance, penalties, settlement
from crewtally.operators.branches import compute_branch_day_metrics
from crewtally.operators.daily import with_branch_metrics, with_speed_flags
from crewtally.operators.worker_days import BONUS_KEY
from crewtally.plans.fortnight_close import (
    settle_fortnights,
    store_charges,
    store_payouts,
    store_penalty_ledger,
)
from crewtally.plans.payroll import Payroll
from crewtally.policy import CollectiveGoals
from crewtally.queries.common import (
    build_bonus_rows,
    build_eligible_bonus_rows,
    build_flagged_bonus_rows,
    cast_decimals_to_double,
    open_sources,
    resolve_output_folder,
    load_daily_report,
)
from crewtally.queries.defaults import GOALS, REPORT_DATE
from crewtally.sources.inputs import Sources
from crewtally.sources.scratch import materialize


def attendance_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workdays on which a worker was absent, arrived late or left early."""
    return attendance.find_attendance_incidents(open_sources(spark, data_dir).shifts)


def eligible_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bonuses for eligible branches, net of speeding and ranked within the fortnight."""
    output_cols = [
        "business_date",
        "shift_kind",
        "branch",
        "gross_bonus",
        "net_bonus",
        "severe_speeding",
    ]
    eligible = build_eligible_bonus_rows(open_sources(spark, data_dir))
    ranked = penalties.rank_bonuses(
        eligible.select(*attendance.WORKER_FORTNIGHT, *output_cols)
    )
    return cast_decimals_to_double(
        ranked.select(*attendance.WORKER_FORTNIGHT, "bonus_rank", *output_cols)
    )


def penalty_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    basis: penalties.Basis = "net",
    warehouse: str | None = None,
) -> DataFrame:
    """Return each absence or lateness penalty in the fortnight up to the report date."""
    report = load_daily_report(
        open_sources(spark, data_dir), report_date, warehouse, basis
    )
    return cast_decimals_to_double(report.ledger())


def penalty_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    basis: penalties.Basis = "net",
    warehouse: str | None = None,
) -> DataFrame:
    """Summarise each penalised worker's fortnight-to-date deductions by penalty type."""
    report = load_daily_report(
        open_sources(spark, data_dir), report_date, warehouse, basis
    )
    return cast_decimals_to_double(penalties.penalty_summary(report.ledger()))


def penalty_ledger_backfill(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Backfill every fortnight's closing penalty ledger on both a net and a gross basis."""
    sources = open_sources(spark, data_dir)
    bonuses = build_flagged_bonus_rows(sources)
    ledger = store_penalty_ledger(
        bonuses, sources, resolve_output_folder(spark, warehouse)
    )
    return cast_decimals_to_double(ledger.read())


def penalty_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fortnight-to-date penalties as of each report date, for checking disputed messages."""
    sources = open_sources(spark, data_dir)
    incidents = attendance.find_attendance_incidents(sources.shifts)
    history = penalties.build_penalty_history(
        build_eligible_bonus_rows(sources), incidents
    )
    return cast_decimals_to_double(history)


def collective_gate(
    spark: SparkSession, data_dir: str, *, goals: CollectiveGoals = GOALS
) -> DataFrame:
    """Mark each bonus as released or blocked based on branch headcount and collective goals."""
    sources = open_sources(spark, data_dir)
    bonuses = _with_metrics(build_bonus_rows(sources), sources)
    gated = settlement.collective_gate(bonuses, goals)
    return cast_decimals_to_double(
        gated.select(
            *BONUS_KEY, "gross_bonus", "released", "blocked_by", "released_bonus"
        )
    )


def severe_speed_forfeits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workers who forfeit a whole fortnight's bonus for severe speeding."""
    eligible = build_eligible_bonus_rows(open_sources(spark, data_dir))
    return cast_decimals_to_double(settlement.severe_speed_forfeits(eligible))


def fortnight_payout(
    spark: SparkSession,
    data_dir: str,
    *,
    goals: CollectiveGoals = GOALS,
    warehouse: str | None = None,
) -> DataFrame:
    """Compute and write payouts per worker and fortnight: gross bonus minus all deductions."""
    sources = open_sources(spark, data_dir)
    bonuses = _with_metrics(build_flagged_bonus_rows(sources), sources)
    payouts = store_payouts(
        bonuses, sources, resolve_output_folder(spark, warehouse), goals
    )
    return cast_decimals_to_double(payouts.read())


def payout_lines(
    spark: SparkSession, data_dir: str, *, goals: CollectiveGoals = GOALS
) -> DataFrame:
    """Return one payslip line per bonus, with the deduction reason if it was not paid."""
    sources = open_sources(spark, data_dir)
    bonuses = _with_metrics(build_flagged_bonus_rows(sources), sources)
    eligible = penalties.compute_eligible_bonus(bonuses, sources.branch_plan)
    return cast_decimals_to_double(
        settlement.build_payout_lines(eligible, sources.shifts, goals)
    )


def monthly_payroll(
    spark: SparkSession,
    data_dir: str,
    *,
    goals: CollectiveGoals = GOALS,
    warehouse: str | None = None,
) -> DataFrame:
    """Close payroll for each month, holding payments without a unique payee."""
    sources = open_sources(spark, data_dir)
    payouts = settle_fortnights(
        _with_metrics(build_flagged_bonus_rows(sources), sources), sources, goals
    )
    payroll = Payroll(spark, resolve_output_folder(spark, warehouse))
    payroll.close(payouts, sources.employees)
    return cast_decimals_to_double(payroll.read())


def branch_payout_charges(
    spark: SparkSession,
    data_dir: str,
    *,
    goals: CollectiveGoals = GOALS,
    warehouse: str | None = None,
) -> DataFrame:
    """Allocate each payout to the branches whose tickets the worker handled, exact to the cent."""
    sources = open_sources(spark, data_dir)
    payouts = settle_fortnights(
        _with_metrics(build_flagged_bonus_rows(sources), sources), sources, goals
    )
    return cast_decimals_to_double(
        store_charges(payouts, sources, resolve_output_folder(spark, warehouse)).read()
    )


def payout_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    lag_days: int = 2,
    goals: CollectiveGoals = GOALS,
) -> DataFrame:
    """Compute under- and overpayments caused by tickets loaded after a fortnight was settled."""
    return cast_decimals_to_double(
        late_ticket_corrections(open_sources(spark, data_dir), goals, lag_days)
    )


def faulty_speed_backpay(
    spark: SparkSession, data_dir: str, *, goals: CollectiveGoals = GOALS
) -> DataFrame:
    """Compute back pay for bonuses forfeited solely because of implausible speed readings."""
    sources = open_sources(spark, data_dir)
    bonuses = materialize(_with_metrics(build_bonus_rows(sources), sources))
    original_payouts, corrected_payouts = (
        settle_fortnights(with_speed_flags(bonuses, trips), sources, goals)
        for trips in (
            sources.telemetry,
            sources.telemetry.filter(has_plausible_speed()),
        )
    )
    return cast_decimals_to_double(
        settlement.payout_corrections(original_payouts, corrected_payouts)
    )


def _with_metrics(bonuses: DataFrame, sources: Sources) -> DataFrame:
    return with_branch_metrics(
        bonuses, compute_branch_day_metrics(sources.services, sources.shifts)
    )
