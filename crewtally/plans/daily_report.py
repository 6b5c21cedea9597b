"""Build the worker-facing report for one date from the stored daily bonus table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.operators.attendance import find_attendance_incidents
from crewtally.operators.notifications import notification_events
from crewtally.operators.penalties import (
    Basis,
    compute_eligible_bonus,
    penalty_ledger,
    penalty_summary,
)
from crewtally.operators.statements import daily_statement
from crewtally.periods import fortnight_to_date
from crewtally.plans.daily_table import DailyBonusTable


class DailyReport:
    """The statement, penalties and notification events for a report date.

    Only the partitions of that date's fortnight are read. An unreadable table raises an error, so
    that it is never mistaken for a day without bonuses or penalties.
    """

    def __init__(self, daily: DailyBonusTable, report_date: date, basis: Basis = "net"):
        self.daily = daily
        self.report_date = report_date
        self.basis = basis
        self.fortnight_to_date = fortnight_to_date(report_date)

    def statement(self) -> DataFrame:
        day, daily = self.report_date, self.daily
        return daily_statement(
            daily.read(day),
            self._shifts_from(day),
            daily.sources.employees,
            daily.policy,
        )

    def ledger(self) -> DataFrame:
        """Return the penalty ledger from the start of the fortnight through the report date."""
        start = self.fortnight_to_date[0]
        daily = self.daily
        bonuses = daily.read(start, self.report_date)
        eligible = compute_eligible_bonus(
            bonuses, daily.sources.branch_plan, daily.policy
        )
        return penalty_ledger(
            eligible, find_attendance_incidents(self._shifts_from(start)), self.basis
        )

    def events(self) -> DataFrame:
        return notification_events(self.statement(), penalty_summary(self.ledger()))

    def _shifts_from(self, start: date) -> DataFrame:
        return self.daily.sources.shifts.filter(
            F.col("shift_date").between(start, self.report_date)
        )
