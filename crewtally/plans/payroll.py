"""Monthly payroll close: export payable amounts and hold those without a unique payee."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.functions.columns import to_money, alias_columns
from crewtally.operators.statements import filter_eligible_employees, worker_key
from crewtally.periods import Fortnight
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.sources.scratch import materialize
from crewtally.sources.table import Table

PAYABLE = "payable"
_EXPORT, _HELD = "export", "held"


class UnbalancedPayrollError(RuntimeError):
    """Raised when a month's payroll total does not reconcile with its payouts."""


class Payroll:
    """The ``<warehouse>/payroll`` table, with ``export`` and ``held`` partitions per month."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.table = Table(spark, warehouse, "payroll", "part")

    def close(
        self,
        payouts: DataFrame,
        employees: DataFrame,
        months: Collection[str] | None = None,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        """Overwrite the given months (``yyyy-MM``), defaulting to all months with payouts.

        Nothing is written unless every month reconciles. Export and held partitions are committed
        atomically, so a failed job cannot leave a payment in both or in neither.
        """
        if months is not None:
            fortnight_ids = [
                Fortnight.parse(f"{month}-Q{half}").id
                for month in months
                for half in (1, 2)
            ]
            payouts = payouts.filter(F.col("fortnight").isin(fortnight_ids))
        payouts = materialize(payouts.select("worker_id", "fortnight", "payout"))
        payroll = materialize(monthly_pay(payouts, employees, policy))

        # Safe to collect: both aggregates have one row per month.
        expected = dict(
            payouts.groupBy(F.expr("left(fortnight, 7)")).sum("payout").collect()
        )
        actual = dict(payroll.groupBy("month").sum("amount").collect())
        if unbalanced_months := sorted(
            m for m in expected | actual if expected.get(m, 0) != actual.get(m, 0)
        ):
            raise UnbalancedPayrollError(
                f"pay does not add up to the payouts of {unbalanced_months}"
            )
        kind = F.when(F.col("status") == PAYABLE, _EXPORT).otherwise(_HELD)
        partitions = _parts(expected if months is None else months, _EXPORT, _HELD)
        self.table.replace(
            payroll.withColumn("part", F.concat_ws("-", "month", kind)), partitions
        )

    def export(self, *months: str) -> DataFrame:
        """Return the payable rows for the given months."""
        return self.table.read(_parts(months, _EXPORT)).drop("part")

    def held(self, *months: str) -> DataFrame:
        """Return the held rows for the given months, with the hold reason in ``status``."""
        return self.table.read(_parts(months, _HELD)).drop("part")

    def read(self) -> DataFrame:
        """Return the payable and held rows for all closed months."""
        return self.table.read().drop("part")


def monthly_pay(
    payouts: DataFrame, employees: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate pay by worker and month, setting ``employee_id`` only if exactly one matches."""
    fortnight_patterns = {"first_half": "%Q1", "second_half": "%Q2", "amount": "%"}
    sum_exprs = {
        name: to_money(
            F.sum(
                F.when(F.col("fortnight").like(pattern), F.col("payout")).otherwise(0)
            )
        )
        for name, pattern in fortnight_patterns.items()
    }
    grouped = payouts.filter("payout > 0").groupBy(
        "worker_id", *alias_columns(month="left(fortnight, 7)")
    )
    payees = filter_eligible_employees(employees, policy).groupBy("worker_key")
    payees = payees.agg(
        *alias_columns(records="count(DISTINCT employee_id)", payee="min(employee_id)")
    )
    status = (
        F.when(F.col("records") == 1, PAYABLE)
        .when(F.col("records") > 1, "several_payees")
        .otherwise("no_payee")
    )
    payee_cols = alias_columns(
        payees="zeroifnull(records)",
        status=status,
        employee_id="if(records = 1, payee, NULL)",
    )
    joined = grouped.agg(*alias_columns(**sum_exprs)).join(
        payees, worker_key() == F.col("worker_key"), "left"
    )
    return joined.select("worker_id", "month", *sum_exprs, *payee_cols)


def _parts(months: Collection[str], *kinds: str) -> list[str]:
    return [f"{month}-{kind}" for month in months for kind in kinds]
