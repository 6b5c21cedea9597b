"""Tests for the monthly payroll close."""

from decimal import Decimal

import pytest

from crewtally.plans import payroll as payroll_module
from crewtally.plans.payroll import Payroll, UnbalancedPayrollError
from crewtally.sources.table import Table
from tests.comparison import collect_sorted_tuples
from tests.faults import iter_crash_points
from tests.samples import employee


@pytest.fixture
def payouts(spark):
    schema = "worker_id long, fortnight string, payout decimal(18,2)"
    return lambda *rows: spark.createDataFrame(
        [(w, f, Decimal(p)) for w, f, p in rows], schema
    )


def test_export_requires_exactly_one_payee(spark, table, payouts, warehouse):
    records = [
        ("E1", "1"),
        ("E1", "1"),
        (None, "1"),
        ("E2", "2"),
        ("E3", "2"),
        ("E4", "03"),
    ]
    employees = table(
        "employees", *(employee(name, worker_key=key) for name, key in records)
    )
    payout_rows = [
        (1, "2025-08-Q1", "0.10"),
        (1, "2025-08-Q2", "0.20"),
        (4, "2025-08-Q1", "0"),
    ]
    payroll = Payroll(spark, warehouse)
    payroll.close(
        payouts(*payout_rows, (2, "2025-08-Q2", "40"), (3, "2025-07-Q1", "55")),
        employees,
    )

    amounts = map(Decimal, ("0.10", "0.20", "0.30"))
    assert collect_sorted_tuples(payroll.export("2025-08")) == [
        (1, "2025-08", *amounts, 1, "payable", "E1")
    ]
    assert collect_sorted_tuples(payroll.held("2025-07", "2025-08")) == [
        (2, "2025-08", 0, 40, 40, 2, "several_payees", None),
        (3, "2025-07", 55, 0, 55, 0, "no_payee", None),
    ]


def test_rerunning_close_atomically_overwrites_only_the_requested_month(
    spark, table, payouts, warehouse
):
    payroll = Payroll(spark, warehouse)
    observed_states = set()
    one_payee = table("employees", employee())
    two_payees = table("employees", employee(), employee("E2"))
    for crash_point in iter_crash_points((Table, "_write"), (Table, "_record")):
        payroll.close(
            payouts((1, "2025-07-Q1", "40"), (1, "2025-08-Q1", "40")), one_payee
        )
        with crash_point:
            revised_payouts = payouts((1, "2025-07-Q1", "99"), (1, "2025-08-Q1", "55"))
            payroll.close(revised_payouts, two_payees, ["2025-08"])
        observed_states.add(
            tuple(collect_sorted_tuples(payroll.read(), "month", "amount", "status"))
        )
    july = ("2025-07", 40, "payable")
    assert observed_states == {
        (july, ("2025-08", 40, "payable")),
        (july, ("2025-08", 55, "several_payees")),
    }
    assert payroll.export("2025-08").isEmpty()


def test_unbalanced_month_is_not_published(
    spark, table, payouts, warehouse, monkeypatch
):
    monthly_pay = payroll_module.monthly_pay
    monkeypatch.setattr(
        payroll_module, "monthly_pay", lambda *args: monthly_pay(*args).limit(0)
    )
    payroll = Payroll(spark, warehouse)
    with pytest.raises(UnbalancedPayrollError, match="2025-08"):
        payroll.close(payouts((1, "2025-08-Q1", "40")), table("employees"))
    assert not payroll.table.exists()
