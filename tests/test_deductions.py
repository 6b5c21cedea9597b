"""Tests for penalties and payouts against hand-calculated results.

By default, a worker has gross bonuses of 100, 55, 40 and 118.75 on 16 to 19 August, with a
speeding flag on the last day.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crewtally import CollectiveGoals, Fortnight, Sources
from crewtally.operators import penalties, settlement
from crewtally.operators.attendance import find_attendance_incidents
from crewtally.plans.fortnight_close import (
    reconcile_payouts,
    store_payouts,
    store_penalty_ledger,
)
from tests.comparison import collect_sorted_tuples
from tests.samples import aug, shift, write_tables

GOALS = CollectiveGoals(0.9, 0.1)
STAFFING_PLAN = {"branch": "North", "planned_staff": 4}
DAILY_BONUS_FIELDS = {
    "worker_id": ("long", 1),
    "business_date": ("date", None),
    "shift_kind": ("string", "Diurno"),
    "branch": ("string", "North"),
    "gross_bonus": ("decimal(18,2)", None),
    "speeding": ("int", None),
    "severe_speeding": ("int", None),
    "headcount": ("long", 4),
    "sla_share": ("double", 0.9),
    "recovery_rate": ("double", 0.1),
}


def bonus(day, amount, **changes):
    defaults = {name: value for name, (_, value) in DAILY_BONUS_FIELDS.items()}
    return {
        **defaults,
        "business_date": aug(day),
        "gross_bonus": Decimal(amount),
        **changes,
    }


def default_bonuses(**changes):
    rows = [
        bonus(day, amount, **changes) for day, amount in ((16, 100), (17, 55), (18, 40))
    ]
    return [*rows, bonus(19, "118.75", speeding=1, **changes)]


def absent_shift(day, **changes):
    return shift(day, login_status="Falta", **changes)


def late_shift(day, **changes):
    return shift(day, login_status="Atrasado", **changes)


@pytest.fixture(scope="module")
def daily(spark):
    schema = ", ".join(
        f"{name} {dtype}" for name, (dtype, _) in DAILY_BONUS_FIELDS.items()
    )
    return lambda rows: spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def eligible(daily, table):
    return lambda rows: penalties.compute_eligible_bonus(
        daily(rows), table("branch_plan", STAFFING_PLAN)
    )


@pytest.mark.parametrize(
    ("bonuses", "shifts", "expected"),
    [
        pytest.param(
            default_bonuses(),
            [absent_shift(22), absent_shift(20), absent_shift(20), late_shift(21)],
            [("Falta", "2025-08-20,2025-08-22", None, 195, 313.75)],
            id="absences take everything and hide lateness",
        ),
        pytest.param(
            default_bonuses(),
            [late_shift(21), late_shift(20, logout_status="Antecipado")],
            [
                ("Atraso", None, "2025-08-20", 100, 118.75),
                ("Atraso", None, "2025-08-21", 55, 100),
            ],
            id="each late date takes the best bonus left",
        ),
        pytest.param(
            [bonus(16, 40), bonus(17, 0)],
            [late_shift(16), late_shift(17), late_shift(18)],
            [
                ("Atraso", None, "2025-08-16", 40, 40),
                ("Atraso", None, "2025-08-17", 0, 0),
            ],
            id="lateness stops when the bonus rows run out",
        ),
        pytest.param(
            [*[bonus(16, 55)] * 2, *[bonus(16, 40)] * 300],
            [late_shift(day) for day in range(16, 32)],
            [
                ("Atraso", None, f"2025-08-{n}", *[55 if n < 18 else 40] * 2)
                for n in range(16, 32)
            ],
            id="equal rows of a shared login are taken one by one",
        ),
        pytest.param(
            [bonus(16, 40)] * 300,
            [absent_shift(20)],
            [("Falta", "2025-08-20", None, 12_000, 12_000)],
            id="an absence takes all rows of a shared login",
        ),
        pytest.param(
            [bonus(16, 0), *default_bonuses(branch="Unplanned"), bonus(15, 40)],
            [absent_shift(20)],
            [],
            id="only eligible earnings of the same fortnight are at stake",
        ),
    ],
)
def test_penalty_ledger(eligible, table, bonuses, shifts, expected):
    incidents = find_attendance_incidents(table("shifts", *shifts))
    ledger = penalties.build_net_and_gross_ledger(eligible(bonuses), incidents)
    assert (
        collect_sorted_tuples(
            ledger, "kind", "days", "day", "amount_lost", "amount_lost_gross"
        )
        == expected
    )


def test_absence_with_zero_loss_does_not_flag_fortnight_as_forfeited(eligible, table):
    bonuses = eligible([bonus(19, 100, speeding=1)])
    incidents = find_attendance_incidents(table("shifts", absent_shift(20)))
    net, gross = (
        penalties.penalty_ledger(bonuses, incidents, basis)
        for basis in ("net", "gross")
    )
    assert collect_sorted_tuples(penalties.penalty_summary(net)) == [
        (1, "2025-08-Q2", False, 0, 0)
    ]
    assert collect_sorted_tuples(penalties.penalty_summary(gross)) == [
        (1, "2025-08-Q2", True, 100, 0)
    ]
    with pytest.raises(ValueError, match="basis"):
        penalties.penalty_ledger(bonuses, incidents, "both")


def test_penalty_history_starts_at_first_earning_and_absence_overrides_lateness(
    eligible, table
):
    bonuses = eligible([bonus(26, 0), bonus(28, 40), bonus(29, 100)])
    incidents = find_attendance_incidents(
        table("shifts", late_shift(27), absent_shift(30))
    )
    history = penalties.build_penalty_history(bonuses, incidents)
    assert collect_sorted_tuples(
        history, "report_date", "absence_loss", "lateness_loss"
    ) == [
        (aug(28), 0, 40),
        (aug(29), 0, 100),
        (aug(30), 140, 0),
        (aug(31), 140, 0),
    ]


def test_collective_gate_reports_first_failed_check(daily):
    rows = [
        bonus(1, 40),
        bonus(2, 40, headcount=None, sla_share=None, recovery_rate=None),
        bonus(3, 40, headcount=3, sla_share=0.1),
        bonus(4, 40, sla_share=0.89, recovery_rate=0.0),
        bonus(5, 40, recovery_rate=0.09),
    ]
    result = (
        settlement.collective_gate(daily(rows), GOALS)
        .orderBy("business_date")
        .collect()
    )
    assert [row.blocked_by for row in result] == [
        None,
        "no_metrics",
        "headcount",
        "sla",
        "recovery",
    ]
    assert [row.released_bonus for row in result] == [40, 0, 0, 0, 0]


def test_payout_does_not_double_count_deductions(eligible, table):
    bonuses = [
        *default_bonuses(),
        bonus(20, 70, sla_share=0.5),
        *default_bonuses(worker_id=2, severe_speeding=1),
        *default_bonuses(worker_id=3),
        *default_bonuses(worker_id=4),
    ]
    costs = [(1, "30.10"), (1, "-10.05"), (1, None), (3, "9999"), (4, "-50")]
    tool_losses = [
        {"worker_id": worker, "loss_date": aug(25), "amount": cost and Decimal(cost)}
        for worker, cost in costs
    ]
    shifts = table("shifts", late_shift(21), late_shift(21, worker_id=2))
    payouts = settlement.fortnight_payout(
        eligible(bonuses), shifts, table("tool_losses", *tool_losses), GOALS
    )
    assert collect_sorted_tuples(payouts.drop("fortnight")) == [
        (1, 383.75, 118.75, 100, 70, 0, Decimal("20.05"), Decimal("74.95")),
        (2, 313.75, 118.75, 100, 0, 95, 0, 0),
        (3, 313.75, 118.75, 0, 0, 0, 195, 0),
        (4, 313.75, 118.75, 0, 0, 0, 0, 195),
    ]


def test_ranks_skewed_worker_rows_across_partitions(eligible, many_partitions):
    rows = [bonus(16 + i % 16, i // 3) for i in range(600)] * 2
    ranked = penalties.rank_bonuses(eligible(rows)).withColumn(
        "task", F.spark_partition_id()
    )
    result = sorted(ranked.collect(), key=lambda row: row.bonus_rank)
    assert [row.bonus_rank for row in result] == list(range(1, 1201))
    assert result == sorted(result, key=lambda row: (-row.net_bonus, row.business_date))
    assert len({row.task for row in result}) > 1


def test_payout_lines_report_first_deduction_and_sum_to_payout(eligible, table):
    bonuses = eligible(
        [
            *default_bonuses(),
            bonus(20, 70, sla_share=0.5),
            bonus(21, 200, sla_share=0.5),
            bonus(16, 40, worker_id=2, severe_speeding=1),
            bonus(16, 40, worker_id=3, severe_speeding=1, sla_share=0.5),
        ]
    )
    shifts = table(
        "shifts", late_shift(22), late_shift(23), absent_shift(22, worker_id=3)
    )
    lines = settlement.build_payout_lines(bonuses, shifts, GOALS)
    assert collect_sorted_tuples(
        lines, "worker_id", "business_date", "lost_to", "kept"
    ) == [
        (1, aug(16), "lateness", 0),
        (1, aug(17), None, 55),
        (1, aug(18), None, 40),
        (1, aug(19), "speeding", 0),
        (1, aug(20), "collective_gate", 0),
        (1, aug(21), "lateness", 0),
        (2, aug(16), "severe_speeding", 0),
        (3, aug(16), "absence", 0),
    ]
    payouts = settlement.fortnight_payout(bonuses, shifts, table("tool_losses"), GOALS)
    assert collect_sorted_tuples(
        payouts, "worker_id", "attendance_loss", "gate_loss", "payout"
    ) == [
        (1, 300, 70, 95),
        (2, 0, 0, 0),
        (3, 40, 0, 0),
    ]


def test_reconcile_lists_corrections_for_settled_fortnights_without_modifying_payouts(
    spark, daily, tmp_path, warehouse
):
    sources = Sources.in_folder(
        spark, write_tables(tmp_path / "in", branch_plan=[STAFFING_PLAN])
    )
    settled = [bonus(1, 40, worker_id=worker) for worker in (1, 2, 3)]
    payouts = store_payouts(daily(settled), sources, warehouse, GOALS)
    updated = [
        settled[0],
        bonus(1, 55, worker_id=2),
        bonus(2, 70, worker_id=4),
        bonus(16, 40),
    ]
    corrections = reconcile_payouts(daily(updated), sources, warehouse, GOALS)
    assert collect_sorted_tuples(
        corrections, "worker_id", "paid", "due", "correction"
    ) == [
        (2, 40, 55, 15),
        (3, 40, 0, -40),
        (4, 0, 70, 70),
    ]
    assert collect_sorted_tuples(payouts.read(), "payout") == [(40,)] * 3


def test_close_rerun_overwrites_only_requested_fortnight(
    spark, daily, tmp_path, warehouse
):
    input_dir = write_tables(
        tmp_path / "in",
        branch_plan=[STAFFING_PLAN],
        shifts=[absent_shift(2), absent_shift(20)],
    )
    sources = Sources.in_folder(spark, input_dir)
    original = daily([bonus(1, 40), bonus(16, 55)])
    corrected = daily([bonus(1, 999), bonus(16, 0)])
    rerun_fortnights = [Fortnight.of(aug(16))]

    store_penalty_ledger(original, sources, warehouse)
    ledger = store_penalty_ledger(corrected, sources, warehouse, rerun_fortnights)
    assert collect_sorted_tuples(ledger.read(), "fortnight", "amount_lost") == [
        ("2025-08-Q1", 40)
    ]

    store_payouts(original, sources, warehouse, GOALS)
    payouts = store_payouts(
        corrected, sources, warehouse, GOALS, rerun_fortnights
    ).read()
    assert collect_sorted_tuples(payouts, "fortnight", "gross") == [
        ("2025-08-Q1", 40),
        ("2025-08-Q2", 0),
    ]
    assert dict(payouts.dtypes)["payout"] == "decimal(18,2)"
