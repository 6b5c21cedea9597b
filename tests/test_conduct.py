"""Boundary tests for speeding, attendance and branch metrics."""

import math

from crewtally.operators import attendance, branches
from crewtally.operators.speeding import compute_speed_flags
from tests.comparison import collect_sorted_tuples
from tests.samples import HOUR, at, aug, shift, ticket, trip


def test_speed_thresholds(table):
    speeds = [95.9, 96.0, 120.0, math.nan, None]
    trips = [
        trip(at(20, "12:00"), speed, worker) for worker, speed in enumerate(speeds)
    ]
    flags = compute_speed_flags(table("telemetry", *trips, trip(None, 130.0)))
    result = collect_sorted_tuples(flags, "worker_id", "speeding", "severe_speeding")
    assert result == [(0, 0, 0), (1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 0, 0)]


def test_clock_grace_period_counts_only_whole_minutes(table):
    shifts = table(
        "shifts",
        shift(1, login_s=8 * HOUR + 959, logout_s=17 * HOUR - 960),
        shift(2, login_s=8 * HOUR + 960, logout_s=17 * HOUR - 959),
        shift(3, login_s=None, end_s=None),
    )
    result = collect_sorted_tuples(
        attendance.clock_flags(shifts), "shift_date", "clock_late", "clock_early"
    )
    assert result == [(aug(1), 0, 1), (aug(2), 1, 0), (aug(3), 0, 0)]


def test_activity_flags_have_no_grace_period(table):
    services = table(
        "services",
        ticket(1, opened_at=at(1, "08:00:00"), completed_at=at(1, "17:00:00")),
        ticket(
            2, opened_at=at(2, "08:00:01"), completed_at=at(2, "16:59:59"), status=1
        ),
    )
    flags = attendance.compute_activity_flags(
        services, table("shifts", shift(1), shift(2), shift(3))
    )
    assert collect_sorted_tuples(flags) == [(1, aug(1), 0, 0), (1, aug(2), 1, 1)]


def test_incidents_require_workday_and_exact_status_match(table):
    shifts = table(
        "shifts",
        shift(1, login_status="Falta", logout_status="Antecipado"),
        shift(2, login_status="Atrasado", logout_status=None),
        shift(3, login_status="FALTA"),
        shift(4, login_status="Falta", day_type="Folga"),
    )
    result = collect_sorted_tuples(
        attendance.find_attendance_incidents(shifts), "shift_date", "absent", "late"
    )
    assert result == [(aug(1), True, True), (aug(2), False, True)]


def test_branch_metrics_at_sla_boundary_without_roster_join_fanout(table):
    services = table(
        "services",
        ticket(1, completed_at=at(20, "12:29:59")),
        ticket(2, completed_at=at(20, "12:30:00"), service_group=2),
        ticket(3, completed_at=at(20, "01:00"), opened_at=None),
        ticket(4, completed_at=at(20, "10:00")),
        ticket(5, completed_at=None),
        ticket(6, branch="NORTH"),
    )
    shifts = table("shifts", shift(), shift(), shift(worker_id=2, day_type="Folga"))
    assert collect_sorted_tuples(
        branches.compute_branch_day_metrics(services, shifts)
    ) == [
        ("NORTH", aug(20), 1, 1, 1.0, 0.0, 0),
        ("North", aug(20), 4, 3, 0.75, 0.25, 2),
    ]


def test_branch_eligibility(table):
    rows = [
        ("a", 4, None),
        ("a", 9, "M"),
        ("b", 3, "M"),
        ("c", 5, "Zorvan"),
        ("d", 5, "ZORVAN"),
    ]
    rows += [("e", None, "M"), (None, 5, "M")]
    columns = ("branch", "planned_staff", "regional_manager")
    branch_plan = table(
        "branch_plan", *(dict(zip(columns, row, strict=True)) for row in rows)
    )
    assert collect_sorted_tuples(branches.filter_eligible_branches(branch_plan)) == [
        ("a",),
        ("d",),
    ]
