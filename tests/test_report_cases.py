"""Tests for the operations, staffing and data quality reports, using hand-computed results."""

from datetime import datetime

from tests.samples import (
    HOUR,
    STAFFING_PLAN,
    at,
    aug,
    employee,
    night_shift,
    shift,
    ticket,
    tickets,
    trip,
)


def test_branch_snapshot_requires_four_distinct_rostered_workers(expect):
    south_shifts = [
        shift(worker_id=worker, branch="South") for worker in (5, 6, 7, 7, None)
    ]
    slow_recovery = ticket(2, service_group=2, completed_at=at(20, "12:30"))
    expect(
        "branch_snapshot",
        [("North", 4, 0.75, 0.25)],
        services=[
            *[ticket(1)] * 3,
            slow_recovery,
            ticket(3, worker_id=5, branch="South"),
        ],
        shifts=[*(shift(worker_id=worker) for worker in range(4)), *south_shifts],
    )


def test_reports_drivers_without_approved_licence(expect):
    statuses = [
        (1, "approved"),
        (1, "rejected"),
        (2, "rejected"),
        (2, "pending"),
        (3, "expired"),
    ]
    noon = at(20, "12:00")
    expect(
        "unapproved_drivers",
        [
            ("E2", 2, "pending", 1, noon),
            ("E3", 3, "refused", 1, noon),
            ("E4", 4, "not_sent", 2, noon),
        ],
        employees=[employee(f"E{n}", worker_key=str(n)) for n in range(1, 6)] * 2,
        submissions=[
            {"employee_id": f"E{n}", "status": s} for n, s in [*statuses, (4, None)]
        ],
        telemetry=[
            *[trip(noon, 50.0, worker) for worker in range(1, 5)] * 2,
            trip(at(19, "12:00"), None, 4),
            trip(None, 50.0, 5),
        ],
    )


def test_bunching_counts_days_at_target_and_one_point_below(expect):
    ticket_counts = {16: 3, 17: 4, 18: 5, 19: 5, 20: 6}
    expect(
        "target_bunching",
        [(1, 5, 1, 2, 2 / 3, None), (2, 1, 0, 0, None, 2 / 3)],
        services=[
            *(
                row
                for day, count in ticket_counts.items()
                for row in [ticket(None, day)] * count
            ),
            ticket(1, worker_id=2),
        ],
        shifts=[*map(shift, ticket_counts), shift(worker_id=2)],
    )


def test_streaks_span_days_off_and_ties_resolve_to_earliest(expect):
    ticket_counts = {1: 5, 4: 5, 5: 4, 6: 5, 7: 6}
    expect(
        "target_streaks",
        [(1, 5, 4, 2, aug(1), aug(4), 2), (2, 1, 0, 0, None, None, 0)],
        services=[
            *(
                row
                for day, count in ticket_counts.items()
                for row in tickets(count, day)
            ),
            ticket(1, worker_id=2),
        ],
        shifts=[
            *map(shift, ticket_counts),
            shift(7, worker_name=None),
            shift(worker_id=2),
        ],
    )


def test_rolling_sla_uses_window_of_seven_calendar_days(expect):
    expect(
        "branch_sla_rolling",
        [
            ("North", aug(1), 2, 1.0, None),
            ("North", aug(7), 3, 2 / 3, None),
            ("North", aug(8), 2, 0.0, 1.0),
            ("North", aug(15), 1, 1.0, 0.0),
        ],
        services=[
            *[ticket(1, 1)] * 2,
            ticket(2, 7, completed_at=at(7, "12:30")),
            ticket(3, 8, opened_at=None),
            ticket(4, 15),
            ticket(5, 15, branch=None),
        ],
    )


def test_backlog_deduplicates_reloaded_tickets_using_latest_completion(expect):
    expect(
        "hourly_ticket_backlog",
        [
            ("North", at(20, "11:00"), 2, 0, 2),
            ("North", at(20, "12:00"), 0, 1, 1),
            ("North", at(20, "14:00"), 0, 1, 0),
        ],
        services=[
            ticket(1),
            ticket(2),
            ticket(2, completed_at=at(20, "14:59")),
            ticket(None),
            ticket(3, completed_at=None),
        ],
    )


def test_percentiles_use_nearest_rank_method(expect):
    expect(
        "stage_duration_percentiles",
        [
            ("North", "accept", 9, 10, 10, 10),
            ("North", "travel", 9, 20, 20, 20),
            ("North", "on_site", 10, 30, 30, 90),
            ("North", "total", 10, 60, 60, 120),
        ],
        services=[
            *[ticket(1)] * 9,
            ticket(2, dispatched_at=None, completed_at=at(20, "13:00:59")),
            ticket(3, status=4),
        ],
    )


def test_swap_rates_count_distinct_closed_tickets(expect):
    expect(
        "service_type_swap_rates",
        [(5, 2, 1, 0.5, 2.0, True), (1, 2, 0, 0.0, 0.0, False)],
        services=[
            *(ticket(1, service_type=5, swap_done=swap) for swap in (0, 1, 1)),
            ticket(2, service_type=5, swap_done=None),
            *(ticket(status, status=status) for status in (2, 4, 5)),
            ticket(None, swap_done=1),
        ],
    )


def test_staffing_gaps_compare_both_minimum_headcount_rules(expect):
    expect(
        "staffing_gaps",
        [
            ("North", aug(20), 4, 3, 2, 1, 3, True),
            ("North", aug(21), 4, 5, 5, 5, 0, False),
            ("South", aug(20), None, 4, 4, 4, None, True),
        ],
        shifts=[
            *(shift(worker_id=worker) for worker in (1, 1, 2, None)),
            shift(worker_id=2, login_status="Falta"),
            shift(worker_id=3, day_type="Folga"),
            *(shift(21, worker_id=worker) for worker in range(5)),
            *(shift(worker_id=worker, branch="South") for worker in range(4)),
        ],
        branch_plan=[*STAFFING_PLAN, {"branch": "North", "planned_staff": 3}],
    )


def test_three_attendance_rules_can_disagree(expect):
    expect(
        "attendance_rule_agreement",
        [
            ("late", False, 1, 0, 1, 1),
            ("early", False, 0, 0, 1, 1),
            ("late", True, 0, 1, None, 1),
            ("early", True, 0, 0, None, 1),
        ],
        services=[ticket(1)],
        shifts=[
            *[shift(login_s=8 * HOUR + 959, login_status="Atrasado")] * 2,
            night_shift(21, login_s=22 * HOUR + 960, logout_s=None),
            shift(22, day_type="Folga"),
        ],
    )


def test_retention_uses_workdays_of_next_fortnight(expect):
    statuses = {1: "Falta", 2: "Falta", 3: "Atrasado", 4: None}
    expect(
        "forfeit_retention",
        [
            ("2025-08-Q1", "Falta", 2, 1, 1, 0.5),
            ("2025-08-Q1", "Atraso", 1, 1, 0, 1.0),
            ("2025-08-Q1", "none", 1, 0, 0, 0.0),
        ],
        services=[
            row for worker in statuses for row in tickets(5, 15, worker_id=worker)
        ],
        shifts=[
            *(
                shift(15, worker_id=w, login_status=status)
                for w, status in statuses.items()
            ),
            *[shift(16, logout_status="Antecipado")] * 2,
            shift(16, worker_id=2, day_type="Folga"),
            shift(31, worker_id=3, branch="South"),
        ],
        branch_plan=STAFFING_PLAN,
    )


def test_lag_coverage_uses_latest_load_per_worker_day(expect):
    loads = [(1, at(20, "23:59")), (2, at(20, "13:00")), (2, at(21, "00:00"))]
    loads.append((None, at(30, "00:00")))
    expect(
        "reporting_lag_coverage",
        [("2025-08-Q2", 1, 1, 0.5), ("2025-08-Q2", 2, 1, 1.0)],
        services=[
            ticket(1, worker_id=worker, loaded_at=loaded_at)
            for worker, loaded_at in loads
        ],
        shifts=[shift(), shift(), shift(worker_id=2)],
    )


def test_staff_key_repairs_require_matching_rostered_worker(expect):
    keys = ["1", "01", "01", "1.0", "1 ", "1.5", "02", "", None]
    expect(
        "staff_key_repairs",
        [("E1", key, 1, aug(20)) for key in ("01", "1.0", "1 ")],
        employees=[
            *(employee(worker_key=k) for k in keys),
            employee("E2", terminated=True),
        ],
        shifts=[shift(19), shift()],
    )


def test_branch_name_repairs_normalise_case_and_trim_spaces(expect):
    branches = ["North", "NORTH", "NORTH", "North ", "Norht", None]
    expect(
        "branch_name_repairs",
        [("NORTH", "North", 3, 2 / 3), ("North ", "North", 1, 1.0)],
        services=[
            *(ticket(1, branch=branch) for branch in branches),
            ticket(2, branch="NORTH", completed_at=at(20, "12:30")),
        ],
        branch_plan=STAFFING_PLAN * 2,
    )


def test_utilisation_merges_overlaps_and_clips_idle_time_to_duty_periods(expect):
    def make_ticket(start, end, worker_id=1):
        return ticket(1, worker_id=worker_id, dispatched_at=start, completed_at=end)

    expect(
        "shift_utilisation",
        [
            (1, aug(20), 12 * HOUR, 3 * HOUR, 0.25, 5 * HOUR),
            (2, aug(20), 8 * HOUR, 2 * HOUR, 0.25, 6 * HOUR),
            (2, aug(25), 9 * HOUR, 9 * HOUR, 1.0, 0),
            (3, aug(20), 9 * HOUR, 0, 0.0, 9 * HOUR),
        ],
        services=[
            make_ticket(at(18, "07:00"), at(20, "09:00:00.900")),
            *[make_ticket(at(20, "11:00"), at(20, "12:30"))] * 2,
            make_ticket(at(20, "12:00"), at(20, "13:00")),
            make_ticket(at(20, "15:00"), None),
            make_ticket(at(21, "04:00"), datetime(9999, 12, 31), worker_id=2),
            make_ticket(at(20, "12:00"), at(20, "11:00"), worker_id=3),
        ],
        shifts=[
            *(
                shift(start_s=a * HOUR, end_s=b * HOUR)
                for a, b in ((8, 17), (17, 18), (20, 22))
            ),
            night_shift(worker_id=2),
            shift(25, worker_id=2),
            *[shift(worker_id=3)] * 2,
            shift(21, end_s=8 * HOUR),
        ],
    )
