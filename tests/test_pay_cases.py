"""Tests for the pay reports against hand-calculated results.

Motorcycle workers earn 40 for five points and 15 per additional point. Car workers earn 40 for
six points, multiplied by 2.5 if there are no swaps.
"""

import json
import math
from datetime import date, datetime

from tests.samples import (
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

Q1, Q2 = "2025-08-Q1", "2025-08-Q2"


def night_tickets(count: int, day: int, hour: str, **changes) -> list[dict]:
    times = {"opened_at": at(day, f"{hour}:00"), "completed_at": at(day, f"{hour}:30")}
    return tickets(count, day, int(hour), **times, **changes)


def car_tickets(count: int, swaps: int, day: int = 20, **changes) -> list[dict]:
    rows = tickets(count, day, vehicle="CARRO", **changes)
    return [{**row, "swap_done": int(index < swaps)} for index, row in enumerate(rows)]


def fully_staffed_shifts(*days: int) -> list[dict]:
    return [shift(day, worker_id=worker) for day in days for worker in range(4)]


def test_shift_is_overpaid_under_two_names_and_underpaid_when_split_across_branches(
    expect,
):
    expect(
        "double_paid_shifts",
        [
            (1, aug(20), "Noturno", 2, "branch", 80.0, 115.0, -35.0),
            (2, aug(20), "Diurno", 2, "name", 80.0, 40.0, 40.0),
        ],
        services=[
            *night_tickets(5, 20, "23"),
            *night_tickets(5, 21, "02"),
            *tickets(5, worker_id=2),
            *tickets(5, worker_id=3),
        ],
        shifts=[
            night_shift(20),
            night_shift(21, branch="South"),
            shift(worker_id=2),
            shift(worker_id=2, worker_name=None),
            *[shift(worker_id=3)] * 2,
        ],
    )


def test_night_spillover_ticket_counts_once_for_an_active_shift(expect):
    shift_ending_at_2am = {**night_shift(), "end_s": 7_200}
    expect(
        "night_spillover_backpay",
        [(2, aug(20), 2.0, 0.0, 5.0, 40.0, 40.0)],
        services=[
            *night_tickets(3, 21, "05"),
            *night_tickets(2, 20, "23", worker_id=2),
            *night_tickets(3, 21, "05", worker_id=2),
            *night_tickets(1, 21, "06", worker_id=2),
            ticket(1, worker_id=2, opened_at=None),
        ],
        shifts=[
            night_shift(),
            night_shift(),
            shift_ending_at_2am,
            night_shift(worker_id=2),
        ],
    )


def test_each_fortnight_is_corrected_against_its_own_settlement_date(expect):
    def make_recovery_tickets(count, day, first_id=0, **changes):
        return tickets(count, day, first_id, service_group=2, **changes)

    slow_ticket_fields = {
        "worker_id": None,
        "opened_at": at(20, "08:00"),
        "loaded_at": datetime(2025, 9, 2),
    }
    expect(
        "payout_corrections",
        [(1, Q1, 55.0, 85.0, 30.0), (1, Q2, 55.0, 0.0, -55.0)],
        services=[
            *make_recovery_tickets(6, 10, loaded_at=at(16, "23:59")),
            *make_recovery_tickets(1, 10, 50, loaded_at=at(17, "00:00")) * 2,
            *make_recovery_tickets(6, 20, loaded_at=datetime(2025, 9, 1, 23)),
            *make_recovery_tickets(1, 20, 50, **slow_ticket_fields),
        ],
        shifts=fully_staffed_shifts(10, 20),
        branch_plan=STAFFING_PLAN,
    )


def test_backpay_applies_only_to_implausible_speed_readings(expect):
    speeds = [(10, 250.0), (20, 250.1), (20, 250.1), (20, None), (20, 60.0)]
    expect(
        "faulty_speed_backpay",
        [(1, Q2, 0.0, 55.0, 55.0)],
        services=[*tickets(5, 10, service_group=2), *tickets(6, service_group=2)],
        shifts=fully_staffed_shifts(10, 20),
        telemetry=[trip(at(day, "11:20"), speed) for day, speed in speeds],
        branch_plan=STAFFING_PLAN,
    )


def test_ticket_reassignment_updates_both_workers_bonuses(expect):
    def make_message(feed_seq, service_id, **fields):
        payload = json.dumps(ticket(service_id, **fields), default=str)
        version = {"feed_seq": feed_seq, "changed_at": at(21, "09:00")}
        return {**version, "service_id": service_id, "payload": payload}

    reassignments = [make_message(feed_seq, 2000, worker_id=2) for feed_seq in (1, 2)]
    expect(
        "feed_bonus_changes",
        [
            (1, aug(20), 5.0, 4.0, 40.0, 0.0, -40.0),
            (2, aug(20), 4.0, 5.0, 0.0, 40.0, 40.0),
        ],
        services=[*tickets(5), *tickets(4, first_id=50, worker_id=2)],
        shifts=fully_staffed_shifts(20),
        ticket_feed=[
            *reassignments,
            make_message(3, None),
            make_message(4, 2001, opened_at=None),
        ],
    )


def test_overpayment_counts_duplicates_but_not_rows_that_only_share_an_id(expect):
    expect(
        "duplicate_overpayment",
        [
            (1, aug(20), 5.0, 4.0, 40.0, 0.0, 40.0),
            (2, aug(20), 10.0, 5.0, 115.0, 40.0, 75.0),
        ],
        services=[
            *tickets(3),
            *(ticket(None, loaded_at=at(day, "13:00")) for day in (20, 21)),
            *tickets(5, worker_id=2),
            *(
                ticket(1, worker_id=3, service_type=service_type)
                for service_type in range(10, 15)
            ),
        ],
        shifts=[*fully_staffed_shifts(20), shift(worker_id=2)],
    )


def test_late_arriving_tickets_can_raise_bonus_and_late_swaps_can_lower_it(expect):
    late_load = {"loaded_at": at(22, "00:00")}
    expect(
        "bonus_restatements",
        [(1, aug(20), 0.0, 40.0, 40.0), (2, aug(20), 100.0, 70.0, -30.0)],
        services=[
            *tickets(3),
            *[ticket(None, **late_load)] * 2,
            *car_tickets(6, swaps=0, worker_id=2),
            *car_tickets(
                2, swaps=2, first_id=50, worker_id=2, pickup_done=1, **late_load
            ),
            *tickets(5, worker_id=3, loaded_at=at(21, "23:59")),
        ],
        shifts=fully_staffed_shifts(20),
    )


def test_severe_speeding_forfeits_the_fortnight_only_on_a_day_with_a_bonus_row(expect):
    speeds = [(15, 119.9), (14, 200.0), (20, 120.0), (20, 120.0), (16, None)]
    expect(
        "severe_speed_forfeits",
        [(1, Q2, 1, aug(20), 95.0)],
        services=[*tickets(5, 15), *tickets(6, 16), *tickets(5)],
        shifts=fully_staffed_shifts(15, 16, 20),
        telemetry=[trip(at(day, "11:20"), speed) for day, speed in speeds],
        branch_plan=STAFFING_PLAN,
    )


def test_earners_without_an_active_field_record_are_listed_with_the_reason(expect):
    expect(
        "unnotified_earners",
        [
            (0, "no_record", 2, aug(20), 95.0),
            (2, "not_active", 1, aug(20), 40.0),
            (3, "wrong_role", 1, aug(20), 40.0),
        ],
        services=[
            *(row for worker in range(4) for row in tickets(5, worker_id=worker)),
            *tickets(6, 19, worker_id=0),
            *tickets(4, 21, worker_id=0),
        ],
        shifts=fully_staffed_shifts(19, 20, 21),
        employees=[
            employee(worker_key="00"),
            employee(),
            *[employee(worker_key="2", terminated=None)] * 2,
            employee(worker_key="3", role=None),
        ],
    )


def test_cost_rollup_counts_distinct_workers_at_each_level(expect):
    expect(
        "bonus_cost_rollup",
        [
            ("vehicle", Q1, "North", "MOTO", 1, 1, 5.0, 40.0, 8.0),
            ("vehicle", Q2, "North", "MOTO", 1, 1, 10.0, 115.0, 11.5),
            ("vehicle", Q2, None, "MOTO", 1, 0, 0.0, 0.0, None),
            ("branch", Q1, "North", None, 1, 1, 5.0, 40.0, 8.0),
            ("branch", Q2, "North", None, 1, 1, 10.0, 115.0, 11.5),
            ("branch", Q2, None, None, 1, 0, 0.0, 0.0, None),
            ("fortnight", Q1, None, None, 1, 1, 5.0, 40.0, 8.0),
            ("fortnight", Q2, None, None, 2, 1, 10.0, 115.0, 11.5),
            ("all", None, None, None, 2, 1, 15.0, 155.0, 155 / 15),
        ],
        services=[
            *tickets(5, 15),
            *tickets(5, 16) * 2,
            ticket(1, worker_id=2, service_group=3),
        ],
        shifts=[shift(15), shift(16), shift(worker_id=2, branch=None)],
    )


def test_stated_speed_rule_is_stricter_than_applied_rule(expect):
    speeds = [
        (16, 96.0),
        (17, 95.9),
        (18, 90.0),
        (19, 130.0),
        (20, math.nan),
        (20, None),
    ] * 2
    expect(
        "speed_rule_gap",
        [(Q2, "CARRO", 3, 1, 2, 100.0, 200.0), (Q2, "MOTO", 2, 0, 1, 0.0, 40.0)],
        services=[
            *(row for day in (16, 17, 18) for row in car_tickets(6, swaps=0, day=day)),
            *tickets(5, 19),
            *tickets(5),
        ],
        shifts=fully_staffed_shifts(16, 17, 18, 19, 20),
        telemetry=[trip(at(day, "11:20"), speed) for day, speed in speeds],
    )


def test_swap_tiers_recalculate_car_bonuses_with_exclusive_bounds(expect):
    # Ten points are worth 100 before the multiplier. The swap ratios are 0.1, 0.3 and 0.4.
    car_rows = [
        row
        for day, swaps in ((16, 1), (17, 3), (18, 4))
        for row in car_tickets(10, swaps, day)
    ]
    expect(
        "swap_tier_comparison",
        [
            ("current", Q2, 490.0, 0.0, 0, 0),
            ("four_tiers", Q2, 540.0, 50.0, 1, 1),
            ("flat", Q2, 340.0, -150.0, 1, 1),
        ],
        services=[*car_rows, *[ticket(None, swap_done=None)] * 5],
        shifts=fully_staffed_shifts(16, 17, 18, 20),
    )


def test_target_comparison_counts_workers_who_gain_or_lose_pay(expect):
    expect(
        "target_comparison",
        [
            ("easier", Q2, 232.5, 92.5, 3, 3, 0),
            ("harder", Q2, 0.0, -140.0, 0, 0, 2),
            ("one_target", Q2, 100.0, -40.0, 1, 0, 1),
            ("smoother", Q2, 70.0, -70.0, 2, 0, 2),
        ],
        services=[
            *tickets(5),
            *[ticket(None, worker_id=2)] * 4,
            *car_tickets(6, 0, worker_id=3),
        ],
        shifts=fully_staffed_shifts(20),
    )


def test_date_filtered_build_handles_ticket_opened_weeks_before_completion(expect):
    opened_at = datetime(2025, 6, 2, 11)
    expect(
        "branch_snapshot",
        [("North", 4, 0.0, 0.0)],
        services=[ticket(1, opened_at=opened_at)],
        shifts=[shift(shift_date=date(2025, 6, 2)), *fully_staffed_shifts(20)],
    )
