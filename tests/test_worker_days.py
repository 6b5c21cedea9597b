"""Test worker-day points, counters and gross bonus against hand-calculated values."""

from decimal import Decimal

import pytest

from crewtally import Policy, SwapTier
from crewtally.operators.tickets import score_tickets
from crewtally.operators.worker_days import (
    price_worker_days,
    worker_day_bonus,
    build_worker_days,
)
from tests.comparison import collect_sorted_tuples
from tests.samples import at, aug, night_shift, shift, ticket

# label: ((vehicle, points, recovery points, cancelled recoveries, likely swaps, swaps), expected bonus)
PRICING_CASES = {
    "below target": (("MOTO", 4.5, 0.5, 0, 0, 0), "0.00"),
    "the target is inclusive and motos have no multiplier": (
        ("MOTO", 5.0, 0.0, 0, 0, 0),
        "40.00",
    ),
    "likely swaps count again for motos": (("MOTO", 4.0, 0.0, 0, 2, 0), "55.00"),
    "likely swaps do not for cars": (("CARRO", 5.5, 0.5, 0, 2, 0), "0.00"),
    "top tier": (("CARRO", 6.0, 0.0, 0, 0, 0), "100.00"),
    "half a point": (("CARRO", 6.5, 0.5, 0, 0, 0), "118.75"),
    "cancelled recoveries count again for cars": (
        ("CARRO", 5.0, 0.0, 1, 0, 1),
        "80.00",
    ),
    "a ratio of exactly 0.15": (("CARRO", 20.0, 0.0, 0, 0, 3), "500.00"),
    "shown as 0.15 but paid as less": (("CARRO", 27.0, 0.0, 0, 0, 4), "887.50"),
    "a ratio of exactly 0.30": (("CARRO", 10.0, 0.0, 0, 0, 3), "100.00"),
    "a zero divisor has no tier": (("CARRO", 6.0, 6.0, 0, 0, 0), "40.00"),
    "a negative divisor has the top tier": (("CARRO", 2.0, 0.0, 4, 0, 1), "100.00"),
}


@pytest.fixture(scope="module")
def totals(spark):
    return spark.createDataFrame(
        [(case, *values, 0) for case, (values, _) in PRICING_CASES.items()],
        "label string, vehicle string, points double, recovery_points double, "
        "cancelled_recoveries long, likely_swaps long, swaps long, support_pickups long",
    )


def test_gross_bonus_matches_expected_values(totals):
    actual = dict(
        collect_sorted_tuples(price_worker_days(totals), "label", "gross_bonus")
    )
    assert actual == {
        case: Decimal(bonus) for case, (_, bonus) in PRICING_CASES.items()
    }


def test_custom_rates_and_tiers_produce_exact_bonus_amounts(totals):
    tiers = (SwapTier(0.5, 1.1), SwapTier(0.1, 3))
    policy = Policy(
        car_target=5, target_bonus=10.1, extra_point_bonus=0.7, swap_tiers=tiers
    )
    actual = dict(
        collect_sorted_tuples(price_worker_days(totals, policy), "label", "gross_bonus")
    )
    assert actual["half a point"] == Decimal("33.45")
    assert actual["a ratio of exactly 0.30"] == Decimal("14.96")


def test_assigns_business_dates_to_eligible_tickets(table):
    services = table(
        "services",
        ticket(1, opened_at=at(16, "05:00"), completed_at=at(16, "09:59:59")),
        ticket(2, opened_at=at(16, "05:00"), completed_at=at(16, "10:00")),
        ticket(3, opened_at=at(16, "23:00"), completed_at=None),
        ticket(4, opened_at=at(16, "05:00"), completed_at=at(16, "09:00"), worker_id=2),
        ticket(5, day=17),
        ticket(6, day=16, status=2),
    )
    shifts = table("shifts", night_shift(16), shift(16, worker_id=2))
    actual = collect_sorted_tuples(
        score_tickets(services, shifts), "service_id", "business_date"
    )
    assert actual == [(1, aug(15)), (2, aug(16)), (3, aug(15)), (4, aug(16))]


def test_duplicate_rows_increase_points_but_not_counters(table):
    swap_ticket = ticket(1, swap_done=1)
    services = table("services", swap_ticket, swap_ticket, ticket(None, swap_done=1))
    worker_days = build_worker_days(services, table("shifts", shift(), shift()))
    assert collect_sorted_tuples(worker_days, "points", "swaps") == [(6.0, 1)]


def test_counts_distinct_ids_per_vehicle_and_car_takes_precedence(table):
    services = table(
        "services",
        *(
            ticket(1, swap_done=1, vehicle=vehicle)
            for vehicle in ("CARRO", "MOTO", None)
        ),
        ticket(2, worker_id=2, vehicle="Carro"),
    )
    worker_days = build_worker_days(
        services, table("shifts", shift(), shift(worker_id=2))
    )
    assert collect_sorted_tuples(worker_days, "worker_id", "vehicle", "swaps") == [
        (1, "CARRO", 3),
        (2, "MOTO", 0),
    ]


def test_duplicate_id_with_different_timestamps_counts_once_per_business_date(table):
    services = table(
        "services",
        ticket(1, swap_done=1, opened_at=at(20, "22:30"), completed_at=at(20, "23:30")),
        ticket(1, swap_done=1, opened_at=at(21, "00:30"), completed_at=at(21, "01:30")),
        ticket(1, swap_done=1, opened_at=at(21, "22:30"), completed_at=at(21, "23:30")),
    )
    worker_days = build_worker_days(
        services, table("shifts", night_shift(20), night_shift(21))
    )
    assert collect_sorted_tuples(worker_days, "business_date", "points", "swaps") == [
        (aug(20), 2, 1),
        (aug(21), 1, 1),
    ]


def test_average_duration_is_weighted_by_points_per_vehicle(table):
    services = table(
        "services",
        *(ticket(service_id) for service_id in range(3)),
        ticket(3, vehicle="CARRO", completed_at=at(20, "11:10")),
        ticket(4, vehicle="CARRO", completed_at=at(20, "11:30"), service_group=3),
        ticket(5, day=21, service_group=3),
    )
    worker_days = build_worker_days(
        services, table("shifts", shift(20), shift(21)), timed=True
    )
    assert collect_sorted_tuples(worker_days, "business_date", "total_min") == [
        (aug(20), 50.0),
        (aug(21), None),
    ]


def test_bonus_output_omits_excluded_workers(table):
    services = table("services", ticket(1), ticket(2, worker_id=2))
    shifts = table("shifts", shift(), shift(worker_id=2))
    bonus = worker_day_bonus(
        services, shifts, table("excluded_workers", {"worker_id": 1})
    )
    assert collect_sorted_tuples(bonus, "worker_id") == [(2,)]
