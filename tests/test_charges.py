"""Tests for allocating payouts to the branches served."""

from decimal import Decimal

from crewtally import Sources
from crewtally.periods import Fortnight
from crewtally.plans.fortnight_close import store_charges
from tests.comparison import collect_sorted_tuples
from tests.samples import (
    STAFFING_PLAN,
    at,
    aug,
    night_shift,
    shift,
    ticket,
    tickets,
    write_tables,
)

FIRST, SECOND = "2025-08-Q1", "2025-08-Q2"


def make_payouts_df(spark, *rows):
    schema = "worker_id long, fortnight string, payout decimal(18,2)"
    return spark.createDataFrame(
        [(*key, Decimal(payout)) for *key, payout in rows], schema
    )


def test_allocates_cents_by_points_then_remainder_then_branch_name(
    spark, tmp_path, warehouse
):
    services = [
        ticket(1, branch=None),
        ticket(2, branch="north"),
        ticket(3, branch="West"),
    ]
    services += [
        ticket(4, branch="East", service_group=3),
        ticket(5, branch="Far", status=2),
    ]
    # Worker 2 has no points, and worker 3 is also rostered at an ineligible branch.
    services += [
        ticket(6, worker_id=2, branch=branch, service_group=3) for branch in "AB"
    ]
    services += [ticket(7, worker_id=3), ticket(8, 21, worker_id=3, branch="West")]
    shifts = [shift(worker_id=worker) for worker in (1, 2, 3, 3, 4)]
    shifts += [shift(21, worker_id=3), shift(21, worker_id=3, branch="Outside")]
    services.append(ticket(9, worker_id=4))
    input_dir = write_tables(
        tmp_path / "in", services=services, shifts=shifts, branch_plan=STAFFING_PLAN * 2
    )
    payouts = [
        (1, SECOND, "1.01"),
        (2, SECOND, "0.03"),
        (3, SECOND, "10"),
        (4, SECOND, "0"),
    ]

    charges = store_charges(
        make_payouts_df(spark, *payouts), Sources.in_folder(spark, input_dir), warehouse
    )
    result = charges.read().selectExpr(
        "worker_id", "served_branch", "points", "string(charge)"
    )
    assert set(collect_sorted_tuples(result)) == {
        (1, "East", 0, "0.00"),
        (1, "West", 1, "0.34"),
        (1, "north", 1, "0.34"),
        (1, None, 1, "0.33"),
        (2, "A", 0, "0.02"),
        (2, "B", 0, "0.01"),
        (3, "North", 2, "6.67"),
        (3, "West", 1, "3.33"),
    }


def test_store_charges_overwrites_only_requested_fortnight(spark, tmp_path, warehouse):
    overnight = ticket(
        1, opened_at=at(15, "23:00"), completed_at=at(16, "01:00"), branch="West"
    )
    services = [*tickets(3, day=2), overnight, *tickets(1)]
    shifts = [shift(2), night_shift(15), shift()]
    input_dir = write_tables(
        tmp_path / "in", services=services, shifts=shifts, branch_plan=STAFFING_PLAN
    )

    def write_charges(amount, fortnights=None):
        payouts = make_payouts_df(spark, (1, FIRST, amount), (1, SECOND, amount))
        return store_charges(
            payouts, Sources.in_folder(spark, input_dir), warehouse, fortnights
        )

    write_charges("40")
    charges = write_charges("80", [Fortnight.of(aug(1))]).read()
    expected = [(FIRST, "North", 60), (FIRST, "West", 20), (SECOND, "North", 40)]
    assert (
        collect_sorted_tuples(charges, "fortnight", "served_branch", "charge")
        == expected
    )
