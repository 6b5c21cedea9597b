"""Edge-case tests for the reports, plus tests for reports with no exact SQL equivalent."""

import math
from collections import Counter
from decimal import Decimal

import pytest

from crewtally.analytics import audit, driving, pay_errors, what_if
from crewtally.operators import documents
from crewtally.plans.branch_history import BranchHistory
from crewtally.queries import operations
from tests.comparison import connect_duckdb, collect_sorted_tuples
from tests.samples import at, aug, night_shift, shift, ticket, trip


def test_adjacent_visits_do_not_overlap(table, many_partitions):
    intervals = {1: ("10:00", "11:00"), 2: ("11:00", "12:00"), 3: ("11:00", "12:00")}
    visits = [
        ticket(service_id, arrived_at=at(20, start), completed_at=at(20, end))
        for service_id, (start, end) in intervals.items()
    ]
    multi_day_visit = ticket(
        4, arrived_at=at(18, "10:00"), completed_at=at(20, "10:30")
    )
    services = table("services", *visits, *visits, multi_day_visit, ticket(5, day=1))
    result = audit.overlapping_visits(services)
    assert collect_sorted_tuples(result, "service_id", "overlap_count") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_trip_matches_latest_dispatch_with_unbounded_lookback(table, many_partitions):
    dispatches = {
        9: at(2, "09:00"),
        8: at(2, "10:00"),
        7: at(2, "10:00"),
        6: at(9, "08:00"),
    }
    services = table(
        "services", *(ticket(n, dispatched_at=time) for n, time in dispatches.items())
    )
    times = [at(1, "12:00"), at(5, "10:00:59"), at(9, "08:00")]
    telemetry = table("telemetry", *(trip(time, 99.0) for time in times))
    result = driving.speeding_trip_tickets(telemetry, services)
    assert collect_sorted_tuples(
        result, "started_at", "service_id", "minutes_since_dispatch"
    ) == [
        (times[0], None, None),
        (times[1], 7, 3 * 24 * 60),
        (times[2], 6, 0),
    ]


def test_night_shift_covers_next_morning_with_exclusive_end(table):
    shifts = table("shifts", night_shift(20))
    times = [at(21, "05:59:59.5"), at(21, "06:00")]
    trips = table("telemetry", *(trip(time, 96.0) for time in times))
    assert collect_sorted_tuples(driving.off_shift_trips(trips, shifts)) == [
        (1, aug(21), 2, 1, 1)
    ]
    services = table(
        "services", *(ticket(n, opened_at=time) for n, time in enumerate(times))
    )
    reasons = collect_sorted_tuples(
        pay_errors.unrostered_tickets(services, shifts), "service_id", "reason"
    )
    assert reasons == [(0, "night_spillover"), (1, "no_roster")]


@pytest.mark.parametrize(
    ("amounts", "cap"),
    [([100], 90), ([40, 40, 120], 100), (["47.50"] * 3, 42), (["0.50"], 0)],
)
def test_bonus_cap_can_use_entire_budget(spark, amounts, cap):
    rows = [("North", aug(1), Decimal(amount)) for amount in amounts]
    schema = "branch string, business_date date, gross_bonus decimal(18,2)"
    bonus = spark.createDataFrame(rows, schema)
    assert collect_sorted_tuples(what_if.budget_bonus_cap(bonus), "daily_cap") == [
        (cap,)
    ]


def test_document_submission_rate_and_status_breakdown(table):
    statuses = ["pending"] * 10 + ["approved"] * 60 + ["rejected"] * 20 + [None] * 110
    submissions = table("submissions", *({"status": status} for status in statuses))
    assert collect_sorted_tuples(documents.compute_submission_rate(submissions)) == [
        (scope, None, 90, 110, 0.45) for scope in ("all", "branch")
    ]
    breakdown = (
        documents.compute_status_breakdown(submissions)
        .filter("scope = 'all'")
        .collect()
    )
    percents = {
        row.status: f"{row.share:.0%} from {row.share_before:.0%}" for row in breakdown
    }
    assert percents == {
        "pending": "11% from 0%",
        "approved": "67% from 11%",
        "rejected": "22% from 78%",
    }
    assert collect_sorted_tuples(
        documents.compute_submission_rate(table("submissions"))
    ) == [("all", None, 0, 0, None)]


def test_branch_history_merge_splits_interval_on_late_row_and_is_idempotent(
    spark, table, warehouse
):
    initial_batch = table("shifts", shift(1), shift(2), shift(6), shift(9))
    late_batch = table("shifts", shift(4, branch="South"), shift(9, branch="East"))
    for batch, num_shards in ((initial_batch, 4), (late_batch, 16), (initial_batch, 2)):
        BranchHistory(spark, warehouse, num_shards).merge(batch)
    assert collect_sorted_tuples(BranchHistory(spark, warehouse).read()) == [
        (1, aug(1), aug(3), "North", 2),
        (1, aug(4), aug(5), "South", 1),
        (1, aug(6), aug(8), "North", 1),
        (1, aug(9), None, "East", 1),
    ]


def test_audit_sample_is_exactly_sized_deterministic_and_unbiased(
    spark, many_partitions
):
    bonus = spark.range(20_012).selectExpr(
        "date_add(DATE '2025-08-01', int(id % 15)) AS business_date",
        "'Diurno' AS shift_kind",
        "CASE WHEN id = 0 THEN 'one' WHEN id <= 11 THEN 'eleven' END AS branch",
        "string(NULL) AS worker_name",
        "id AS worker_id",
        "id + 1 AS gross_bonus",
    )
    sample = audit.bonus_audit_sample(bonus).collect()
    sample_sizes = Counter((row.branch, row.stratum_rows, row.weight) for row in sample)
    assert sample_sizes == {
        ("one", 1, 1.0): 1,
        ("eleven", 11, 5.5): 2,
        (None, 20_000, 10.0): 2000,
    }
    estimate = sum(row.weight * row.gross_bonus for row in sample)
    assert math.isclose(estimate, 20_012 * 20_013 / 2, rel_tol=0.05)

    assert set(audit.bonus_audit_sample(bonus.repartition(3)).collect()) == set(sample)
    assert (
        len(set(audit.bonus_audit_sample(bonus, seed=1).collect()) & set(sample)) < 300
    )


def test_approx_distinct_activity_is_within_tolerance(spark, rough_dir):
    exact_counts_sql = """
        SELECT strftime(day, '%Y-%m') || if(day(day) <= 15, '-Q1', '-Q2') AS fortnight, branch, day,
               count(*), count(DISTINCT service_id), count(DISTINCT worker_id)
        FROM (SELECT *, completed_at::DATE AS day FROM services)
        WHERE branch IS NOT NULL AND day IS NOT NULL
        GROUP BY fortnight, ROLLUP (branch, day)
    """
    with connect_duckdb(rough_dir) as connection:
        expected = {
            row[:3]: row[3:] for row in connection.sql(exact_counts_sql).fetchall()
        }
    estimates = operations.approx_distinct_activity(spark, rough_dir).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        ticket_rows, tickets, workers = expected[
            row.fortnight, row.branch, row.service_date
        ]
        assert row.level == (
            "day" if row.service_date else "branch" if row.branch else "fortnight"
        )
        assert row.ticket_rows == ticket_rows
        assert (row.tickets, row.workers) == pytest.approx(
            (tickets, workers), rel=0.05, abs=1
        )
