"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally import Sources
from crewtally.analytics.earnings import branch_leaderboard
from crewtally.analytics.pay_errors import unrostered_tickets
from crewtally.operators import daily as daily_module
from crewtally.operators.attendance import find_attendance_incidents
from crewtally.operators.charges import compute_served_points
from crewtally.operators.daily import daily_bonus
from crewtally.operators.feed import (
    get_accepted_changes,
    get_latest_changes,
    parse_messages,
)
from crewtally.operators.notifications import notification_events
from crewtally.operators.penalties import (
    compute_eligible_bonus,
    penalty_ledger,
    penalty_summary,
)
from crewtally.operators.settlement import fortnight_payout
from crewtally.operators.statements import daily_statement
from crewtally.operators.worker_days import (
    deduplicate_roster,
    join_to_roster,
    build_ticket_tallies,
    aggregate_worker_days,
    worker_day_durations,
)
from crewtally.queries.common import build_bonus_rows
from crewtally.queries.defaults import GOALS
from tests.comparison import collect_sorted_tuples
from tests.samples import at, aug, shift, ticket


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def sources(spark, data_dir, configure):
    """Return the sample tables with automatic broadcast joins disabled to simulate large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return Sources.in_folder(spark, data_dir / "sf0.01")


@pytest.fixture
def whole_plan(monkeypatch):
    """Disable materialization in the daily build so that every scan appears in the plan."""
    monkeypatch.setattr(daily_module, "materialize", lambda df: df)


def build_daily_bonus(sources, days=None):
    return daily_bonus(
        sources.services,
        sources.shifts,
        sources.telemetry,
        sources.excluded_workers,
        days=days,
    )


def test_notification_pipeline_avoids_broadcasts_single_partitions_and_python_udfs(
    sources, whole_plan
):
    daily = build_daily_bonus(sources)
    ledger = penalty_ledger(
        compute_eligible_bonus(daily, sources.branch_plan),
        find_attendance_incidents(sources.shifts),
    )
    statement = daily_statement(daily, sources.shifts, sources.employees)
    plan = get_executed_plan(notification_events(statement, penalty_summary(ledger)))
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|Arrow|Expand", plan
    )
    assert not re.search(r"hashpartitioning\(worker_id#\d+L, \d+\)", plan)


def test_single_date_build_pushes_down_date_filters(sources, whole_plan):
    plan = get_executed_plan(build_daily_bonus(sources, [aug(20)]))
    scans = re.findall(r"(services|telemetry)\.parquet.*PushedFilters: (.*)", plan)
    assert {name for name, _ in scans} == {"services", "telemetry"}
    assert all(
        re.search(r"GreaterThanOrEqual\(\w+_at,2025-08-20", filters)
        for _, filters in scans
    )
    roster_filters = re.findall(r"shifts\.parquet.*PushedFilters: (.*)", plan)
    assert roster_filters
    assert all(
        re.search(r"(In|EqualTo)\(shift_date", filters) for filters in roster_filters
    )


def test_full_build_scans_tickets_and_roster_twice(sources, monkeypatch):
    plans, materialize = [], daily_module.materialize
    monkeypatch.setattr(
        daily_module,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    plans.append(get_executed_plan(build_daily_bonus(sources)))
    scans = Counter(re.findall(r"FileScan.*/(\w+)\.parquet", "\n".join(plans)))
    assert scans == {"services": 2, "shifts": 2, "telemetry": 1, "excluded_workers": 2}


def test_ticket_ids_are_shuffled_once_for_bonuses_and_pruned_for_durations(sources):
    shuffles = re.findall(
        r"hashpartitioning\((.*)", get_executed_plan(build_bonus_rows(sources))
    )
    assert sum(bool(re.search(r"\b(service_)?id#", keys)) for keys in shuffles) == 1
    assert "service_id" not in get_executed_plan(
        worker_day_durations(sources.services, sources.shifts)
    )


def test_served_points_are_preaggregated_and_avoid_windows_and_broadcasts(sources):
    plan = get_executed_plan(
        compute_served_points(sources.services, sources.shifts, sources.branch_plan)
    )
    assert not re.search("Broadcast|Cartesian|SinglePartition|Window|service_id", plan)
    ticket_scan_stage = plan[: plan.index("services.parquet")].rpartition("Exchange")[2]
    assert "partial_sum" in ticket_scan_stage


def test_shared_login_rows_are_aggregated_before_worker_date_shuffle(table):
    day_vehicle_pairs = [
        (day, vehicle) for day in range(1, 21) for vehicle in ("MOTO", "CARRO", None)
    ]
    late_completions = [
        ticket(day, day, vehicle=v, completed_at=at(20, "12:00"))
        for day, v in day_vehicle_pairs
    ]
    roster = [
        shift(day, worker_name=f"contractor {n}")
        for day in range(1, 21)
        for n in range(100)
    ]
    tallies = build_ticket_tallies(table("services", *late_completions))
    shifts = table("shifts", *roster)
    totals = aggregate_worker_days(join_to_roster(tallies, deduplicate_roster(shifts)))
    assert [(row.points, row.vehicle) for row in totals.collect()] == [
        (60, "CARRO")
    ] * 100

    shuffle_pattern = (
        r"Exchange hashpartitioning\(worker_id#\d+L, business_date#\d+, \d+\).*\n(.*)"
    )
    shuffle_inputs = re.findall(shuffle_pattern, get_executed_plan(totals))
    assert shuffle_inputs
    aggregate_pattern = re.compile(
        r"HashAggregate\(keys=\[business_date.*worker_id#\d+L\]"
    )
    assert all(map(aggregate_pattern.search, shuffle_inputs))


def test_high_volume_login_is_aggregated_before_roster_join(spark, table):
    single_ticket = table("services", ticket(0, swap_done=1))
    services = single_ticket.withColumn(
        "service_id", F.explode(F.sequence(F.lit(1), F.lit(50_000)))
    )
    shifts = table(
        "shifts", *[shift(worker_name=f"contractor {n}") for n in range(200)] * 5
    )
    joined_rows = join_to_roster(
        build_ticket_tallies(services), deduplicate_roster(shifts)
    ).collect()
    assert [(row.swaps, row.copies) for row in joined_rows] == [(50_000, 5)] * 200


def test_ids_reloaded_with_new_completion_time_are_preaggregated_and_swaps_count_once(
    table,
):
    loads = [
        ticket(0, swap_done=1, completed_at=at(20, time)) for time in ("09:00", "12:00")
    ]
    ids = F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    services = table("services", *loads).withColumn("service_id", ids)
    shifts = table("shifts", *[shift(worker_name=f"contractor {n}") for n in range(50)])
    joined_df = join_to_roster(
        build_ticket_tallies(services), deduplicate_roster(shifts)
    )
    # Each of the two time slots has one row for its points and one for the markers of all its IDs.
    assert joined_df.count() == 2 * 2 * 50
    assert (
        collect_sorted_tuples(aggregate_worker_days(joined_df), "points", "swaps")
        == [(40_000, 20_000)] * 50
    )


def test_settlement_applies_window_group_limit_before_shuffle(sources):
    eligible = compute_eligible_bonus(
        build_daily_bonus(sources, [aug(20)]), sources.branch_plan
    )
    plan = get_executed_plan(
        fortnight_payout(eligible, sources.shifts, sources.tool_losses, GOALS)
    )
    assert (
        len(re.findall("WindowGroupLimit.*Partial", plan))
        == plan.count("Window [")
        == 1
    )


def test_skewed_partition_is_split_when_joining_tickets_to_an_aggregate(
    sources, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    is_hot_key = F.col("service_id") % 3 == 0
    services = sources.services.repartition(8).withColumns(
        {name: F.when(~is_hot_key, F.col(name)) for name in ("worker_id", "opened_at")}
    )
    unrostered_df = unrostered_tickets(services, sources.shifts)
    unrostered_df.collect()
    assert "skew=true" in get_executed_plan(unrostered_df)


def test_leaderboard_and_latest_changes_apply_window_group_limit_before_shuffle(
    sources,
):
    changes_plan = get_executed_plan(
        get_latest_changes(get_accepted_changes(parse_messages(sources.ticket_feed)))
    )
    assert re.search("WindowGroupLimit.*Partial", changes_plan)
    assert changes_plan.count("from_json(StructField(items") == 1
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(branch_leaderboard(build_bonus_rows(sources))),
    )
