"""Test that larger inputs increase the number of aggregation tasks rather than their size."""

import re
import shutil
from collections.abc import Callable

import pytest

from crewtally import Sources, codes
from crewtally.queries import sql
from crewtally.queries.index import QUERIES
from crewtally.skewsafe import sizing
from crewtally.skewsafe.joins import lookup_join_by_id
from tests.comparison import assert_matches_sql, collect_sorted_tuples
from tests.samples import at, aug, shift, ticket, tickets, write_tables
from tests.shuffles import get_planned_shuffles

BONUS_KEY_PATTERN = r"business_date#\d+, shift_kind#.*worker_id#\d+L"
WORKER_DAY_KEY_PATTERN = r"worker_id#\d+L, business_date#\d+"


@pytest.fixture
def expect_more_tasks(spark, tmp_path, monkeypatch) -> Callable[..., None]:
    """Check a query's rows, and that doubling the input doubles its keyed shuffles' partitions."""

    def check(
        query: str, key_patterns: list[str], expected: list[tuple], **tables: list[dict]
    ) -> None:
        def get_partition_counts() -> list[int]:
            shuffles = "\n".join(
                partitioning
                for _, partitioning in get_planned_shuffles(
                    QUERIES[query](spark, input_dir)
                )
            )
            return [
                int(re.search(rf"partitioning\({pattern}, (\d+)\)", shuffles)[1])
                for pattern in key_patterns
            ]

        input_dir = write_tables(tmp_path, **tables)
        input_bytes = (tmp_path / "services.parquet/0.parquet").stat().st_size
        cores = spark.sparkContext.defaultParallelism
        monkeypatch.setattr(sizing, "INPUT_BYTES_PER_TASK", input_bytes // (cores + 1))
        assert collect_sorted_tuples(QUERIES[query](spark, input_dir)) == expected

        counts_before = get_partition_counts()
        for file in list(tmp_path.glob("*.parquet/0.parquet")):
            shutil.copy(file, file.with_stem("1"))
        assert get_partition_counts() == pytest.approx(
            [2 * count for count in counts_before], abs=1
        )

    return check


def test_bonus_restatements_task_count_scales_with_input(expect_more_tasks):
    expect_more_tasks(
        "bonus_restatements",
        [BONUS_KEY_PATTERN, WORKER_DAY_KEY_PATTERN],
        [(1, aug(20), 40, 55, 15)],
        services=[*tickets(5), *tickets(1, first_id=50, loaded_at=at(22, "00:00"))],
        shifts=[shift()],
    )


def test_duplicate_overpayment_task_count_scales_with_input(expect_more_tasks):
    ticket_key_pattern, roster_key_pattern = (
        r"service_id#.*completed_at#\d+",
        r"worker_id#\d+L, shift_date#\d+",
    )
    expect_more_tasks(
        "duplicate_overpayment",
        [
            BONUS_KEY_PATTERN,
            WORKER_DAY_KEY_PATTERN,
            ticket_key_pattern,
            roster_key_pattern,
        ],
        [(1, aug(20), 12, 5, 145, 40, 105)],
        services=[*tickets(5), *tickets(1)],
        shifts=[shift()] * 2,
    )


def test_feed_bonus_changes_task_count_scales_with_input(expect_more_tasks):
    # Synthetic feed message that reopens one of the five tickets.
    payload = '{"opened_at": "2025-08-20 11:00:00", "worker_id": 1, "status": 1}'
    change = {
        "feed_seq": 1,
        "service_id": 2000,
        "changed_at": at(21, "12:00"),
        "payload": payload,
    }
    expect_more_tasks(
        "feed_bonus_changes",
        [BONUS_KEY_PATTERN, WORKER_DAY_KEY_PATTERN],
        [(1, aug(20), 5, 4, 40, 0, -40)],
        services=tickets(5),
        shifts=[shift()],
        ticket_feed=[change],
    )


def test_double_paid_shifts_task_count_scales_with_input(expect_more_tasks):
    expect_more_tasks(
        "double_paid_shifts",
        [BONUS_KEY_PATTERN, WORKER_DAY_KEY_PATTERN],
        [(1, aug(20), codes.DAY_SHIFT, 2, "branch", 80, 40, 40)],
        services=tickets(5),
        shifts=[shift(), shift(branch="South")],
    )


@pytest.mark.parametrize(
    ("query", "left_to_spark"),
    [
        ("feed_bonus_changes", []),
        ("bonus_restatements", []),
        ("worker_day_bonus", [WORKER_DAY_KEY_PATTERN]),
    ],
)
def test_ticket_and_roster_shuffles_scale_with_large_input(
    spark, tmp_path, monkeypatch, query, left_to_spark
):
    input_dir = write_tables(tmp_path, services=tickets(5), shifts=[shift()])

    def get_partition_counts(file_size: int) -> list[tuple[str, int]]:
        monkeypatch.setattr(sizing, "file_size", lambda *_: file_size)
        shuffles = get_planned_shuffles(QUERIES[query](spark, input_dir))
        return [
            (partitioning, int(re.search(r"(\d+)\), [A-Z_]+,", partitioning)[1]))
            for _, partitioning in shuffles
        ]

    pairs = list(
        zip(get_partition_counts(2**30), get_partition_counts(2**31), strict=True)
    )
    unscaled_shuffles = [
        partitioning
        for (partitioning, before), (_, after) in pairs
        if after != 2 * before
    ]
    assert len(pairs) > len(unscaled_shuffles) == len(left_to_spark)
    assert all(map(re.search, left_to_spark, unscaled_shuffles))


@pytest.mark.parametrize(
    "query",
    [
        "feed_bonus_changes",
        "double_paid_shifts",
        "worker_day_totals",
        "worker_day_durations",
    ],
)
def test_large_input_plan_matches_reference_sql(spark, dense_dir, monkeypatch, query):
    input_bytes = sizing.estimate_input_bytes(
        Sources.in_folder(spark, dense_dir).services
    )
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing, "INPUT_BYTES_PER_LIGHT_TASK", input_bytes // (cores + 1)
    )
    assert sizing.is_large_input(spark, input_bytes)
    assert_matches_sql(
        QUERIES[query](spark, dense_dir), sql.statement(query), dense_dir
    )


@pytest.mark.parametrize("tasks_per_core", [0, 2])
def test_lookup_join_by_id_preserves_duplicates_and_null_keys(
    spark, table, tasks_per_core
):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    df = table("services", *map(ticket, [1, 1, 2, None, None])).select(
        "worker_id", "service_id"
    )
    lookup_df = table("services", ticket(1), ticket(3)).selectExpr(
        "service_id", "'seen' AS note"
    )
    joined_df = lookup_join_by_id(
        df, lookup_df, "service_id", num_tasks * sizing.INPUT_BYTES_PER_LIGHT_TASK
    )
    assert joined_df.columns == ["worker_id", "service_id", "note"]
    assert collect_sorted_tuples(joined_df) == [
        *[(1, 1, "seen")] * 2,
        (1, 2, None),
        *[(1, None, None)] * 2,
    ]
