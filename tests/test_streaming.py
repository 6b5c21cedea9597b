"""Test that streams converge to the batch result regardless of row order, batching or crashes."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from crewtally import Sources
from crewtally.queries import sql, streams
from crewtally.sources.schemas import SCHEMAS
from crewtally.sources.table import Table
from crewtally.streaming.driving import (
    DrivingSessionStream,
    SpeedFlagStream,
    SpeedingAlertStream,
)
from crewtally.streaming.earnings import AttendanceStream, WorkerBonusStream
from crewtally.streaming.tickets import (
    BranchSlaStream,
    TicketDedupStream,
    TicketStateStream,
)
from tests.comparison import assert_matches_sql, collect_sorted_tuples
from tests.faults import stop_at
from tests.samples import at, read_rows, shift, ticket, trip, write_tables

# Each case is (query, job class, streamed tables, reference SQL name for the final result).
STREAM_CASES = [
    (streams.stream_speed_flags, SpeedFlagStream, ["telemetry"], "daily_top_speeds"),
    (
        streams.stream_driving_sessions,
        DrivingSessionStream,
        ["telemetry"],
        "driving_sessions",
    ),
    (
        streams.stream_speeding_en_route,
        SpeedingAlertStream,
        ["telemetry", "services"],
        "speeding_en_route",
    ),
    (streams.stream_branch_sla, BranchSlaStream, ["services"], "sliding_branch_sla"),
    (streams.stream_ticket_dedup, TicketDedupStream, ["services"], "distinct_tickets"),
    (streams.stream_ticket_state, TicketStateStream, ["ticket_feed"], "ticket_state"),
    (
        streams.stream_worker_day_bonus,
        WorkerBonusStream,
        ["services"],
        "worker_day_bonus",
    ),
    (
        streams.stream_attendance_standing,
        AttendanceStream,
        ["shifts"],
        "attendance_standing",
    ),
]


@pytest.fixture(scope="module")
def all_rows(dense_dir):
    return {name: read_rows(dense_dir, name) for name in SCHEMAS}


@pytest.mark.parametrize(
    ("query", "job", "streamed", "result"),
    STREAM_CASES,
    ids=[case[-1] for case in STREAM_CASES],
)
def test_stream_matches_batch_result_with_out_of_order_rows_and_replays(
    spark, all_rows, tmp_path, warehouse, query, job, streamed, result
):
    input_dir, rng = tmp_path / "in", random.Random(1)
    shuffled_rows = {
        name: rng.sample(all_rows[name], len(all_rows[name])) for name in streamed
    }

    def run():
        return query(spark, str(input_dir), warehouse=warehouse)

    write_tables(
        input_dir,
        **{**all_rows, **{name: shuffled_rows[name][::2] for name in streamed}}
    )
    run()
    write_tables(input_dir, **{name: shuffled_rows[name][1::2] for name in streamed})
    # Crash the second micro-batch after its first write, then just before its checkpoint commit.
    for crash in (
        stop_at(Table, "_write", after=True),
        stop_at(job, "apply", after=True),
    ):
        with crash, pytest.raises(StreamingQueryException, match="Stop"):
            run()
    assert_matches_sql(run(), sql.statement(result), input_dir)


def test_late_trip_merges_sessions_across_midnight(spark, tmp_path, warehouse):
    def ingest_and_get_sessions(*trips):
        input_dir = write_tables(tmp_path / "in", telemetry=trips)
        return collect_sorted_tuples(
            DrivingSessionStream(
                Sources.in_folder(spark, input_dir), warehouse
            ).catch_up()
        )

    evening = at(1, "21:30")
    night = at(2, "01:30")
    later = at(2, "03:30:01")
    assert (
        len(
            ingest_and_get_sessions(
                trip(evening, 50.0), trip(night, None), trip(later, 60.0)
            )
        )
        == 3
    )
    assert ingest_and_get_sessions(trip(at(1, "23:30"), 70.0), trip(evening, 80.0)) == [
        (1, evening, night, 3, 80.0),
        (1, later, later, 1, 60.0),
    ]


def test_trips_join_legs_across_midnight_in_either_arrival_order(
    spark, tmp_path, warehouse
):
    def ingest_and_get_alerts(leg_day, trip_day):
        leg = {
            "dispatched_at": at(leg_day, "23:00"),
            "arrived_at": at(leg_day + 1, "02:00"),
        }
        trips = [trip(at(trip_day, time), 100.0) for time in ("00:59:59", "01:00")]
        input_dir = write_tables(
            tmp_path / "in", services=[ticket(leg_day, **leg)], telemetry=trips
        )
        alerts_df = SpeedingAlertStream(
            Sources.in_folder(spark, input_dir), warehouse
        ).catch_up()
        return collect_sorted_tuples(alerts_df, "service_id", "started_at")

    assert ingest_and_get_alerts(leg_day=1, trip_day=8) == []
    assert ingest_and_get_alerts(leg_day=7, trip_day=2) == [
        (1, at(2, "00:59:59")),
        (7, at(8, "00:59:59")),
    ]


def test_late_car_ticket_recomputes_daily_bonus(spark, tmp_path, warehouse):
    write_tables(
        tmp_path / "in", services=[ticket(n) for n in range(5)], shifts=[shift()]
    )
    input_dir = write_tables(
        tmp_path / "in", services=[ticket(5, vehicle="CARRO", service_group=3)]
    )
    job = WorkerBonusStream(
        Sources.in_folder(spark, input_dir), warehouse, maxFilesPerTrigger=1
    )
    query = job.start(every="1 second")
    query.processAllAvailable()
    query.stop()
    assert max(progress.batchId for progress in query.recentProgress) >= 1
    assert collect_sorted_tuples(job.result(), "vehicle", "points", "gross_bonus") == [
        ("CARRO", 5, 0)
    ]


def test_rejected_message_is_quarantined_once_after_replay(spark, tmp_path, warehouse):
    truncated_message = {
        "feed_seq": 1,
        "service_id": 1,
        "changed_at": at(1, "09:00"),
        "payload": "{",
    }
    input_dir = write_tables(tmp_path / "in", ticket_feed=[truncated_message])
    job = TicketStateStream(Sources.in_folder(spark, input_dir), warehouse)
    with stop_at(TicketStateStream, "apply", after=True), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up()
    assert job.catch_up().isEmpty()
    assert collect_sorted_tuples(job.quarantine.read(), "reject_reason", "payload") == [
        ("bad_json", "{")
    ]
