"""Test that small incremental batches do not read or rewrite unrelated files."""

from datetime import date
from pathlib import Path

from crewtally import Sources
from crewtally.plans.branch_history import BranchHistory
from crewtally.plans.ticket_feed import FeedArchive, ingest_feed
from crewtally.sources.table import Table
from crewtally.streaming.earnings import AttendanceStream
from crewtally.streaming.tickets import TicketStateStream
from tests.comparison import get_input_files, collect_sorted_tuples
from tests.samples import at, aug, shift, write_tables


def get_table_files(table: Table) -> set[Path]:
    return get_input_files(table.read())


def corrupt_files(files: set[Path]) -> None:
    """Corrupt files on purpose, so that any job that reads them fails."""
    for file in files:
        file.write_bytes(b"not Parquet")


def malformed_message(feed_seq: int, day: int) -> dict:
    return {
        "feed_seq": feed_seq,
        "service_id": 1,
        "changed_at": at(day, "09:00"),
        "payload": "{",
    }


def test_single_branch_change_rewrites_one_file_of_open_intervals(
    spark, table, warehouse
):
    assignments = [
        (date(2025, 5, 1), "West"),
        (date(2025, 6, 10), "East"),
        (aug(1), "East"),
    ]
    rows = [
        shift(worker_id=w, shift_date=day, branch=b)
        for w in range(40)
        for day, b in assignments
    ]
    history = BranchHistory(spark, warehouse)
    history.merge(table("shifts", *rows))
    files_before = get_table_files(history.table)

    history.merge(table("shifts", shift(5)))
    [replaced_file] = files_before - get_table_files(history.table)
    assert replaced_file.parent.name.startswith("part=open-2025-08")
    assert history.read().count() == 81
    assert collect_sorted_tuples(
        history.read().filter("worker_id = 1 AND branch <> 'West'")
    ) == [
        (1, date(2025, 6, 10), aug(4), "East", 2),
        (1, aug(5), None, "North", 1),
    ]


def test_backdated_correction_merges_adjacent_intervals(spark, table, warehouse):
    history = BranchHistory(spark, warehouse)
    history.merge(
        table("shifts", shift(shift_date=date(2025, 7, 9)), shift(1, branch="South"))
    )
    history.merge(table("shifts", shift(2)))
    history.merge(table("shifts", shift(1)))
    history.merge(table("shifts"))
    assert collect_sorted_tuples(history.read()) == [
        (1, date(2025, 7, 9), None, "North", 3)
    ]


def test_late_arriving_clock_record_rewrites_one_file_of_its_fortnight(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(
        tmp_path / "in", shifts=[shift(worker_id=w) for w in range(40)]
    )
    job = AttendanceStream(Sources.in_folder(spark, input_dir), warehouse)
    job.catch_up()
    files_before = get_table_files(job.current)

    write_tables(tmp_path / "in", shifts=[shift(19, login_status="Falta")])
    assert collect_sorted_tuples(job.catch_up().filter("workdays = 2")) == [
        (1, "2025-08-Q2", 2, 1, 0, "Falta")
    ]
    assert len(files_before - get_table_files(job.current)) == 1 < len(files_before)


def test_feed_ingestion_skips_processed_messages_and_old_quarantine_files(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(tmp_path / "in", ticket_feed=[malformed_message(1, day=1)])
    ingest_feed(Sources.in_folder(spark, input_dir), warehouse)
    quarantine = FeedArchive(spark, warehouse).quarantine
    corrupt_files(get_table_files(quarantine))

    write_tables(tmp_path / "in", ticket_feed=[malformed_message(2, day=2)])
    ingest_feed(Sources.in_folder(spark, input_dir), warehouse)
    assert collect_sorted_tuples(quarantine.read([aug(2)]), "feed_seq") == [(2,)]


def test_ticket_state_stream_skips_old_quarantine_files(spark, tmp_path, warehouse):
    input_dir = write_tables(tmp_path / "in", ticket_feed=[malformed_message(1, day=1)])
    job = TicketStateStream(Sources.in_folder(spark, input_dir), warehouse)
    job.catch_up()
    corrupt_files(get_table_files(job.quarantine))

    write_tables(tmp_path / "in", ticket_feed=[malformed_message(2, day=2)])
    job.catch_up()
    assert collect_sorted_tuples(job.quarantine.read([aug(2)]), "feed_seq") == [(2,)]
