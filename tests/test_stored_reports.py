"""Test that reports and deliveries read the stored daily bonus table without refreshing it."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from crewtally import Policy, Sources
from crewtally.plans.daily_run import run_day
from crewtally.plans.daily_table import DailyBonusTable
from crewtally.queries.index import QUERIES
from crewtally.sources.table import MissingTableError
from tests.comparison import collect_sorted_tuples
from tests.samples import (
    STAFFING_PLAN,
    at,
    employee,
    shift,
    ticket,
    tickets,
    trip,
    write_tables,
)
from tests.test_delivery import RecordingGateway

NOW = datetime(2025, 8, 22, 12, tzinfo=UTC)

# Report name -> (SQL expression, expected value). The default policy would pay 55, not 85.
REPORTS = {
    "daily_bonus_range": ("gross_bonus", 85),
    "branch_snapshot": ("headcount", 4),
    "daily_statement": ("gross_bonus", 85),
    "penalty_ledger": ("amount_lost", 85),
    "penalty_summary": ("lateness_loss", 85),
    "notification_events": ("bonus_text", "85.00"),
    "event_preview": ("lateness_loss_text", "85.00"),
    "rendered_messages": ("contains(html, '85.00')", True),
    "notification_outbox": ("contains(to_json(struct(*)), '85.00')", True),
    "notification_delivery": ("worker_id", 1),
    "delivery_resume": ("worker_id", 1),
}


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> tuple[str, Path]:
    """Return the input directory and a warehouse with a daily table built using a lower target."""
    input_dir = write_tables(
        tmp_path_factory.mktemp("in"),
        services=tickets(6),
        shifts=[
            shift(worker_id=worker, login_status="Atrasado") for worker in range(4)
        ],
        employees=[employee()],
        branch_plan=STAFFING_PLAN,
    )
    warehouse = tmp_path_factory.mktemp("warehouse")
    sources = Sources.in_folder(spark, input_dir)
    DailyBonusTable(sources, str(warehouse), Policy(moto_target=3)).rebuild()
    return input_dir, warehouse


@pytest.mark.parametrize("name", REPORTS)
def test_report_uses_stored_amounts_without_modifying_table(spark, built, name):
    (input_dir, warehouse), (expression, expected) = built, REPORTS[name]
    contents_before = read_file_contents(warehouse / "daily_bonus")
    report_df = QUERIES[name](spark, input_dir, warehouse=str(warehouse))
    assert collect_sorted_tuples(report_df.selectExpr(expression)) == [(expected,)]
    assert read_file_contents(warehouse / "daily_bonus") == contents_before


@pytest.mark.parametrize("name", REPORTS)
def test_report_raises_when_daily_table_is_missing(spark, built, warehouse, name):
    with pytest.raises(MissingTableError):
        QUERIES[name](spark, built[0], warehouse=warehouse)
    assert not Path(warehouse).exists()


def test_resume_after_late_tickets_sends_no_duplicate_messages(
    spark, tmp_path, warehouse
):
    workers = range(1, 9)
    recorder = RecordingGateway(tmp_path / "inbox")
    input_dir = write_tables(
        tmp_path / "in",
        services=[row for worker in workers for row in tickets(5, worker_id=worker)],
        shifts=[shift(worker_id=worker) for worker in workers],
        employees=[
            employee(f"E{worker}", worker_key=str(worker)) for worker in workers
        ],
    )

    def run(**limits):
        send_options = {"send": True, "gateway": recorder.gateway, **limits}
        run_day(
            Sources.in_folder(spark, input_dir),
            warehouse,
            NOW,
            daily_table="stored",
            **send_options,
        )

    with pytest.raises(MissingTableError):
        run()
    DailyBonusTable(Sources.in_folder(spark, input_dir), warehouse).rebuild()
    run(wave_size=4, max_waves=1)
    assert 0 < len(recorder.calls()) < len(workers)
    late_tickets = [
        row for worker in workers for row in tickets(1, first_id=50, worker_id=worker)
    ]
    write_tables(tmp_path / "in", services=late_tickets)
    run()
    assert recorder.recipients() == {f"E{worker}": 1 for worker in workers}


def test_simulated_run_sends_stored_pay_and_gross_losses_once_per_distinct_event(
    expect,
):
    # Eight points by car, against a target of 7, pay (40 + 15) * 2.5. Speeding makes that 0 net.
    expect(
        "daily_run_stored",
        [("E1", 1, 8, "137.50", False, "0.00", "137.50", True, 2)],
        services=[*tickets(8, vehicle="CARRO"), ticket(1, loaded_at=at(22, "00:00"))],
        shifts=[shift(login_status="Atrasado")],
        telemetry=[trip(at(20, "11:20"), 100.0)],
        employees=[employee()] * 2,
        branch_plan=STAFFING_PLAN,
        gateway_replies=[
            {"employee_id": "E1", "attempt": attempt, "http_status": status}
            for attempt, status in ((1, 503), (2, 201))
        ],
    )


def test_simulated_run_returns_no_rows_for_empty_input(expect):
    expect("daily_run_stored", [])
