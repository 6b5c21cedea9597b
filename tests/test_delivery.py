"""Tests for the outbox, delivery and the daily run, checking what the gateway receives."""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from crewtally import Sources
from crewtally.operators.notifications import EVENT_COLUMNS, WIRE_FIELDS, Channel
from crewtally.plans.daily_run import run_day
from crewtally.plans.delivery import Delivery, Gateway, summarise_delivery
from crewtally.plans.outbox import Outbox
from crewtally.plans.transport import Reply
from crewtally.queries import messages, sql
from tests.comparison import assert_same_rows, connect_duckdb, collect_sorted_tuples
from tests.samples import aug, employee, shift, ticket, write_tables

NOW = datetime(2025, 8, 22, 12, tzinfo=UTC)


class RecordingGateway:
    """Fake gateway that records each call to a file and always fails for recipient ``E0``."""

    def __init__(self, calls_dir: Path):
        calls_dir.mkdir()
        self.folder = calls_dir

        def transport(message):
            call = {"task": TaskContext.get().partitionId(), **json.loads(message.body)}
            (calls_dir / uuid.uuid4().hex).write_text(json.dumps(call))
            if call["userIds"] == ["E0"]:
                raise ConnectionError("unreachable")
            return Reply(200)

        self.gateway = Gateway(transport, pause=None)

    def calls(self) -> list[dict]:
        return [json.loads(file.read_text()) for file in self.folder.iterdir()]

    def recipients(self) -> Counter:
        return Counter(call["userIds"][0] for call in self.calls())


@pytest.fixture
def inbox(tmp_path):
    return RecordingGateway(tmp_path / "inbox")


@pytest.fixture(scope="module")
def events(spark):
    """Return twelve events, one for each recipient from E0 to E11."""
    nulls = [f"string(NULL) AS {name}" for name in EVENT_COLUMNS[2:]]
    return spark.range(12).selectExpr(
        "concat('E', id) AS employee_id", "id AS worker_id", *nulls
    )


def test_delivery_does_not_send_by_default(spark, events, inbox, warehouse):
    Delivery(spark, warehouse, aug(20)).run(events, inbox.gateway, NOW)
    assert inbox.calls() == []


def test_failures_are_isolated_and_reading_results_does_not_resend(
    spark, events, inbox, warehouse
):
    delivery = Delivery(spark, warehouse, aug(20))
    events_with_duplicate = events.unionByName(events.filter("worker_id = 1"))
    delivery.run(events_with_duplicate, inbox.gateway, NOW, send=True, concurrency=2)

    assert collect_sorted_tuples(summarise_delivery(delivery.results())) == [
        (13, 12, 1, 92.3)
    ]
    failed = delivery.results().filter("NOT ok")
    assert collect_sorted_tuples(
        failed, "attempts", "last_status", "last_error", "wait_s"
    ) == [(3, None, "ConnectionError: unreachable", 6)]
    assert inbox.recipients() == {
        "E0": 3,
        "E1": 2,
        **{f"E{n}": 1 for n in range(2, 12)},
    }
    assert {call["task"] for call in inbox.calls()} <= {0, 1}


def test_restart_sends_only_pending_events(spark, events, inbox, warehouse):
    def run_delivery(now, **limits):
        delivery = Delivery(spark, warehouse, aug(20))
        delivery.run(events, inbox.gateway, now, send=True, wave_size=5, **limits)
        return delivery.results().count()

    assert 0 < run_delivery(NOW, max_waves=1) < 12
    assert run_delivery(NOW.replace(hour=13)) == 12
    assert run_delivery(NOW.replace(hour=14)) == 12
    assert inbox.recipients() == {"E0": 3, **{f"E{n}": 1 for n in range(1, 12)}}


def test_retries_only_failed_events_after_outage(spark, events, inbox, warehouse):
    def simulate_partial_outage(message):
        return Reply(200 if json.loads(message.body)["userIds"][0] < "E5" else 503)

    delivery = Delivery(spark, warehouse, aug(20))
    delivery.reopen_failures()
    delivery.run(events, Gateway(simulate_partial_outage, pause=None), NOW, send=True)
    delivery.reopen_failures()
    delivery.run(events, inbox.gateway, NOW, send=True)
    assert inbox.recipients() == {f"E{n}": 1 for n in range(5, 10)}
    assert collect_sorted_tuples(summarise_delivery(delivery.results())) == [
        (12, 12, 0, 100.0)
    ]


def test_changed_payload_is_sent_as_new_event(spark, events, inbox, warehouse):
    delivery = Delivery(spark, warehouse, aug(20))
    original = events.filter("worker_id = 1")
    corrected = original.fillna({"bonus_text": "55.00"})
    for version in (original, corrected):
        delivery.run(version, inbox.gateway, NOW, send=True, concurrency=1)
    assert inbox.recipients() == {"E1": 2}
    assert delivery.results_of(corrected).count() == 1


def test_multi_step_backlog_split_does_not_drop_or_duplicate_events(
    spark, events, inbox, warehouse, monkeypatch
):
    monkeypatch.setattr("crewtally.plans.delivery._MAX_SPLIT", 2)
    duplicates = events.filter("worker_id = 1").selectExpr(
        "*", "explode(sequence(1, 9))"
    )
    backlog = events.unionByName(duplicates.drop("col"))
    Delivery(spark, warehouse, aug(20)).run(
        backlog, inbox.gateway, NOW, send=True, wave_size=4
    )
    assert inbox.recipients() == {
        "E0": 3,
        "E1": 10,
        **{f"E{n}": 1 for n in range(2, 12)},
    }


def test_resumed_delivery_simulation_matches_uninterrupted_run(spark, rough_dir):
    results = messages.delivery_resume(spark, rough_dir).collect()
    with connect_duckdb(rough_dir) as connection:
        events = set(connection.sql(sql.statement("notification_events")).fetchall())
        deliveries = connection.sql(sql.statement("notification_delivery")).fetchall()
    outcomes = {row[:2]: row[:4] for row in deliveries}
    assert_same_rows(
        [row[1:] for row in results], [outcomes[event[:2]] for event in events]
    )
    assert len({row.event_key for row in results}) == len(results)


def test_outbox_json_round_trips_to_events(spark, rough_dir):
    parsed = []
    for row in messages.notification_outbox(spark, rough_dir).collect():
        document = json.loads(row.event_json)
        payload = document["eventData"]["daily_bonus_email"]["custom"]
        assert (document["userIds"], payload["deeplink"]) == (
            [row.employee_id],
            row.deeplink,
        )
        parsed.append((row.employee_id, *(payload[field] for field in WIRE_FIELDS)))
    with connect_duckdb(rough_dir) as connection:
        events = connection.sql(sql.statement("notification_events"))
        assert_same_rows(
            parsed, events.select("employee_id", *WIRE_FIELDS.values()).fetchall()
        )


def test_outbox_write_overwrites_only_its_own_date(spark, events, warehouse):
    channel = Channel(event_name="bonus.v2")
    earlier_outbox, later_outbox = (
        Outbox(spark, warehouse, aug(day), channel) for day in (19, 20)
    )
    earlier_outbox.write(events, NOW)
    later_outbox.write(events, NOW)
    later_outbox.write(events.filter("worker_id = 3").fillna({"deeplink": "link"}), NOW)
    assert earlier_outbox.read().count() == 12
    assert collect_sorted_tuples(later_outbox.read(), "employee_id", "deeplink") == [
        ("E3", "link")
    ]


@pytest.fixture
def one_worker(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        services=[
            *(ticket(n) for n in range(5)),
            ticket(5, service_group=2, service_type=85),
        ],
        shifts=[shift(login_status="Atrasado", login_s=9 * 3600)],
        employees=[employee(full_name=None)],
        branch_plan=[{"branch": "North", "planned_staff": 4}],
    )
    return Sources.in_folder(spark, input_dir)


def test_daily_run_sends_expected_wire_format(one_worker, inbox, warehouse, caplog):
    with caplog.at_level("INFO", "crewtally"):
        counts = run_day(one_worker, warehouse, NOW, send=True, gateway=inbox.gateway)
    assert collect_sorted_tuples(counts) == [(aug(20), 1, 1, 1, 1, 1, 0, 100.0)]
    assert "Preview" in caplog.text
    payload = {
        "data_abertura": "20/08/2025",
        "filial": "North",
        "modal": "MOTO",
        "motorista": "Ana-Maria Da Silva",
        "first_name": None,
        "QtdServicos": 5,
        "BonusTotal": "47.50",
        "Passou90km": "Não",
        "ChegouAtrasado": "Sim",
        "LogoutAntecipado": "Não",
        "PerdeuQuinzenaFalta": False,
        "ValorPerdidoFalta": "0.00",
        "ValorPerdidoAtrasos": "47.50",
        "deeplink": "https://example.com/?type=moto&secao=1&data=2025-08-20&usuario=1",
    }
    [call] = inbox.calls()
    del call["task"]
    assert call == {
        "userIds": ["E1"],
        "eventName": "daily_bonus_email",
        "applicationSource": "user-management",
        "eventTime": "2025-08-22T12:00:00Z",
        "eventData": {"daily_bonus_email": {"custom": payload}},
        "providers": ["mail-gateway"],
    }


def test_daily_run_can_retry_failed_messages(one_worker, inbox, warehouse):
    def run_and_count(gateway, **options):
        counts = run_day(
            one_worker, warehouse, NOW, send=True, gateway=gateway, **options
        )
        return collect_sorted_tuples(counts, "successes", "failures")

    assert run_and_count(Gateway(lambda message: Reply(503), pause=None)) == [(0, 1)]
    assert run_and_count(inbox.gateway, retry_failed=True) == [(1, 0)]


def test_daily_run_defaults_to_dry_run(one_worker, inbox, warehouse):
    counts = run_day(
        one_worker, warehouse, NOW, gateway=inbox.gateway, daily_table="refresh"
    )
    assert collect_sorted_tuples(counts) == [(aug(20), 1, 1, 1, 0, 0, 0, None)]
    assert inbox.calls() == []


def test_daily_run_exits_early_on_empty_statement(one_worker, inbox, warehouse):
    counts = run_day(
        one_worker,
        warehouse,
        NOW,
        date_override="2025-08-21",
        send=True,
        gateway=inbox.gateway,
    )
    assert collect_sorted_tuples(counts) == [(aug(21), 0, 0, 0, 0, 0, 0, None)]
    assert inbox.calls() == []
