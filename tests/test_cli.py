from pathlib import Path

import pytest

from crewtally.cli import main
from crewtally.plans.ticket_feed import TicketStore
from crewtally.queries.index import QUERIES
from tests.comparison import collect_sorted_tuples
from tests.samples import at, employee, shift, ticket, trip, write_tables


@pytest.fixture
def inputs(spark, tmp_path):
    return write_tables(
        tmp_path / "in",
        services=[ticket(service_id) for service_id in range(6)],
        shifts=[shift(worker_id=worker) for worker in range(4)],
        employees=[employee()],
        branch_plan=[{"branch": "North", "planned_staff": 4}],
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_rebuild_to_settlement_end_to_end(spark, inputs, warehouse, capsys):
    def run_cli(*args):
        main([*args, "--data", inputs, "--warehouse", warehouse])
        return capsys.readouterr().out.replace(" ", "")

    run_cli("rebuild")
    assert "|2025-08-20|Diurno|MOTO|1|North|" in run_cli("show", "2025-08-20")
    assert "|2025-08-20|1|0|1|0|" in run_cli(
        "daily-run", "--date", "2025-08-20", "--outbox"
    )
    assert spark.read.json(f"{warehouse}/outbox").first().userIds == ["E1"]
    goal_args = ["--min-sla-share", "0.9", "--min-recovery-rate", "0"]
    assert "|2025-08-Q2|55.00|55.00|" in run_cli(
        "settle", "--fortnight", "2025-08-Q2", *goal_args
    )
    assert "|2025-08|payable|55.00|" in run_cli("payroll", "--month", "2025-08")
    assert "|2025-08-Q2|55.00|" in run_cli("charge")
    assert "|2025-08-Q2|55.00|660.0|" in run_cli("accrue", "2025-08-20", *goal_args)
    stored_mode_output = run_cli(
        "daily-run", "--date", "2025-08-20", "--daily-table", "stored"
    )
    assert "|2025-08-20|1|0|1|0|" in stored_mode_output

    write_tables(Path(inputs), telemetry=[trip(at(20, "11:20"), 130.0)])
    run_cli("rebuild", "--incremental")
    run_cli("settle", "--review", f"{warehouse}/review", *goal_args)
    assert collect_sorted_tuples(spark.read.parquet(f"{warehouse}/review")) == [
        (1, "2025-08-Q2", 55, 0, -55)
    ]
    main(["superseded", f"{warehouse}/daily_bonus"])
    assert f"{warehouse}/daily_bonus/data/write_id=v1_" in capsys.readouterr().out


def test_stream_and_query_commands_write_output(spark, inputs, warehouse):
    main(["stream", "live_attendance", "--data", inputs, "--warehouse", warehouse])
    main(["register", f"{warehouse}/live_attendance/current", "standings"])
    assert spark.table("standings").count() == 4
    main(["query", "clock_flags", "--data", inputs, "--output", f"{warehouse}/flags"])
    assert spark.read.parquet(f"{warehouse}/flags").count() == 4


def test_policy_file_overrides_defaults_and_rejects_unknown_keys(
    spark, inputs, tmp_path, warehouse, capsys
):
    policy = tmp_path / "policy.json"
    rebuild_args = [
        "rebuild",
        "--data",
        inputs,
        "--warehouse",
        warehouse,
        "--policy",
        str(policy),
    ]
    policy.write_text(
        '{"moto_target": 4, "likely_swap_types": [], "swap_tiers": [[0.2, 2]]}'
    )
    main([*rebuild_args, "--register-as", "bonus_by_policy"])
    assert spark.table("bonus_by_policy").first().gross_bonus == 70

    policy.write_text('{"motto_target": 4}')
    with pytest.raises(SystemExit):
        main(rebuild_args)
    assert "motto_target" in capsys.readouterr().err


def test_feed_command_upserts_into_ticket_store(spark, inputs, tmp_path, warehouse):
    change = {"feed_seq": 1, "service_id": 2, "changed_at": at(21, "09:00")}
    change["payload"] = '{"opened_at": "2025-08-19"}'
    write_tables(tmp_path / "in", ticket_feed=[change])
    main(["feed", "--data", inputs, "--warehouse", warehouse])
    versions = dict(
        collect_sorted_tuples(
            TicketStore(spark, warehouse).read(), "service_id", "feed_seq"
        )
    )
    assert versions == {**dict.fromkeys(range(6)), 2: 1}
