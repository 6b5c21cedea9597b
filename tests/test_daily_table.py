"""Keeping the stored daily bonus table."""

from datetime import date, datetime

import pytest

from crewtally import Policy, Sources
from crewtally.operators.daily import sort_newest_first
from crewtally.plans.daily_report import DailyReport
from crewtally.plans.daily_table import DailyBonusTable
from crewtally.queries import bonus, sql
from crewtally.queries.common import cast_decimals_to_double
from crewtally.sources.table import MissingTableError, Table
from tests.comparison import assert_matches_sql, get_input_files, collect_sorted_tuples
from tests.faults import Stop, stop_at
from tests.samples import (
    at,
    aug,
    night_shift,
    read_rows,
    shift,
    ticket,
    trip,
    write_tables,
)


def test_some_dates_alone_come_out_as_in_a_full_build(spark, rough_dir, warehouse):
    days = [aug(3), aug(4), aug(17), aug(31)]
    daily = DailyBonusTable(Sources.in_folder(spark, rough_dir), warehouse)
    daily.refresh(days)
    listed = ", ".join(f"DATE '{day}'" for day in days)
    expected = f"{sql.statement('daily_bonus')} WHERE business_date IN ({listed})"
    assert_matches_sql(cast_decimals_to_double(daily.table.read()), expected, rough_dir)

    shown = [
        row.business_date
        for row in sort_newest_first(daily.read(aug(3), aug(4))).collect()
    ]
    assert shown == sorted(shown, reverse=True)
    assert set(shown) == {aug(3), aug(4)}
    for never_computed in ((), (aug(4), aug(5))):
        with pytest.raises(MissingTableError):
            daily.read(*never_computed)


def test_catching_up_rewrites_only_affected_dates_and_survives_a_stop(
    spark, tmp_path, warehouse
):
    def daily(**rules):
        sources = Sources.in_folder(spark, tmp_path / "in")
        return DailyBonusTable(sources, warehouse, Policy(**rules))

    def files_of(day):
        return get_input_files(daily().read(aug(day)))

    write_tables(
        tmp_path / "in",
        services=[ticket(1, day=1), ticket(2, day=5), ticket(3, day=12)],
        shifts=[shift(1), shift(5), night_shift(9), shift(12)],
    )
    daily().catch_up()
    untouched = files_of(1)
    assert daily().table.properties()["labels"]["refresh"] == "daily"

    loaded = at(20, "00:00")
    slow_and_unpaid = ticket(
        4, day=5, worker_id=9, status=2, completed_at=at(5, "20:00")
    )
    overnight = ticket(5, opened_at=at(9, "23:00"), completed_at=at(10, "01:00"))
    late = [{**row, "loaded_at": loaded} for row in (slow_and_unpaid, overnight)]
    write_tables(tmp_path / "in", services=late)
    with stop_at(Table, "_record"), pytest.raises(Stop):
        daily().catch_up()
    daily().catch_up()

    assert set(
        collect_sorted_tuples(daily().read(), "business_date", "points", "sla_share")
    ) == {
        (aug(1), 1, 1.0),
        (aug(5), 1, 0.5),
        (aug(9), 1, None),
        (aug(12), 1, 1.0),
    }
    assert daily().read().count() == 4
    assert files_of(1) == untouched
    assert daily().table.properties()["loaded_up_to"] == str(loaded)

    daily(moto_target=1).catch_up()
    assert collect_sorted_tuples(daily().read(aug(1), aug(6)), "gross_bonus") == [
        (40,),
        (40,),
    ]


@pytest.fixture
def caught_up(spark, tmp_path_factory, warehouse):
    """The stored table after catching up with inputs that are now exactly the given rows."""

    def catch_up(**tables):
        folder = write_tables(tmp_path_factory.mktemp("in"), **tables)
        daily = DailyBonusTable(Sources.in_folder(spark, folder), warehouse)
        daily.catch_up()
        return daily

    return catch_up


def test_catching_up_finds_late_trips_and_changed_roster_rows(caught_up):
    slow = ticket(7, day=7, completed_at=at(9, "12:00"))
    services = [slow, *(ticket(day, day) for day in (1, 2, 3, 4, 12))]
    daily = caught_up(
        services=services, shifts=[shift(day) for day in (1, 2, 3, 4, 12)]
    )
    untouched = get_input_files(daily.read(aug(1)))

    shifts = [
        shift(1, login_s=0),
        shift(2),
        shift(3, branch="South"),
        shift(7),
        shift(12),
    ]
    daily = caught_up(
        services=services, shifts=shifts, telemetry=[trip(at(2, "11:20"), 130.0)]
    )
    assert set(
        collect_sorted_tuples(
            daily.read(), "business_date", "branch", "severe_speeding"
        )
    ) == {
        (aug(1), "North", None),
        (aug(2), "North", 1),
        (aug(3), "South", None),
        (aug(9), "North", None),
        (aug(12), "North", None),
    }
    assert get_input_files(daily.read(aug(1))) == untouched


def test_catching_up_on_rough_data_gives_the_rows_of_a_full_build(caught_up, rough_dir):
    names = ("services", "shifts", "telemetry", "excluded_workers")
    tables = {name: read_rows(rough_dir, name) for name in names}
    early = {
        "services": [
            row for row in tables["services"] if row["loaded_at"] < at(29, "00:00")
        ],
        "shifts": [
            row for row in tables["shifts"] if row["shift_date"] not in (aug(1), aug(6))
        ],
        "telemetry": [
            row for row in tables["telemetry"] if "-07-2" not in str(row["started_at"])
        ],
    }
    caught_up(**{**tables, **early})
    rows = cast_decimals_to_double(caught_up(**tables).read())
    assert_matches_sql(rows, sql.statement("daily_bonus"), rough_dir)


def test_other_rules_cannot_be_mixed_in_and_the_deny_list_is_followed(
    caught_up, warehouse
):
    tables = {"services": [ticket(1, day=1), ticket(2)], "shifts": [shift(1), shift()]}
    sources = caught_up(**tables).sources
    with pytest.raises(ValueError, match="only a rebuild"):
        DailyBonusTable(sources, warehouse, Policy(moto_target=1)).refresh([aug(1)])
    assert collect_sorted_tuples(caught_up(**tables).read(), "gross_bonus") == [
        (0,),
        (0,),
    ]
    assert caught_up(**tables, excluded_workers=[{"worker_id": 1}]).read().isEmpty()


def test_a_late_ticket_that_claims_to_end_in_the_year_9999_is_taken_in(
    spark, tmp_path, warehouse
):
    never_ending = ticket(
        2, completed_at=datetime(9999, 12, 31), loaded_at=at(25, "00:00")
    )
    folder = write_tables(
        tmp_path / "in", services=[ticket(1), never_ending], shifts=[shift()]
    )
    merged = bonus.daily_bonus_late_merge(spark, folder, warehouse=warehouse)
    assert collect_sorted_tuples(merged, "business_date") == [(aug(20),), (date.max,)]


def test_a_report_without_a_stored_table_fails_rather_than_being_empty(
    spark, tmp_path, warehouse
):
    sources = Sources.in_folder(spark, write_tables(tmp_path / "in"))
    report = DailyReport(DailyBonusTable(sources, warehouse), aug(20))
    for part in (report.statement, report.ledger):
        with pytest.raises(MissingTableError):
            part()
