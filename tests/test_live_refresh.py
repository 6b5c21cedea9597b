"""Tests for atomic refresh: a catalog table always exposes one complete version."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import SparkSession

from crewtally import Sources
from crewtally.operators.daily import DAILY_COLUMNS
from crewtally.plans.daily_table import DESCRIPTION, DailyBonusTable
from crewtally.sources import catalog
from crewtally.sources.table import Table
from tests.comparison import get_input_files, collect_sorted_tuples
from tests.faults import iter_crash_points
from tests.samples import at, aug, shift, tickets, write_tables


@pytest.fixture
def name(spark, tmp_path) -> str:
    spark.sql("CREATE DATABASE IF NOT EXISTS live")
    return f"live.{tmp_path.name}"


@pytest.fixture
def stored(spark, warehouse) -> Table:
    return Table(spark, warehouse, "scores", "day")


def version(spark: SparkSession, number: int):
    """Return three rows tagged with `number`, with a version-specific, a shared and a null date."""
    days = f"array(date_add(DATE '2025-08-01', {number}), DATE '9999-12-31', NULL)"
    return spark.sql(f"SELECT explode({days}) AS day, {number} AS number")


@pytest.mark.parametrize(
    "partitions", [None, [*map(aug, range(1, 32)), date.max, None]]
)
def test_refresh_is_atomic_for_catalog_and_direct_reads_at_every_crash_point(
    spark, stored, name, partitions
):
    stored.replace(version(spark, 0), catalog_name=name)
    current_rows = collect_sorted_tuples(version(spark, 0))
    outcomes = []
    steps = (Table, "_write"), (Table, "_record"), (SparkSession, "sql")
    for number, crash_point in enumerate(iter_crash_points(*steps), 1):
        new_df = version(spark, number)
        with crash_point:
            stored.replace(new_df, partitions)
        previous_rows = current_rows
        current_rows = collect_sorted_tuples(spark.table(name))
        assert current_rows in (previous_rows, collect_sorted_tuples(new_df))
        assert collect_sorted_tuples(stored.read()) == current_rows
        outcomes.append(current_rows == previous_rows)
    assert outcomes.count(True) > 4 and outcomes.count(False) > 4


def test_concurrent_reader_always_sees_a_consistent_snapshot(spark, stored, name):
    stored.replace(version(spark, 0), catalog_name=name)
    reader, snapshots = spark.newSession(), []
    with ThreadPoolExecutor(max_workers=1) as writer:
        refreshes = [
            writer.submit(stored.replace, version(spark, n)) for n in range(1, 6)
        ]
        while not refreshes[-1].done():
            snapshots.append([row.number for row in reader.table(name).collect()])
    assert all(versions == versions[:1] * 3 and versions for versions in snapshots)
    assert snapshots == sorted(snapshots)
    assert collect_sorted_tuples(reader.table(name), "number") == [(5,)] * 3


def test_open_query_survives_writes_and_old_catalog_versions_are_dropped(
    spark, stored, name, monkeypatch
):
    monkeypatch.setattr(catalog, "KEPT_VERSIONS", 6)
    snapshots = []
    for number in range(6):
        stored.replace(version(spark, number), catalog_name=name)
        snapshots.append(spark.table(name))
    assert collect_sorted_tuples(snapshots[2]) == collect_sorted_tuples(
        version(spark, 2)
    )
    assert (
        spark.sql(f"SHOW TABLES IN live LIKE '{name.removeprefix('live.')}_v*'").count()
        == 4
    )


def test_catalog_reflects_appends_metadata_updates_and_empty_versions(
    spark, stored, name
):
    stored.replace(
        version(spark, 0), catalog_name=name, description="Old", labels={"area": "a"}
    )
    initial_df = spark.table(name)
    stored.append(version(spark, 1))
    assert spark.table(name).count() == 6
    stored.replace(
        initial_df.limit(0), description="Workers' scores", labels={"area": "field"}
    )
    assert spark.table(name).collect() == []
    assert spark.catalog.getTable(name).description == "Workers' scores"
    assert ("area", "field") in collect_sorted_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {name}")
    )


def test_catalog_read_with_date_filter_prunes_partitions(spark, stored, name):
    stored.replace(version(spark, 0), catalog_name=name)
    # These files are corrupted on purpose, so that any query that opens them fails.
    for file in get_input_files(stored.read([date.max, None])):
        file.write_bytes(b"not Parquet")
    assert collect_sorted_tuples(spark.table(name).filter("day = '2025-08-01'")) == [
        (aug(1), 0)
    ]


def test_later_jobs_keep_daily_table_catalog_entry_up_to_date(
    spark, tmp_path, warehouse, name
):
    def make_daily_table(**kwargs):
        return DailyBonusTable(
            Sources.in_folder(spark, tmp_path / "in"), warehouse, **kwargs
        )

    write_tables(
        tmp_path / "in", services=tickets(5, day=19), shifts=[shift(19), shift()]
    )
    make_daily_table(catalog_name=name).catch_up()
    write_tables(tmp_path / "in", services=tickets(6))
    make_daily_table().catch_up()

    catalog_df = spark.table(name)
    assert catalog_df.columns == DAILY_COLUMNS
    assert collect_sorted_tuples(catalog_df, "gross_bonus") == [(40,), (55,)]
    assert collect_sorted_tuples(
        catalog_df.filter(catalog_df.business_date == aug(20))
    ) == collect_sorted_tuples(make_daily_table().read(aug(20)))
    assert spark.catalog.getTable(name).description == DESCRIPTION
    with pytest.raises(ValueError, match="plain table name"):
        make_daily_table(catalog_name="two words")


def test_simulated_crash_serves_old_version_until_restart_completes(expect):
    late_tickets = tickets(1, first_id=50, loaded_at=at(22, "00:00"))
    expect(
        "daily_bonus_live_refresh",
        [
            ("before", aug(20), 2, 1, 10.0, 80.0),
            ("stopped", aug(20), 2, 1, 10.0, 80.0),
            ("after", aug(20), 2, 1, 12.0, 110.0),
        ],
        services=[*tickets(5), *late_tickets],
        shifts=[shift(), shift(branch="South")],
    )
