"""Tests for stored tables: overwrites, merges and crash recovery."""

from pathlib import Path

import pytest

from crewtally.sources import table as table_module
from crewtally.sources.housekeeping import register_table, list_superseded_paths
from crewtally.sources.table import MissingTableError, Table
from tests.comparison import collect_sorted_tuples
from tests.faults import Stop, iter_crash_points, stop_at


@pytest.fixture
def stored(spark, warehouse):
    return Table(spark, warehouse, "scores", "part")


@pytest.fixture(scope="module")
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS t(part, id, score)"
    )


def test_reading_unwritten_table_raises(stored):
    with pytest.raises(MissingTableError):
        stored.read()


def test_empty_table_preserves_schema(stored, rows):
    stored.replace(rows("('a', 1, 1)").limit(0))
    assert stored.read().dtypes == [("part", "string"), ("id", "int"), ("score", "int")]
    assert stored.read().isEmpty()


def test_replace_clears_target_partitions_without_new_rows(stored, rows):
    stored.replace(
        rows("('a', 1, 1), ('b', 2, 1), ('c', 3, 1), (NULL, 4, 1)"), note="kept"
    )
    stored.replace(rows("('a', 1, 2)"), ["a", "b", None, "never written"])
    assert collect_sorted_tuples(stored.read()) == [("a", 1, 2), ("c", 3, 1)]
    assert collect_sorted_tuples(stored.read(["c", "d"])) == [("c", 3, 1)]

    stored.replace(rows("('d', 5, 1)"))
    assert collect_sorted_tuples(stored.read()) == [("d", 5, 1)]
    assert stored.properties()["note"] == "kept"


def test_replace_rejects_rows_outside_target_partitions(stored, rows):
    stored.replace(rows("('a', 1, 1), ('b', 2, 1)"))
    with pytest.raises(ValueError, match="outside"):
        stored.replace(rows("('b', 9, 9)"), ["a"])
    assert collect_sorted_tuples(stored.read()) == [("a", 1, 1), ("b", 2, 1)]


def test_untracked_files_are_not_overwritten_or_read(stored, rows, warehouse):
    untracked_file = Path(warehouse, "scores/data/notes.txt")
    untracked_file.parent.mkdir(parents=True)
    untracked_file.write_text("keep me")
    stored.replace(rows("('a', 1, 1)"))
    assert collect_sorted_tuples(stored.read()) == [("a", 1, 1)]
    assert untracked_file.read_text() == "keep me"


def test_failed_job_preserves_existing_rows(stored, rows):
    stored.replace(rows("('a', 1, 1)"))
    with pytest.raises(Exception, match="broken input"):
        stored.replace(stored.read().filter("raise_error('broken input') IS NULL"))
    assert collect_sorted_tuples(stored.read()) == [("a", 1, 1)]


def test_interrupted_initial_write_can_be_retried(stored, rows):
    with stop_at(Table, "_record"), pytest.raises(Stop):
        stored.replace(rows("('a', 1, 1), ('b', 2, 1)"))
    assert not stored.exists()
    stored.replace(rows("('a', 1, 2)"))
    assert collect_sorted_tuples(stored.read()) == [("a", 1, 2)]


# Write mode -> (write function, existing rows retained) for a write to partitions "a" and null.
WRITE_CASES = {
    "replace all": (Table.replace, []),
    "replace some": (
        lambda table, df: table.replace(df, ["a", "b", None]),
        [("c", 4, 1)],
    ),
    "upsert": (
        lambda table, df: table.upsert(df, ["id"]),
        [("a", 2, 1), ("b", 3, 1), ("c", 4, 1)],
    ),
    "append": (Table.append, [("a", 1, 1), ("a", 2, 1), ("b", 3, 1), ("c", 4, 1)]),
}


@pytest.mark.parametrize("change", WRITE_CASES)
def test_write_is_atomic_at_every_crash_point(stored, rows, change):
    (write, retained_rows), observed_states = WRITE_CASES[change], set()
    initial_df = rows("('a', 1, 1), ('a', 2, 1), ('b', 3, 1), ('c', 4, 1)")
    for crash in iter_crash_points((Table, "_write"), (Table, "_record")):
        stored.replace(initial_df)
        with crash:
            write(stored, rows("('a', 1, 2), (NULL, 5, 2)"))
        observed_states.add(frozenset(collect_sorted_tuples(stored.read())))
    assert observed_states == {
        frozenset(collect_sorted_tuples(initial_df)),
        frozenset([*retained_rows, ("a", 1, 2), (None, 5, 2)]),
    }


def test_registered_table_exposes_rows_description_and_labels(spark, stored, rows):
    stored.replace(
        rows("('a', 1, 1)"), description="Workers' scores", labels={"area": "field"}
    )
    register_table(stored, "scores")
    stored.append(rows("('b', 2, 1)"))
    assert collect_sorted_tuples(spark.table("scores"), "part", "id") == [
        ("a", 1),
        ("b", 2),
    ]
    assert spark.catalog.getTable("scores").description == "Workers' scores"
    assert ("area", "field") in collect_sorted_tuples(
        spark.sql("SHOW TBLPROPERTIES scores")
    )


def test_uncommitted_append_is_not_visible(stored, rows):
    stored.replace(rows("('a', 1, 1)"))
    with stop_at(Table, "_record"), pytest.raises(Stop):
        stored.append(rows("('a', 2, 1)"))
    stored.append_unseen(rows("('a', 2, 1)"), ["id"])
    assert collect_sorted_tuples(stored.read(), "id") == [(1,), (2,)]


def test_reads_are_snapshot_isolated_and_stale_draft_is_rejected(stored, rows):
    stored.replace(rows("('a', 1, 1)"))
    snapshot_df = stored.read()
    draft = stored.prepare(rows("('a', 1, 2)"))
    stored.replace(rows("('a', 1, 3)"))
    with pytest.raises(FileExistsError):
        stored.publish(draft)
    assert collect_sorted_tuples(snapshot_df) + collect_sorted_tuples(
        stored.read()
    ) == [("a", 1, 1), ("a", 1, 3)]


def test_small_appends_are_compacted_only_once(stored, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_LOOSE_PIECES", 2)
    file_sets = []
    for row_id in range(6):
        stored.append(rows(f"(string(NULL), {row_id}, 1)"))
        file_sets.append(set(stored.read().inputFiles()))
    assert collect_sorted_tuples(stored.read(), "id") == [
        (row_id,) for row_id in range(6)
    ]
    assert list(map(len, file_sets)) == [1, 2, 1, 2, 3, 2]
    assert file_sets[2] < file_sets[5]


def test_superseded_paths_include_all_obsolete_files_and_no_active_files(
    stored, rows, warehouse
):
    stored.replace(rows("('a', 1, 1), ('b', 2, 1)"))
    stored.prepare(rows("('abandoned', 3, 1)"))
    stored.replace(rows("('a', 1, 2)"), ["a"])
    stored.prepare(rows("('underway', 4, 1)"))

    table_dir = Path(warehouse, "scores")
    superseded = list_superseded_paths(stored)
    files = [*table_dir.rglob("*.parquet"), *table_dir.glob("versions/0*")]
    retained_files = [
        file for file in files if not any(map(file.is_relative_to, superseded))
    ]
    parent_names = sorted(file.parent.name for file in retained_files)
    assert parent_names == ["part=a", "part=b", "part=underway", "versions"]
    assert {Path(file).name for file in stored.read().inputFiles()} < {
        file.name for file in retained_files
    }
