"""Tests that the daily table build minimises shuffles of wide rows."""

from crewtally import Sources
from crewtally.plans.daily_table import DailyBonusTable
from tests.comparison import get_input_files, collect_sorted_tuples
from tests.samples import shift, tickets, write_tables
from tests.shuffles import count_column_shuffles


def test_rebuild_shuffles_worker_name_four_times_and_writes_one_file_per_date(
    spark, configure, tmp_path, warehouse
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_dir = write_tables(
        tmp_path / "in",
        services=[
            *tickets(5, day=19),
            *tickets(5),
            *tickets(1, first_id=50, branch=None),
        ],
        shifts=[
            shift(19),
            shift(),
            shift(branch="South"),
            shift(branch=None),
            shift(worker_id=2),
        ],
    )
    daily_table = DailyBonusTable(Sources.in_folder(spark, input_dir), warehouse)
    assert count_column_shuffles("worker_name", daily_table.rebuild) == 4
    assert len(get_input_files(daily_table.read())) == 2
    assert collect_sorted_tuples(
        daily_table.read(), "branch", "headcount", "gross_bonus", "activity_late"
    ) == [
        ("North", 1, 40, 1),
        ("North", 2, 55, 1),
        ("South", None, 55, 1),
        (None, None, 55, 1),
    ]
