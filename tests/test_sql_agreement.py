"""Test that every query with a reference SQL statement matches it exactly on edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from importlib.resources import files

import pytest

from crewtally.queries import sql
from crewtally.queries.defaults import REPORT_DATE
from crewtally.queries.index import QUERIES
from tests.comparison import assert_matches_sql

# Alternative implementations, mapped to the name of the reference SQL they must match.
SQL_EQUIVALENTS = {
    "daily_bonus_rebuild": "daily_bonus",
    "daily_bonus_late_merge": "daily_bonus",
    "approx_duration_quantiles": "duration_quantiles",
    "approx_frequent_demand": "frequent_demand",
    "stream_speed_flags": "daily_top_speeds",
    "stream_driving_sessions": "driving_sessions",
    "stream_speeding_en_route": "speeding_en_route",
    "stream_branch_sla": "sliding_branch_sla",
    "stream_ticket_dedup": "distinct_tickets",
    "stream_ticket_state": "ticket_state",
    "stream_worker_day_bonus": "worker_day_bonus",
    "stream_attendance_standing": "attendance_standing",
}
REPORT_DATES = {"daily_run_send": date(2025, 8, 15)}

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if files(sql).joinpath(f"{SQL_EQUIVALENTS.get(name, name)}.sql").is_file()
]


@pytest.fixture(scope="module", params=["rough_dir", "dense_dir"])
def comparisons(request, spark):
    """Return a completed future per selected query. Comparisons are small, so run concurrently."""
    input_dir = request.getfixturevalue(request.param)

    def compare(name):
        report_date = REPORT_DATES.get(name, REPORT_DATE)
        statement = sql.statement(SQL_EQUIVALENTS.get(name, name), report_date)
        assert_matches_sql(QUERIES[name](spark, input_dir), statement, input_dir)

    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = {test.callspec.params["name"] for test in tests}
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected_queries)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
