"""Tests that queries on empty tables keep their columns and return no rows or zero-filled rows."""

import pytest

from crewtally.queries.index import QUERIES
from tests.samples import write_tables

EXPECTED_ROWS = {
    "penalty_ledger": 0,
    "daily_bonus_live_refresh": 0,
    "branch_payout_charges": 0,
    "payout_accrual_forecast": 0,
    "notification_delivery": 0,
    "ticket_feed_upsert": 0,
    "stream_driving_sessions": 0,
    "employee_identity_groups": 0,
    "worker_adjusted_pace": 0,
    "worker_segments": 0,
    "collective_goal_sweep": 20,
    "source_quality_report": 12,
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_on_empty_tables(spark, tmp_path, name):
    result = QUERIES[name](spark, write_tables(tmp_path))
    assert result.columns
    assert len(result.collect()) == EXPECTED_ROWS[name]
