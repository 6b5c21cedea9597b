"""Tests for forecasting payouts partway through a fortnight."""

import numpy as np
import pytest

from crewtally import Sources
from crewtally.models.accrual import forecast_payouts
from crewtally.policy import CollectiveGoals
from crewtally.queries import modelling, sql
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.samples import (
    STAFFING_PLAN,
    at,
    aug,
    read_rows,
    shift,
    tickets,
    trip,
    write_tables,
)

AS_OF_COLUMNS = {
    "services": "loaded_at",
    "shifts": "shift_date",
    "telemetry": "started_at",
    "tool_losses": "loss_date",
}


def test_forecast_beats_linear_extrapolation_and_approximates_total(
    spark, data_dir, record_property
):
    forecast_pdf = modelling.payout_accrual_forecast(
        spark, str(data_dir / "sf0.1")
    ).toPandas()
    forecast = forecast_pdf.forecast_payout
    actual = forecast_pdf.actual_payout
    error_ratio = np.linalg.norm(forecast - actual) / np.linalg.norm(
        forecast_pdf.payout_so_far * 16 / 5 - actual
    )
    record_property(
        "error and total",
        (len(forecast_pdf), error_ratio, forecast.sum() / actual.sum()),
    )
    assert len(forecast_pdf) >= 500
    assert (forecast >= 0).all()
    assert error_ratio <= 0.8
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_payouts_match_sql_and_forecast_ignores_future_data(spark, rough_dir, tmp_path):
    tables = {
        name: read_rows(rough_dir, name) for name in ("branch_plan", "excluded_workers")
    }
    for name, time_column in AS_OF_COLUMNS.items():
        tables[name] = [
            row
            for row in read_rows(rough_dir, name)
            if str(row[time_column]) < "2025-08-08"
        ]
    snapshot_dir = write_tables(tmp_path, **tables)
    full_df, snapshot_df = (
        modelling.payout_accrual_forecast(spark, input_dir, report_date=aug(7)).cache()
        for input_dir in (rough_dir, snapshot_dir)
    )
    assert_same_rows(
        *(
            collect_sorted_tuples(df.drop("actual_payout"))
            for df in (full_df, snapshot_df)
        )
    )

    worker_ids = ", ".join(
        str(worker_id) for (worker_id,) in collect_sorted_tuples(full_df, "worker_id")
    )
    payouts_sql = (
        f"FROM ({sql.statement('fortnight_payout')}) WHERE fortnight = '2025-08-Q1'"
    )
    accrued_sql = f"SELECT worker_id, payout AS payout_so_far {payouts_sql}"
    actual_sql = f"SELECT worker_id, payout AS actual_payout {payouts_sql} AND worker_id IN ({worker_ids})"
    assert_matches_sql(
        full_df.select("worker_id", "payout_so_far"), accrued_sql, snapshot_dir
    )
    assert_matches_sql(
        full_df.select("worker_id", "actual_payout"), actual_sql, rough_dir
    )


@pytest.mark.parametrize("day", [20, 31])
def test_new_workers_keep_accruing_unless_fortnight_is_forfeited_or_ended(
    spark, tmp_path, day
):
    input_dir = write_tables(
        tmp_path,
        services=[
            row
            for worker_id in range(4)
            for row in tickets(5, day, worker_id=worker_id)
        ],
        shifts=[
            *(shift(day, worker_id=w) for w in (0, 2, 3)),
            shift(day, login_status="Falta"),
        ],
        telemetry=[trip(at(day, "11:20"), 130.0, worker_id=2)],
        branch_plan=STAFFING_PLAN,
    )
    forecast_df = forecast_payouts(
        Sources.in_folder(spark, input_dir), aug(day), CollectiveGoals(0.9, 0.0)
    )
    # The overall 50% daily forfeiture rate acts as a 60-day prior, updated with the worker's one non-forfeiting day.
    expected = round(40 * (32 - day) * (1 - 30 / 61) ** (31 - day), 2)
    actual = collect_sorted_tuples(
        forecast_df, "worker_id", "payout_so_far", "forecast_payout"
    )
    assert actual == [(0, 40, expected), (1, 0, 0), (2, 0, 0), (3, 40, expected)]
