"""The scheme's four predictions: missed service levels, swaps, travel times and attendance.

Each has a function that opens its model, to be trained or used for scoring, and a backtest that
trains and stores it on what was known before a cutoff and then scores what followed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import to_flag, alias_columns
from crewtally.functions.conduct import was_absent, was_late_or_left_early
from crewtally.functions.dates import minutes_between, timestamp_ntz_lit
from crewtally.functions.tickets import is_countable, within_sla
from crewtally.models.effects import DurationModel, EffectsModel, ProbabilityModel
from crewtally.operators.attendance import filter_workday_shifts
from crewtally.operators.tickets import ROSTER_DAY
from crewtally.policy import DEFAULT_POLICY, Policy


def sla_breach_model(spark: SparkSession, warehouse: str) -> EffectsModel:
    """Whether a ticket will miss the service level, from what is known when it is opened."""
    return ProbabilityModel(
        spark,
        warehouse,
        "sla_breach",
        hour_and_vehicle=F.concat_ws("/", F.hour("opened_at"), "vehicle"),
        service_type="service_type",
        branch="branch",
        worker="worker_id",
    )


def backtest_sla_breaches(
    services: DataFrame, cutoff: date, warehouse: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return tickets opened on or after ``cutoff`` with ``breached`` and ``breach_probability``."""
    tickets = services.filter("opened_at <= completed_at").withColumn(
        "breached", to_flag(~within_sla(policy))
    )
    train_df, test_df = _train_test_split(
        tickets, cutoff, known_at="completed_at", asked_at="opened_at"
    )
    model = sla_breach_model(services.sparkSession, warehouse)
    model.train(train_df, "breached")
    return model.score(test_df, "breach_probability").select(
        "service_id", "opened_at", "breached", "breach_probability"
    )


def swap_model(spark: SparkSession, warehouse: str) -> EffectsModel:
    """Return the support ticket swap model. Worker is not a feature, as swaps affect their pay."""
    return ProbabilityModel(
        spark,
        warehouse,
        "swap_likelihood",
        service_type="service_type",
        type_and_vehicle=F.concat_ws("/", "service_type", "vehicle"),
        branch="branch",
    )


def backtest_swaps(services: DataFrame, cutoff: date, warehouse: str) -> DataFrame:
    """Return closed support tickets opened on or after ``cutoff`` with ``swap_probability``."""
    tickets = services.filter(
        is_countable()
        & (F.col("service_group") == codes.SUPPORT)
        & F.col("swap_done").isin(0, 1)
    )
    train_df, test_df = _train_test_split(
        tickets, cutoff, known_at="opened_at", asked_at="opened_at"
    )
    model = swap_model(services.sparkSession, warehouse)
    model.train(train_df, "swap_done")
    return model.score(test_df, "swap_probability").select(
        "service_id", "opened_at", "service_type", "swap_done", "swap_probability"
    )


def travel_time_model(spark: SparkSession, warehouse: str) -> EffectsModel:
    """Return the model of a ticket's typical time from dispatch to arrival, in minutes."""
    return DurationModel(
        spark,
        warehouse,
        "travel_time",
        hour_and_vehicle=F.concat_ws("/", F.hour("opened_at"), "vehicle"),
        branch="branch",
        worker="worker_id",
    )


def backtest_travel_times(
    services: DataFrame, cutoff: date, warehouse: str
) -> DataFrame:
    """Return tickets dispatched on or after ``cutoff`` with ``travel_min`` and ``predicted_min``."""
    tickets = services.filter("dispatched_at <= arrived_at").withColumn(
        "travel_min", minutes_between("dispatched_at", "arrived_at")
    )
    train_df, test_df = _train_test_split(
        tickets, cutoff, known_at="arrived_at", asked_at="dispatched_at"
    )
    model = travel_time_model(services.sparkSession, warehouse)
    model.train(train_df, "travel_min")
    return model.score(test_df, "predicted_min").select(
        "service_id", "dispatched_at", "travel_min", "predicted_min"
    )


def attendance_risk_model(spark: SparkSession, warehouse: str) -> EffectsModel:
    """Return the risk model for absence, lateness or early departure on a scheduled workday."""
    return ProbabilityModel(
        spark,
        warehouse,
        "attendance_risk",
        weekday=F.weekday("shift_date"),
        planned_hours=F.concat_ws("-", "start_s", "end_s"),
        worker="worker_id",
    )


def backtest_attendance(shifts: DataFrame, cutoff: date, warehouse: str) -> DataFrame:
    """Return workdays on or after ``cutoff`` with ``incident`` and ``incident_probability``."""
    workday_aggs = alias_columns(
        start_s="min(start_s)",
        end_s="max(end_s)",
        incident=F.max(to_flag(was_absent() | was_late_or_left_early())),
    )
    workdays = filter_workday_shifts(shifts).groupBy(*ROSTER_DAY).agg(*workday_aggs)
    train_df, test_df = _train_test_split(
        workdays, cutoff, known_at="shift_date", asked_at="shift_date"
    )
    model = attendance_risk_model(shifts.sparkSession, warehouse)
    model.train(train_df, "incident")
    return model.score(test_df, "incident_probability").select(
        *ROSTER_DAY, "incident", "incident_probability"
    )


def _train_test_split(
    df: DataFrame, cutoff: date, known_at: str, asked_at: str
) -> tuple[DataFrame, DataFrame]:
    """Split into train (label known before ``cutoff``) and test (started on or after it) sets."""
    cutoff_ts = timestamp_ntz_lit(cutoff)
    return df.filter(F.col(known_at) < cutoff_ts), df.filter(
        F.col(asked_at) >= cutoff_ts
    )
