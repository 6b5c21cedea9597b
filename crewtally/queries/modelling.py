"""Queries for predictions, forecasts and worker comparisons."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewtally.models import accrual, forecast, pace, predictions, segments, suspects
from crewtally.operators.attendance import WORKER_FORTNIGHT
from crewtally.operators.daily import daily_bonus
from crewtally.periods import Fortnight, days_between
from crewtally.plans.fortnight_close import settle_fortnights
from crewtally.policy import CollectiveGoals
from crewtally.queries.common import (
    build_bonus_rows,
    cast_decimals_to_double,
    open_sources,
    resolve_output_folder,
)
from crewtally.queries.defaults import (
    FORECAST_START,
    GOALS,
    REPORT_DATE,
    TRAINING_CUTOFF,
)


def sla_breach_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Train and store a model of missed service levels, and score the tickets after the cutoff."""
    services = open_sources(spark, data_dir).services
    return predictions.backtest_sla_breaches(
        services, cutoff, resolve_output_folder(spark, warehouse)
    )


def swap_likelihood_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Train and save a vehicle swap model, and score the support tickets after the cutoff."""
    services = open_sources(spark, data_dir).services
    return predictions.backtest_swaps(
        services, cutoff, resolve_output_folder(spark, warehouse)
    )


def travel_time_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Train and save a travel time model, and score the dispatches after the cutoff."""
    services = open_sources(spark, data_dir).services
    return predictions.backtest_travel_times(
        services, cutoff, resolve_output_folder(spark, warehouse)
    )


def attendance_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Train and save an attendance incident model, and score the workdays after the cutoff."""
    shifts = open_sources(spark, data_dir).shifts
    return predictions.backtest_attendance(
        shifts, cutoff, resolve_output_folder(spark, warehouse)
    )


def branch_demand_forecast(
    spark: SparkSession, data_dir: str, *, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each branch's daily ticket volume for the week beginning on ``start``."""
    return forecast.forecast_branch_demand(
        open_sources(spark, data_dir).services, start
    )


def payout_accrual_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    goals: CollectiveGoals = GOALS,
) -> DataFrame:
    """Compare each earner's final payout with the forecast made partway through the fortnight."""
    sources = open_sources(spark, data_dir)
    period = Fortnight.of(report_date)
    tables = (
        sources.services,
        sources.shifts,
        sources.telemetry,
        sources.excluded_workers,
    )
    daily_bonuses = daily_bonus(*tables, days=days_between(period.first, period.last))
    actual_payouts = settle_fortnights(daily_bonuses, sources, goals, [period])
    joined = accrual.forecast_payouts(sources, report_date, goals).join(
        actual_payouts, WORKER_FORTNIGHT
    )
    payout_exprs = ("payout_so_far", "payout AS actual_payout", "forecast_payout")
    return cast_decimals_to_double(joined.selectExpr(*WORKER_FORTNIGHT, *payout_exprs))


def worker_adjusted_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each worker's time on site, controlling for their mix of service types."""
    return pace.worker_adjusted_pace(open_sources(spark, data_dir).services)


def worker_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster workers into five segments by work profile."""
    sources = open_sources(spark, data_dir)
    profiles = segments.build_worker_profiles(
        sources.services, sources.excluded_workers
    )
    return segments.worker_segments(profiles)


def bonus_gaming_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank workers for investigation by how anomalous their ticket patterns are."""
    sources = open_sources(spark, data_dir)
    return cast_decimals_to_double(
        suspects.rank_gaming_suspects(
            build_bonus_rows(sources), sources.services, sources.telemetry
        )
    )


def suspect_hit_rates(
    spark: SparkSession, data_dir: str, *, bands: int = 10
) -> DataFrame:
    """Compute how often spot checks confirmed bonus gaming per rank band (deciles by default)."""
    reviews = open_sources(spark, data_dir).conduct_reviews
    return suspects.compute_suspect_hit_rates(
        bonus_gaming_suspects(spark, data_dir), reviews, bands
    )
