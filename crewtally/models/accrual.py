"""Forecast final payouts partway through a fortnight so that the cost can be accrued.

The forecast applies the scheme's deduction rules. It projects earnings to date forward at a
per-worker daily rate, less the expected deductions for lateness (which forfeits the highest-paid
days) and lost tools. The result is weighted by the probability of no absence and no severe
speeding in the remaining days.

Per-worker rates are estimated from recent history and shrunk towards the global rates, more
strongly for workers with less history. A new worker therefore gets the global rates.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.functions.dates import date_in
from crewtally.operators.attendance import WORKER_FORTNIGHT, find_attendance_incidents
from crewtally.operators.daily import daily_bonus
from crewtally.operators.penalties import compute_eligible_bonus
from crewtally.operators.settlement import collective_gate, fortnight_payout
from crewtally.periods import Fortnight, days_between
from crewtally.policy import DEFAULT_POLICY, CollectiveGoals, Policy
from crewtally.sources.inputs import Sources
from crewtally.sources.scratch import materialize

# Prior strength for each daily rate: the weight of the global rate, in days. Rarer events need a
# stronger prior because a single worker's history is less informative.
_PRIOR_DAYS = {"earned": 10, "late": 30, "absent": 60, "severe": 60, "tools": 1000}
# A worker with no roster row in this many most recent days is assumed to have left.
_ATTRITION_DAYS = 3
_BONUS_COLUMNS = ["business_date", "shift_kind", "branch", "gross_bonus", "net_bonus"]
_CONDUCT_COLUMNS = ["severe_speeding", "headcount", "sla_share", "recovery_rate"]


def forecast_payouts(
    sources: Sources,
    report_date: date,
    goals: CollectiveGoals,
    policy: Policy = DEFAULT_POLICY,
    history_days: int = 60,
) -> DataFrame:
    """Return ``payout_so_far`` and ``forecast_payout`` per earner in the report date's fortnight.

    Reads only data known by the end of ``report_date`` and estimates rates from the last
    ``history_days`` days. The forecast is never null or negative. It is 0 once the fortnight is
    forfeited, and equals ``payout_so_far`` on the fortnight's last day.
    """
    snapshot = sources.known_by(report_date)
    period = Fortnight.of(report_date)
    history_dates = days_between(
        min(report_date - timedelta(history_days - 1), period.first), report_date
    )
    tables = (
        snapshot.services,
        snapshot.shifts,
        snapshot.telemetry,
        snapshot.excluded_workers,
    )
    daily = daily_bonus(*tables, policy, days_between(history_dates[0], period.last))
    eligible = compute_eligible_bonus(daily, snapshot.branch_plan, policy)
    eligible = materialize(
        eligible.select(*WORKER_FORTNIGHT, *_BONUS_COLUMNS, *_CONDUCT_COLUMNS)
    )
    shifts = snapshot.shifts.filter(date_in("shift_date", history_dates))
    losses = snapshot.tool_losses.filter(date_in("loss_date", history_dates))

    current_bonuses = eligible.filter(F.col("fortnight") == period.id)
    payouts_to_date = fortnight_payout(current_bonuses, shifts, losses, goals, policy)
    history = _summarise_worker_history(
        collective_gate(eligible, goals, policy), shifts, losses, period
    )
    workers = materialize(payouts_to_date.join(history, "worker_id"))
    global_totals = workers.agg(*sum_columns("days", *_PRIOR_DAYS)).first()

    def smoothed_rate(name: str) -> Column:
        prior = (
            _PRIOR_DAYS[name]
            * (global_totals[name] or 0)
            / (global_totals["days"] or 1)
        )
        return (F.col(name) + prior) / (F.col("days") + _PRIOR_DAYS[name])

    is_active = F.col("last_rostered") > report_date - timedelta(_ATTRITION_DAYS)
    days_left = F.when(is_active, (period.last - report_date).days).otherwise(0)
    daily_gain = (
        smoothed_rate("earned")
        - smoothed_rate("late") * F.col("good_day")
        - smoothed_rate("tools")
    )
    balance = (
        F.col("payout") + F.col("tool_deduction") - F.greatest("tools_so_far", F.lit(0))
    )
    no_forfeit_prob = F.pow(
        F.greatest(1 - smoothed_rate("absent") - smoothed_rate("severe"), F.lit(0)),
        days_left,
    )
    expected_payout = no_forfeit_prob * F.greatest(
        balance + days_left * daily_gain, F.lit(0)
    )
    forecast = F.when(F.col("is_forfeited"), 0.0).otherwise(F.round(expected_payout, 2))
    output_cols = alias_columns(payout_so_far="payout", forecast_payout=forecast)
    return workers.select(*WORKER_FORTNIGHT, *output_cols)


def _summarise_worker_history(
    gated_bonuses: DataFrame,
    shifts: DataFrame,
    tool_losses: DataFrame,
    period: Fortnight,
) -> DataFrame:
    """Aggregate each worker's ``days`` of history, rate numerators and current status."""
    released_bonus = "double(if(released, net_bonus, 0))"
    bonus_cols = alias_columns(
        earned=released_bonus, net="double(net_bonus)", severe="severe_speeding"
    )
    incident_cols = alias_columns(absent="int(absent)", late="int(late)")
    events = gated_bonuses.select(
        "worker_id", *alias_columns(day="business_date"), *bonus_cols
    )
    for source_events in (
        shifts.select("worker_id", *alias_columns(day="shift_date", rostered="1")),
        find_attendance_incidents(shifts).select(
            "worker_id", *alias_columns(day="shift_date"), *incident_cols
        ),
        tool_losses.select(
            "worker_id", *alias_columns(day="loss_date", tools="double(amount)")
        ),
    ):
        events = events.unionByName(source_events, allowMissingColumns=True)
    flags = alias_columns(
        **{name: f"max({name})" for name in ("rostered", "absent", "late", "severe")}
    )
    worker_days = (
        events.filter("worker_id IS NOT NULL").fillna(0).groupBy("worker_id", "day")
    )
    worker_days = worker_days.agg(*sum_columns("earned", "net", "tools"), *flags)

    is_current = f"day >= DATE '{period.first}'"
    summary_aggs = alias_columns(
        days="count(*)",
        last_rostered="max(if(rostered = 1, day, NULL))",
        # Lateness forfeits the highest-paid days, so weight each day by its bonus.
        good_day="zeroifnull(try_divide(sum(net * earned), sum(net)))",
        tools_so_far=f"sum(if({is_current}, tools, 0))",
        is_forfeited=f"bool_or({is_current} AND absent + severe > 0)",
    )
    return worker_days.groupBy("worker_id").agg(
        *summary_aggs, *sum_columns(*_PRIOR_DAYS)
    )
