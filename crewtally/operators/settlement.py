"""Apply deductions to a fortnight's gross bonus to compute the payout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import to_money, alias_columns
from crewtally.functions.dates import fortnight_id
from crewtally.operators.attendance import WORKER_FORTNIGHT, find_attendance_incidents
from crewtally.operators.penalties import get_top_bonuses, rank_bonuses
from crewtally.policy import DEFAULT_POLICY, CollectiveGoals, Policy
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize

PAYOUT_AMOUNTS = [
    "gross",
    "speeding_loss",
    "attendance_loss",
    "gate_loss",
    "severe_loss",
    "tool_deduction",
    "payout",
]

_BONUS_ROW_COLUMNS = [
    "business_date",
    "shift_kind",
    "branch",
    "gross_bonus",
    "net_bonus",
]


def collective_gate(
    daily: DataFrame, goals: CollectiveGoals, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check each bonus row's collective metrics against the release thresholds.

    Adds ``released``, ``released_bonus`` and ``blocked_by``, which names the first failed check.
    """
    meets_recovery_goal = F.col("recovery_rate").between(
        goals.min_recovery_rate, goals.max_recovery_rate
    )
    blocked_by = (
        F.when(F.col("headcount").isNull(), "no_metrics")
        .when(F.col("headcount") < policy.min_branch_staff, "headcount")
        .when(F.col("sla_share") < goals.min_sla_share, "sla")
        .when(~meets_recovery_goal, "recovery")
    )
    is_released = blocked_by.isNull()
    return daily.withColumns(
        {
            "released": is_released,
            "blocked_by": blocked_by,
            "released_bonus": F.when(is_released, F.col("gross_bonus")).otherwise(0),
        }
    )


def severe_speed_forfeits(eligible: DataFrame) -> DataFrame:
    """Compute the fortnight net bonus forfeited for severe speeding on a day with a bonus row."""
    per_fortnight = eligible.groupBy(*WORKER_FORTNIGHT).agg(
        *alias_columns(
            # The set is bounded: a fortnight has at most 16 dates.
            severe_dates="collect_set(if(severe_speeding = 1, business_date, NULL))",
            forfeited=to_money(F.sum("net_bonus")),
        )
    )
    return per_fortnight.filter("size(severe_dates) > 0").select(
        *WORKER_FORTNIGHT,
        *alias_columns(
            severe_days="bigint(size(severe_dates))",
            first_severe_date="array_min(severe_dates)",
        ),
        "forfeited",
    )


def compute_tool_costs(tool_losses: DataFrame) -> DataFrame:
    """Sum the cost of lost tools per worker and fortnight, net of refunds."""
    return tool_losses.groupBy(
        "worker_id", fortnight_id("loss_date").alias("fortnight")
    ).agg(*alias_columns(tool_cost="sum(amount)"))


def fortnight_payout(
    eligible: DataFrame,
    shifts: DataFrame,
    tool_losses: DataFrame,
    goals: CollectiveGoals,
    policy: Policy = DEFAULT_POLICY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each worker's fortnight payout to the cent; payout and deductions sum to ``gross``.

    Each row's net bonus is deducted at most once, under the first rule that applies: attendance,
    the collective gate, then severe speeding. Tool costs are deducted from the remaining balance,
    and any excess is not carried over. Row versions that differ in ``by`` are settled separately.
    """
    group_keys = [*WORKER_FORTNIGHT, *by]
    bonus_rows = _prepare_settlement_rows(eligible, goals, policy, group_keys)
    totals = bonus_rows.groupBy(*group_keys).agg(
        *alias_columns(
            gross="sum(gross_bonus)",
            net="sum(net_bonus)",
            withheld="sum(if(released, 0, net_bonus))",
            severe="bool_or(severe_speeding = 1)",
        )
    )
    payout_columns = alias_columns(
        speeding_loss="gross - net",
        attendance_loss="if(absent, net, coalesce(late_net, 0))",
        gate_loss="if(absent, 0, withheld - coalesce(late_withheld, 0))",
        severe_loss="if(severe, net - attendance_loss - gate_loss, 0)",
        balance="net - attendance_loss - gate_loss - severe_loss",
        tool_deduction="least(greatest(tool_cost, 0), balance)",
        payout="balance - tool_deduction",
    )
    return (
        totals.join(
            _compute_attendance_deductions(bonus_rows, shifts, group_keys),
            group_keys,
            "left",
        )
        .join(compute_tool_costs(tool_losses), WORKER_FORTNIGHT, "left")
        .select("*", *payout_columns)
        .select(
            *group_keys, *(to_money(F.col(name)).alias(name) for name in PAYOUT_AMOUNTS)
        )
    )


def build_payout_lines(
    eligible: DataFrame,
    shifts: DataFrame,
    goals: CollectiveGoals,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the payslip line items for :func:`fortnight_payout`, one per bonus row.

    ``lost_to`` is the first deduction rule that applies, or null if the row is paid. A worker's
    ``kept`` amounts sum to the payout before tool deductions.
    """
    bonus_rows = _prepare_settlement_rows(eligible, goals, policy, WORKER_FORTNIGHT)
    conduct = (
        bonus_rows.groupBy(*WORKER_FORTNIGHT)
        .agg(*alias_columns(severe="bool_or(severe_speeding = 1)"))
        .join(_find_attendance_violations(shifts), WORKER_FORTNIGHT, "left")
    )
    deduction_reason = (
        F.when(F.expr("net_bonus < gross_bonus"), "speeding")
        .when(F.expr("absent_days > 0"), "absence")
        .when(F.expr("late_days >= bonus_rank"), "lateness")
        .when(~F.col("released"), "collective_gate")
        .when(F.col("severe"), "severe_speeding")
    )
    outcome_columns = alias_columns(
        lost_to=deduction_reason, kept="if(lost_to IS NULL, net_bonus, 0)"
    )
    lines = lookup_join(rank_bonuses(bonus_rows), conduct, WORKER_FORTNIGHT)
    return lines.select(
        *WORKER_FORTNIGHT, "bonus_rank", *_BONUS_ROW_COLUMNS, *outcome_columns
    )


def payout_corrections(paid: DataFrame, due: DataFrame) -> DataFrame:
    """Return the workers whose payout differs between two settlements of the same fortnights.

    A positive ``correction`` is owed to the worker; a negative one is an overpayment.
    """
    tagged = paid.withColumn("version", F.lit("paid")), due.withColumn(
        "version", F.lit("due")
    )
    return diff_payout_versions(DataFrame.unionByName(*tagged))


def diff_payout_versions(payouts: DataFrame) -> DataFrame:
    """Compute corrections from payouts whose ``version`` is ``paid`` or ``due``.

    See :func:`payout_corrections` for the sign convention.
    """
    sums = {
        v: to_money(F.expr(f"sum(if(version = '{v}', payout, 0))"))
        for v in ("paid", "due")
    }
    totals = payouts.groupBy(*WORKER_FORTNIGHT).agg(*alias_columns(**sums))
    return totals.filter("paid <> due").withColumn(
        "correction", to_money(F.expr("due - paid"))
    )


def _prepare_settlement_rows(
    eligible: DataFrame,
    goals: CollectiveGoals,
    policy: Policy,
    group_keys: Sequence[str],
) -> DataFrame:
    """Materialize the columns needed for settlement, since the rows are both summed and ranked."""
    gated = collective_gate(eligible, goals, policy)
    return materialize(
        gated.select(*group_keys, *_BONUS_ROW_COLUMNS, "released", "severe_speeding")
    )


def _find_attendance_violations(shifts: DataFrame) -> DataFrame:
    """Count ``absent_days`` and ``late_days`` for each worker and fortnight with an incident."""
    counts = alias_columns(absent_days="count_if(absent)", late_days="count_if(late)")
    return find_attendance_incidents(shifts).groupBy(*WORKER_FORTNIGHT).agg(*counts)


def _compute_attendance_deductions(
    bonus_rows: DataFrame, shifts: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the ``absent`` flag and lateness deduction for workers with attendance violations.

    ``late_withheld`` is the part of that deduction that the collective gate also withholds.
    """
    is_forfeited = "bonus_rank <= late_days"
    aggregations = alias_columns(
        absent="bool_or(absent_days > 0)",
        late_net=f"sum(net_bonus) FILTER (WHERE {is_forfeited})",
        late_withheld=f"sum(net_bonus) FILTER (WHERE {is_forfeited} AND NOT released)",
    )
    top_bonuses = get_top_bonuses(bonus_rows, group_keys).join(
        _find_attendance_violations(shifts), WORKER_FORTNIGHT
    )
    return top_bonuses.groupBy(*group_keys).agg(*aggregations)
