"""Forfeits for absence and lateness within a fortnight.

An absence forfeits all of the fortnight's bonus. Without one, each late day forfeits the best
daily bonus that is still left. Only workers who earned something are penalised.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import to_money, alias_columns
from crewtally.functions.dates import fortnight_end, fortnight_id
from crewtally.operators.attendance import WORKER_FORTNIGHT
from crewtally.operators.branches import filter_eligible_branches
from crewtally.periods import LONGEST_FORTNIGHT_DAYS
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.skewsafe.joins import lookup_join
from crewtally.skewsafe.running import running_sum

Basis = Literal["net", "gross"]

_BASIS_COLUMNS = {"net": "net_bonus", "gross": "gross_bonus"}


def compute_eligible_bonus(
    daily: DataFrame, branch_plan: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Daily rows of branches in the scheme, with their ``fortnight`` and ``net_bonus``.

    The net bonus is what is left after speeding, which costs the whole day.
    """
    net = F.when(F.col("speeding") == 1, 0).otherwise(F.col("gross_bonus"))
    in_scheme = lookup_join(
        daily, filter_eligible_branches(branch_plan, policy), ["branch"], "semi"
    )
    return in_scheme.filter("business_date IS NOT NULL").withColumns(
        {"fortnight": fortnight_id("business_date"), "net_bonus": net}
    )


def rank_bonuses(eligible: DataFrame) -> DataFrame:
    """Add ``bonus_rank``: the order in which late days take a worker's rows of a fortnight."""
    ranked = running_sum(
        eligible, WORKER_FORTNIGHT, _bonus_rank_order(), bonus_rank=F.lit(1)
    )
    return ranked.withColumn("bonus_rank", F.col("bonus_rank").cast("int"))


def get_top_bonuses(
    eligible: DataFrame, period: Sequence[str] = WORKER_FORTNIGHT
) -> DataFrame:
    """The rows of :func:`rank_bonuses` that late days can reach: one per date of a fortnight.

    Each task drops all but its own best rows before the shuffle.
    """
    place = F.row_number().over(
        Window.partitionBy(*period).orderBy(*_bonus_rank_order())
    )
    ranked = eligible.withColumn("bonus_rank", place)
    return ranked.filter(F.col("bonus_rank") <= LONGEST_FORTNIGHT_DAYS)


def penalty_ledger(
    eligible: DataFrame, incidents: DataFrame, basis: Basis = "net"
) -> DataFrame:
    """One row per forfeit, for every fortnight of the input.

    An absence gives one row that lists the absent ``days``. Lateness gives one row per late
    ``day``, for as long as the worker has bonus rows; the earliest day takes the largest amount.
    """
    if basis not in _BASIS_COLUMNS:
        raise ValueError(f"basis must be 'net' or 'gross', not {basis!r}")
    return _build_ledger(eligible, incidents, {"amount_lost": _BASIS_COLUMNS[basis]})


def build_net_and_gross_ledger(eligible: DataFrame, incidents: DataFrame) -> DataFrame:
    """The net ledger, with what each row would cost on the gross basis as ``amount_lost_gross``."""
    amounts = {"amount_lost": "net_bonus", "amount_lost_gross": "gross_bonus"}
    return _build_ledger(eligible, incidents, amounts)


def penalty_summary(
    ledger: DataFrame, period: Sequence[str] = WORKER_FORTNIGHT
) -> DataFrame:
    """A ledger's losses by kind. An absence that forfeits nothing does not lose the fortnight."""
    absence, lateness = (
        to_money(
            F.sum(F.when(F.col("kind") == kind, F.col("amount_lost")).otherwise(0))
        )
        for kind in (codes.ABSENCE, codes.LATENESS)
    )
    return ledger.groupBy(*period).agg(
        *alias_columns(
            lost_fortnight=absence > 0, absence_loss=absence, lateness_loss=lateness
        )
    )


def build_penalty_history(eligible: DataFrame, incidents: DataFrame) -> DataFrame:
    """The penalty summary as it stood on every ``report_date`` of every fortnight."""
    period = ["worker_id", "report_date", "fortnight"]
    amounts = {"amount_lost": "net_bonus"}
    offences = _collect_incident_dates(incidents)
    first_offence = F.array_min(F.concat("absent_dates", "late_dates"))
    report_dates = F.sequence(
        F.greatest("business_date", first_offence), fortnight_end("business_date")
    )
    # A row is repeated for the rest of its fortnight only after the last shuffle that it needs.
    replayed = (
        _daily_amounts(eligible)
        .repartition(*WORKER_FORTNIGHT)
        .join(offences, WORKER_FORTNIGHT)
        .withColumn("report_date", F.explode(report_dates))
    )
    known_by_then = {
        dates: F.expr(f"filter({dates}, day -> day <= report_date)")
        for dates in ("absent_dates", "late_dates")
    }
    cases = _aggregate_forfeitable_amounts(replayed, period, amounts).join(
        offences, WORKER_FORTNIGHT
    )
    return penalty_summary(
        _build_forfeit_rows(cases.withColumns(known_by_then), period, amounts), period
    )


def _bonus_rank_order() -> list[Column | str]:
    return [
        F.desc("net_bonus"),
        "business_date",
        "shift_kind",
        "branch",
        F.desc("gross_bonus"),
    ]


def _build_ledger(
    eligible: DataFrame, incidents: DataFrame, amounts: Mapping[str, str]
) -> DataFrame:
    stakes = _aggregate_forfeitable_amounts(
        _daily_amounts(eligible), WORKER_FORTNIGHT, amounts
    )
    cases = stakes.join(_collect_incident_dates(incidents), WORKER_FORTNIGHT)
    return _build_forfeit_rows(cases, WORKER_FORTNIGHT, amounts)


def _collect_incident_dates(incidents: DataFrame) -> DataFrame:
    """Each worker's absent and late dates per fortnight, in order: sixteen of each at most."""
    return incidents.groupBy(*WORKER_FORTNIGHT).agg(
        *alias_columns(
            absent_dates="sort_array(collect_set(if(absent, shift_date, NULL)))",
            late_dates="sort_array(collect_set(if(late, shift_date, NULL)))",
        )
    )


def _daily_amounts(eligible: DataFrame) -> DataFrame:
    """Each worker's distinct amounts per date, with the number of ``bonus_rows`` that pay them.

    A shared login is paid for the same tickets under every name on its roster, so however many
    rows it has, they come to a few amounts.
    """
    alike = [*WORKER_FORTNIGHT, "business_date", "gross_bonus", "net_bonus"]
    return eligible.groupBy(*alike).agg(*alias_columns(bonus_rows="count(*)"))


def _aggregate_forfeitable_amounts(
    paid: DataFrame, period: Sequence[str], amounts: Mapping[str, str]
) -> DataFrame:
    """What each earner can lose in a period: per amount, its total and its largest values."""
    rows = Window.partitionBy(*period)
    places, stakes = {}, {}
    for loss, bonus in amounts.items():
        places[f"{loss}_place"] = F.row_number().over(rows.orderBy(F.desc(bonus)))
        repeats = (
            f"array_repeat({bonus}, int(least(bonus_rows, {LONGEST_FORTNIGHT_DAYS})))"
        )
        reachable = f"if({loss}_place <= {LONGEST_FORTNIGHT_DAYS}, {repeats}, NULL)"
        stakes[f"{loss}_total"] = f"sum({bonus} * bonus_rows)"
        stakes[f"{loss}_best"] = (
            f"sort_array(flatten(collect_list({reachable})), false)"
        )
    return (
        paid.withColumns(places)
        .groupBy(*period)
        .agg(*alias_columns(**stakes, earner="bool_or(gross_bonus > 0)"))
        .filter("earner")
    )


def _build_forfeit_rows(
    cases: DataFrame, period: Sequence[str], amounts: Mapping[str, str]
) -> DataFrame:
    """Turn each worker's stakes and incident dates into ledger rows."""
    absent = F.size("absent_dates") > 0
    charged_days = F.when(absent, F.array(F.lit(None))).otherwise(
        F.slice("late_dates", 1, F.size("amount_lost_best"))
    )
    losses = {
        loss: to_money(
            F.when(absent, F.col(f"{loss}_total")).otherwise(
                F.get(f"{loss}_best", "turn")
            )
        )
        for loss in amounts
    }
    return cases.select(
        "*", F.posexplode(charged_days).alias("turn", "late_date")
    ).select(
        *period,
        *alias_columns(
            kind=F.when(absent, codes.ABSENCE).otherwise(codes.LATENESS),
            **losses,
            days=F.when(
                absent, F.array_join(F.col("absent_dates").cast("array<string>"), ",")
            ),
            day="string(late_date)",
        ),
    )
