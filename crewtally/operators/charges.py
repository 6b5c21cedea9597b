"""Allocate the cost of each payout to the branches whose tickets earned it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import (
    decimal_lit,
    to_money,
    alias_columns,
    sum_columns,
)
from crewtally.functions.conduct import shift_kind
from crewtally.functions.dates import fortnight_id
from crewtally.functions.tickets import (
    business_date,
    is_countable,
    ticket_dates,
    ticket_points,
)
from crewtally.operators.attendance import WORKER_FORTNIGHT
from crewtally.operators.branches import filter_eligible_branches
from crewtally.operators.tickets import ROSTER_DAY
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.skewsafe.joins import lookup_join
from crewtally.skewsafe.shares import allocate_proportionally
from crewtally.sources.scratch import materialize

CHARGE_KEY = [*WORKER_FORTNIGHT, "roster_branch", "served_branch"]


def compute_served_points(
    services: DataFrame,
    shifts: DataFrame,
    branch_plan: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Sum bonus ``points`` by worker, fortnight, roster branch and served branch.

    Only the roster branch must be eligible. A ticket counts once per matching roster row,
    consistent with how it is paid, but both sides are pre-aggregated before the join.
    """
    date_cols = alias_columns(**ticket_dates(policy))
    tickets = services.filter(is_countable()).groupBy(
        "worker_id", *date_cols, *alias_columns(served="branch")
    )
    tickets = tickets.agg(F.sum(ticket_points(policy)).alias("points"))
    roster = lookup_join(
        shifts, filter_eligible_branches(branch_plan, policy), ["branch"], "semi"
    )
    roster = roster.groupBy(
        *ROSTER_DAY, shift_kind().alias("shift_kind"), "branch"
    ).count()
    output_cols = alias_columns(
        fortnight=fortnight_id(business_date()),
        roster_branch="branch",
        served_branch="served",
        points="points * count",
    )
    earned_points = tickets.join(roster, ROSTER_DAY).select("worker_id", *output_cols)
    return earned_points.groupBy(*CHARGE_KEY).agg(*sum_columns("points"))


def allocate_payout_charges(payouts: DataFrame, served_points: DataFrame) -> DataFrame:
    """Allocate each positive payout across its :func:`compute_served_points` rows as ``charge``.

    Charges are proportional to points, or equal if there are none, and sum exactly to the payout.
    Leftover cents are assigned by the largest remainder method, with ties broken by branch name.
    """
    payout_cents = payouts.select(
        *WORKER_FORTNIGHT, *alias_columns(cents="bigint(payout * 100)")
    )
    joined = lookup_join(
        served_points, payout_cents.filter("cents > 0"), WORKER_FORTNIGHT, "inner"
    )
    joined = materialize(joined.withColumn("half_points", F.expr("bigint(2 * points)")))
    tie_breakers = ["roster_branch", F.asc_nulls_last("served_branch")]
    shares = allocate_proportionally(
        joined, WORKER_FORTNIGHT, "cents", "half_points", tie_breakers
    )
    return shares.select(
        *CHARGE_KEY,
        "points",
        to_money(F.col("share") * decimal_lit(0.01)).alias("charge")
    )
