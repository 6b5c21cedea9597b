"""Aggregate tickets into totals and bonuses per worker and business date.

The result is equivalent to grouping :func:`~crewtally.operators.tickets.score_tickets`, but tickets
are pre-aggregated into a few *slots* (``_SLOT_KEY`` groups) per worker and day before the roster
join, and ticket ids are shuffled only once. The join's fan-out is repartitioned by bonus key, so a
shared login with many names is aggregated across many tasks. Only fully aggregated bonus rows are
shuffled by worker and date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions import pay
from crewtally.functions.columns import to_flag, alias_columns, sum_columns
from crewtally.functions.tickets import (
    STAGES,
    business_date,
    counter_conditions,
    is_countable,
    stage_minutes,
    ticket_dates,
    ticket_scores,
)
from crewtally.operators.tickets import (
    ROSTER_DAY,
    exclude_workers,
    roster_entry_columns,
)
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.skewsafe.sizing import deal, deal_if_large, estimate_input_bytes

WORKER_DAY = ["worker_id", "business_date"]
# A worker has several bonus rows on a date if the roster shows several shifts, branches or
# spellings of the name. Each is scored independently.
BONUS_KEY = ["business_date", "shift_kind", "branch", "worker_name", "worker_id"]
POINTS = ["points", "recovery_points"]
COUNTERS = ["swaps", "cancelled_recoveries", "support_pickups", "likely_swaps"]
DURATIONS = [f"{stage}_min" for stage in STAGES]
TIMED_SUMS = [*POINTS, *DURATIONS, "tickets"]
PRICES = [
    "effective_points",
    "target_bonus",
    "extra_bonus",
    "swap_ratio",
    "gross_bonus",
]
BONUS_COLUMNS = [*BONUS_KEY, "vehicle", "points", *PRICES]

_DATE_COLUMNS = ["shift_date", "finish_date", "before_cutoff"]
# Tickets with the same slot key map to the same bonus rows, regardless of the roster.
_SLOT_KEY = ["worker_id", "vehicle", *_DATE_COLUMNS]


def build_ticket_tallies(
    services: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    by: Sequence[str] = (),
    timed: bool = False,
) -> DataFrame:
    """Return one *tally* row per countable ticket: its slot key, ``by`` columns and measures.

    Points (and minutes, if ``timed``) are summed over all rows, while counters count distinct ids.
    ``service_id`` is therefore kept only for tickets that match a counter condition.
    """
    has_id = F.col("service_id").isNotNull()
    flags = {
        name: to_flag(has_id & condition)
        for name, condition in counter_conditions(policy).items()
    }
    measures = _timed_measures(policy) if timed else ticket_scores(policy)
    tickets = services.filter(_is_payable()).withColumns(
        ticket_dates(policy) | measures | flags
    )
    counted_id = f"if({' + '.join(COUNTERS)} > 0, service_id, NULL) AS service_id"
    return tickets.selectExpr(
        counted_id, *_SLOT_KEY, *by, *_additive_columns(tickets), *COUNTERS
    )


def with_slots(services: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the ``TIMED_SUMS`` measures and a ``slot`` struct, which is null for unpayable tickets."""
    slot = F.when(
        _is_payable(), F.struct("vehicle", *alias_columns(**ticket_dates(policy)))
    )
    return services.withColumns({"slot": slot, **_timed_measures(policy)})


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Compact tallies for storage into the fewest rows that give the same totals."""
    flags = alias_columns(**{counter: f"max({counter})" for counter in COUNTERS})
    return tallies.groupBy("service_id", *_SLOT_KEY).agg(
        *sum_columns(*_additive_columns(tallies)), *flags
    )


def deduplicate_roster(
    shifts: DataFrame, tickets: DataFrame | None = None
) -> DataFrame:
    """Return one row per roster entry, with its row count in ``copies``; each copy earns points.

    If ``tickets`` is given, a large roster is deduplicated in the same shuffle as the ticket join.
    """
    if tickets is not None:
        shifts = deal_if_large(
            shifts, ROSTER_DAY, estimate_input_bytes(tickets, shifts)
        )
    return shifts.groupBy(*roster_entry_columns()).agg(
        *alias_columns(copies="count(*)")
    )


def join_to_roster(
    tallies: DataFrame,
    roster: DataFrame,
    by: Sequence[str] = (),
    sums: DataFrame | None = None,
) -> DataFrame:
    """Join tallies to a deduplicated roster and add their business date.

    If precomputed slot ``sums`` are given, the tallies are used only to count distinct ids.
    """
    measures = tallies.drop("service_id", *COUNTERS) if sums is None else sums
    combined = measures.unionByName(
        _deduplicate_counter_flags(tallies, by), allowMissingColumns=True
    )
    combined = combined.fillna(0, ["nth", *_additive_columns(measures), *COUNTERS])
    return _join_slots_to_roster(combined, roster, by, presummed=sums is not None)


def aggregate_worker_days(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate vehicle, points, counters and, if timed, durations per bonus key and ``by``.

    Counters are distinct counts per ticket vehicle, which are then summed. Durations are averaged
    per ticket vehicle, and those means are weighted by points. A single car ticket sets the vehicle
    to car on all of the worker's rows for that date.
    """
    key = [*BONUS_KEY, *by]
    additive_cols = _additive_columns(joined)
    input_bytes = estimate_input_bytes(joined)
    # All three aggregations reuse this shuffle.
    joined = deal(joined, BONUS_KEY, input_bytes)
    subtotals = joined.groupBy(*key, "vehicle", "spread").agg(
        *alias_columns(**{name: f"sum({name} * copies)" for name in additive_cols}),
        *alias_columns(
            **{
                name: f"if(spread IS NULL, sum({name}), max({name}))"
                for name in COUNTERS
            }
        ),
    )
    agg_exprs = [
        *sum_columns(*POINTS, *COUNTERS),
        F.bool_or(pay.is_car()).alias("by_car"),
    ]
    if "tickets" in additive_cols:
        subtotals = subtotals.groupBy(*key, "vehicle").agg(
            *sum_columns(*additive_cols, *COUNTERS)
        )
        weighted_mean = "try_divide(sum(points * ({} / tickets)), sum(points))"
        agg_exprs += alias_columns(
            **{name: weighted_mean.format(name) for name in DURATIONS}
        )
    has_car_ticket = F.bool_or("by_car").over(Window.partitionBy(*WORKER_DAY, *by))
    vehicle = F.when(has_car_ticket, codes.CAR).otherwise(codes.MOTO)
    totals = subtotals.groupBy(*key).agg(*agg_exprs)
    if by:
        # Co-locate all variants of a worker-day so that comparing them needs no further shuffle.
        totals = deal(totals, WORKER_DAY, input_bytes)
    return totals.withColumn("vehicle", vehicle).drop("by_car")


def build_worker_days(
    services: DataFrame,
    shifts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    timed: bool = False,
) -> DataFrame:
    """Compute the :func:`aggregate_worker_days` totals from raw tickets and roster rows."""
    tallies = build_ticket_tallies(services, policy, timed=timed)
    return aggregate_worker_days(
        join_to_roster(tallies, deduplicate_roster(shifts, tallies))
    )


def worker_day_durations(
    services: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute only the mean minutes per stage for each bonus key."""
    # Only the counters need ticket ids, so the shuffle by id can be skipped.
    tallies = build_ticket_tallies(services, policy, timed=True)
    duration_tallies = tallies.withColumns(
        {"spread": F.lit(None).cast("int"), "nth": F.lit(0)}
    )
    totals = aggregate_worker_days(
        _join_slots_to_roster(duration_tallies, deduplicate_roster(shifts, tallies))
    )
    return totals.select(*BONUS_KEY, *DURATIONS)


def price_worker_days(totals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the columns in ``PRICES`` to worker-day totals."""
    margin = pay.target_margin(policy)
    return (
        totals.withColumn("effective_points", pay.effective_points())
        .withColumns(
            {
                "target_bonus": pay.target_bonus(margin, policy),
                "extra_bonus": pay.extra_bonus(margin, policy),
                "swap_ratio": pay.display_swap_ratio(),
            }
        )
        .withColumn("gross_bonus", pay.gross_bonus(policy.swap_tiers))
    )


def worker_day_bonus(
    services: DataFrame,
    shifts: DataFrame,
    excluded_workers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    timed: bool = False,
) -> DataFrame:
    """Compute totals and gross bonus per bonus key, excluding workers on the deny-list."""
    tickets = exclude_workers(services, excluded_workers)
    return price_worker_days(build_worker_days(tickets, shifts, policy, timed), policy)


def _deduplicate_counter_flags(tallies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate counter flags to one row per ticket id and slot, so that they can be summed.

    An id reloaded with different dates may map to the same bonus row twice, which is only
    detectable after the roster join. Its rows carry its list of slots in ``spread`` and their index
    in ``nth``. Ids with the same list map to the same bonus rows, so they can also be summed.
    """
    slots = F.sort_array(F.collect_set(F.struct(*_DATE_COLUMNS, *by, *COUNTERS))).alias(
        "slots"
    )
    key = ["service_id", "worker_id", "vehicle"]
    flagged = tallies.filter("service_id IS NOT NULL")
    grouped = deal_if_large(flagged, key, estimate_input_bytes(tallies)).groupBy(*key)
    exploded = grouped.agg(slots).selectExpr("*", "posexplode(slots) AS (nth, slot)")
    spread_expr = "if(size(slots) > 1, slots, NULL) AS spread"
    return exploded.selectExpr("worker_id", "vehicle", "slot.*", "nth", spread_expr)


def _join_slots_to_roster(
    tallies: DataFrame,
    roster: DataFrame,
    by: Sequence[str] = (),
    presummed: bool = False,
) -> DataFrame:
    # The aggregation shares the join's shuffle if the input is pre-aggregated or large.
    repartition = deal if presummed else deal_if_large
    tallies = repartition(tallies, ROSTER_DAY, estimate_input_bytes(tallies, roster))
    measures = sum_columns(*_additive_columns(tallies), *COUNTERS)
    slots = tallies.groupBy("spread", "nth", *_SLOT_KEY, *by).agg(*measures)
    return slots.join(roster, ROSTER_DAY).withColumn("business_date", business_date())


def _is_payable() -> Column:
    return is_countable() & F.expr("worker_id IS NOT NULL AND opened_at IS NOT NULL")


def _timed_measures(policy: Policy) -> dict[str, Column]:
    return {**ticket_scores(policy), **stage_minutes(), "tickets": F.lit(1)}


def _additive_columns(tallies: DataFrame) -> list[str]:
    """Return the names of the measure columns that are summed over every ticket row."""
    return TIMED_SUMS if "tickets" in tallies.columns else POINTS
