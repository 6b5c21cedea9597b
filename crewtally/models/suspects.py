"""Rank workers by ticket patterns that suggest gaming of the bonus scheme.

A high score flags a worker's tickets for review; it is not proof of misconduct.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import alias_columns
from crewtally.functions.dates import minutes_between
from crewtally.functions.pay import is_car, target_margin
from crewtally.functions.tickets import is_countable, is_done
from crewtally.operators.daily import with_speed_flags
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.skewsafe.running import running_sum
from crewtally.sources.scratch import materialize

QUICK_CANCEL_MINUTES = 20
SHORT_VISIT_MINUTES = 5
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def rank_gaming_suspects(
    bonus: DataFrame,
    services: DataFrame,
    telemetry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rank every worker with bonus rows by how far seven rates exceed those of their peers.

    Peers are workers with the same primary vehicle. Each rate is converted to a robust z-score
    against the peer median, adjusted for sampling error in small samples and floored at 0.
    ``score`` is the L2 norm of the z-scores, and ``main_signal`` names the largest.
    """
    ticket_signals = _ticket_signals()
    day_signals = _day_signals(policy)
    signals = [*ticket_signals, *day_signals]
    primary_vehicle = F.when(F.avg(is_car().cast("int")) >= 0.5, codes.CAR).otherwise(
        codes.MOTO
    )
    workers = materialize(
        with_speed_flags(bonus, telemetry, policy)
        .groupBy("worker_id")
        .agg(
            *alias_columns(
                vehicle=primary_vehicle, gross_bonus="sum(gross_bonus)", **day_signals
            )
        )
        .join(
            services.filter(is_countable())
            .groupBy("worker_id")
            .agg(*alias_columns(**ticket_signals)),
            "worker_id",
        )
    )
    quartiles = {
        f"{name}_peers": F.percentile_approx(
            _arcsine_transform(name), [0.25, 0.5, 0.75]
        )
        for name in signals
    }
    # Safe to broadcast: there is only one row per vehicle.
    peer_stats = F.broadcast(
        workers.groupBy("vehicle").agg(*alias_columns(**quartiles))
    )

    z_scores = {name: _excess_z_score(name) for name in signals}
    top_signal = F.greatest(
        *(
            F.struct(*alias_columns(size=z_score, name=F.lit(name)))
            for name, z_score in z_scores.items()
        )
    )
    scored = workers.join(peer_stats, "vehicle").select(
        "worker_id",
        "vehicle",
        "gross_bonus",
        *alias_columns(
            score=F.sqrt(sum(z_score**2 for z_score in z_scores.values())),
            main_signal=F.when(top_signal["size"] > 0, top_signal["name"]),
            **{f"{name}_rate": f"{name}.rate" for name in signals},
        ),
    )
    ranked = running_sum(scored, [], [F.desc("score"), "worker_id"], rank=F.lit(1))
    return ranked.select("rank", *scored.columns).orderBy("rank")


def compute_suspect_hit_rates(
    ranking: DataFrame, conduct_reviews: DataFrame, bands: int = 10
) -> DataFrame:
    """Compute the rate of confirmed ticket padding in each of ``bands`` equal-sized rank buckets.

    A worker is ``decided`` if any spot check confirmed or cleared them (case-insensitive), and a
    confirmation takes precedence over any clearances. ``lift`` is a band's ``hit_rate`` divided by
    that of all decided workers. ``found_so_far`` is cumulative recall: the share of all confirmed
    workers ranked in this band or above.
    """
    finding = F.lower("finding")
    review_outcomes = (
        conduct_reviews.filter(finding.isin(codes.CONFIRMED, codes.CLEARED))
        .groupBy("worker_id")
        .agg(F.bool_or(finding == codes.CONFIRMED).alias("padded"))
    )
    band = F.expr(f"int((rank - 1) * {bands:d} DIV {max(ranking.count(), 1)} + 1)")
    counts = alias_columns(
        workers="count(*)", decided="count(padded)", confirmed="count_if(padded)"
    )
    # Unpartitioned windows are safe here: there is only one row per band.
    global_window = Window.partitionBy()
    cumulative_window = Window.orderBy("band")
    total_confirmed = F.sum("confirmed").over(global_window)
    hit_rate = F.try_divide("confirmed", "decided")
    rates = {
        "hit_rate": hit_rate,
        "lift": F.try_divide(
            hit_rate * F.sum("decided").over(global_window), total_confirmed
        ),
        "found_so_far": F.try_divide(
            F.sum("confirmed").over(cumulative_window), total_confirmed
        ),
    }
    labelled = ranking.join(review_outcomes, "worker_id", "left")
    return (
        labelled.groupBy(band.alias("band"))
        .agg(*counts)
        .withColumns(rates)
        .orderBy("band")
    )


def _ticket_signals() -> dict[str, Column]:
    is_cancelled = F.col("status") == codes.CANCELLED
    service_group = F.col("service_group")
    is_low_effort = F.col("arrived_at").isNull() | (
        minutes_between("opened_at", "completed_at") < QUICK_CANCEL_MINUTES
    )
    visit_minutes = minutes_between("arrived_at", "completed_at")
    return {
        # Cancelled tickets still earn points, and recoveries by car earn double.
        "cancelled_support": _rate(is_cancelled, among=service_group == codes.SUPPORT),
        "cancelled_recovery": _rate(
            is_cancelled, among=service_group == codes.RECOVERY
        ),
        "quick_cancel": _rate(is_cancelled & is_low_effort, among=F.lit(True)),
        "short_visit": _rate(
            visit_minutes < SHORT_VISIT_MINUTES, among=is_done() & (visit_minutes >= 0)
        ),
    }


def _day_signals(policy: Policy) -> dict[str, Column]:
    margin = target_margin(policy)
    met_target = margin >= 0
    has_trips = F.col("severe_speeding").isNotNull()
    return {
        "just_on_target": _rate(met_target, among=(margin >= -1) & (margin < 1)),
        # The target was reached only because some tickets count twice.
        "padded_target": _rate(
            margin < F.expr("effective_points - points"), among=met_target
        ),
        # A worker with no trips at all has no tracker, which is not suspicious.
        "paid_without_trips": F.when(
            F.bool_or(has_trips), _rate(~has_trips, among=met_target)
        ),
    }


def _rate(condition: Column, among: Column) -> Column:
    sample_size = F.count_if(among)
    return F.struct(
        *alias_columns(
            rate=F.try_divide(F.count_if(among & condition), sample_size),
            cases=sample_size,
        )
    )


def _arcsine_transform(signal: str) -> Column:
    """Stabilise a rate's variance so that its standard error is 0.5 / sqrt(cases) at any level."""
    return F.expr(f"asin(sqrt({signal}.rate))")


def _excess_z_score(signal: str) -> Column:
    q1, median, q3 = (F.col(f"{signal}_peers")[index] for index in range(3))
    standard_error = F.expr(f"try_divide(0.5D, sqrt({signal}.cases))")
    scale = F.greatest((q3 - q1) / _NORMAL_IQR, standard_error)
    return F.greatest(
        F.try_divide(_arcsine_transform(signal) - median, scale), F.lit(0.0)
    )
