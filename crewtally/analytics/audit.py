"""Audit reports that support the validation required for every bonus payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.functions.dates import fortnight_id
from crewtally.functions.pay import target_margin
from crewtally.functions.tickets import is_countable
from crewtally.operators.worker_days import BONUS_KEY
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.skewsafe.joins import lookup_join
from crewtally.skewsafe.running import running_sum
from crewtally.sources.scratch import materialize


def overlapping_visits(services: DataFrame) -> DataFrame:
    """Return visits that overlap other visits by the same worker, with the overlap count.

    Avoids a self-join by using running counts over each worker's timeline. A visit's overlap count
    is the number of other visits that started before it ended, minus those that ended by its start.
    """
    visit_key = ["worker_id", "service_id"]
    visits = (
        services.filter(is_countable())
        .filter(
            "worker_id IS NOT NULL AND service_id IS NOT NULL AND arrived_at < completed_at"
        )
        .groupBy(*visit_key)
        .agg(
            *alias_columns(
                arrived_at="min(arrived_at)", completed_at="max(completed_at)"
            )
        )
    )
    timeline = visits.selectExpr(
        *visit_key, "stack(2, arrived_at, 1, completed_at, 0) AS (at, begins)"
    )
    # End events sort before start events at equal timestamps, so adjacent visits do not overlap.
    running_counts = running_sum(
        timeline,
        ["worker_id"],
        ["at", "begins", "service_id"],
        begun=F.col("begins"),
        ended=1 - F.col("begins"),
    )
    overlap_aggs = alias_columns(
        arrived_at="min(at)",
        completed_at="max(at)",
        overlap_count="sum(if(begins = 1, -ended, begun)) - 1",
    )
    return (
        running_counts.groupBy(*visit_key)
        .agg(*overlap_aggs)
        .filter("overlap_count > 0")
    )


def target_bunching(bonus: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compare how often each worker and their peers just meet the target versus just miss it."""
    floored_margin = F.floor(target_margin(policy))
    worker_counts = materialize(
        bonus.groupBy("worker_id").agg(
            *alias_columns(
                bonus_rows="count(*)",
                just_below=F.count_if(floored_margin == -1),
                just_on=F.count_if(floored_margin == 0),
            )
        )
    )
    totals = worker_counts.select(
        F.struct(*sum_columns("just_below", "just_on"))
    ).scalar()
    peers_below, peers_on = (
        totals[name] - F.col(name) for name in ("just_below", "just_on")
    )
    return worker_counts.withColumns(
        {
            "on_share": F.expr("try_divide(just_on, just_below + just_on)"),
            "peer_on_share": F.try_divide(peers_on, peers_below + peers_on),
        }
    )


def bonus_audit_sample(
    bonus: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in_n`` paid rows (rounded up), stratified by branch and fortnight.

    Rows are ordered by a hash of their key and ``seed``, so the sample is deterministic.
    ``weight`` is the sampling weight: the stratum size divided by its sample size.
    """
    stratum_key = ["branch", "fortnight"]
    sampling_cols = alias_columns(
        fortnight=fortnight_id("business_date"), lot=F.xxhash64(F.lit(seed), *BONUS_KEY)
    )
    paid_rows = materialize(
        bonus.filter("gross_bonus > 0").select(
            *BONUS_KEY, "gross_bonus", *sampling_cols
        )
    )
    stratum_sizes = paid_rows.groupBy(*stratum_key).agg(
        *alias_columns(
            stratum_rows="count(*)", drawn=f"(count(*) - 1) DIV {one_in_n:d} + 1"
        )
    )
    ranked = running_sum(paid_rows, stratum_key, ["lot", *BONUS_KEY], turn=F.lit(1))
    return (
        lookup_join(ranked, stratum_sizes, stratum_key)
        .filter("turn <= drawn")
        .selectExpr(
            *BONUS_KEY,
            "gross_bonus",
            "fortnight",
            "stratum_rows",
            "stratum_rows / drawn AS weight",
        )
    )
