"""Customer demand metrics by service type and branch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.functions.dates import fortnight_id
from crewtally.functions.tickets import is_countable, is_likely_swap
from crewtally.operators.branches import BRANCH_DAY, filter_branch_tickets
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.sources.scratch import materialize

# 2^14 registers: a sketch takes about 8 KiB at most and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def service_type_swap_rates(
    services: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each service type's observed swap rate and whether the policy lists it as a likely swap."""
    type_counts = materialize(
        services.filter(is_countable())
        .filter("service_id IS NOT NULL AND service_type IS NOT NULL")
        .groupBy("service_type", "service_id")
        .agg(*alias_columns(swapped="bool_or(swap_done = 1)"))
        .groupBy("service_type")
        .agg(*alias_columns(tickets="count(*)", swaps="count_if(swapped)"))
    )
    swap_rate = F.expr("swaps / tickets")
    overall_rate = type_counts.selectExpr("sum(swaps) / sum(tickets)").scalar()
    return type_counts.withColumns(
        {
            "swap_rate": swap_rate,
            "lift": F.try_divide(swap_rate, overall_rate),
            "listed": is_likely_swap(policy),
        }
    )


def frequent_demand(services: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return (branch, service type) pairs that account for more than one in ``one_in_n`` tickets.

    The pairs have low cardinality relative to tickets, so exact partial aggregation shuffles about
    as little data as a frequency sketch. ``estimated_rows`` is therefore an exact count.
    """
    pair_counts = materialize(
        services.filter("branch IS NOT NULL AND service_type IS NOT NULL")
        .groupBy("branch", "service_type")
        .agg(*alias_columns(estimated_rows="count(*)"))
    )
    total = pair_counts.selectExpr("sum(estimated_rows)").scalar()
    return pair_counts.withColumn("total_rows", total).filter(
        f"estimated_rows * {one_in_n:d} > total_rows"
    )


def activity_sketches(services: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of ticket and worker ids per branch and completion date."""
    sketch_aggs = alias_columns(
        fortnight=fortnight_id("service_date"),
        ticket_rows="count(*)",
        ticket_sketch=F.hll_sketch_agg("service_id", HLL_LG_CONFIG_K),
        worker_sketch=F.hll_sketch_agg("worker_id", HLL_LG_CONFIG_K),
    )
    return filter_branch_tickets(services).groupBy(*BRANCH_DAY).agg(*sketch_aggs)


def distinct_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tickets and workers at each rollup ``level``: day, branch and fortnight.

    Merges the output of :func:`activity_sketches` without rescanning the tickets.
    """
    group_cols = ["fortnight", *BRANCH_DAY]
    level = (
        F.when(F.grouping("branch") == 1, "fortnight")
        .when(F.grouping("service_date") == 1, "branch")
        .otherwise("day")
    )
    count_aggs = {
        "ticket_rows": "sum(ticket_rows)",
        "tickets": "hll_sketch_estimate(hll_union_agg(ticket_sketch))",
        "workers": "hll_sketch_estimate(hll_union_agg(worker_sketch))",
    }
    return (
        sketches.groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(*alias_columns(level=level, **count_aggs))
        .select("level", *group_cols, *count_aggs)
    )
