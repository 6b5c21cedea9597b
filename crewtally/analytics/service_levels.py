"""Rolling SLA, backlog and duration metrics that supplement the bonus table's daily averages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.functions.dates import minutes_between, start_of_hour
from crewtally.functions.tickets import STAGES, is_done
from crewtally.operators.branches import (
    BRANCH_DAY,
    filter_branch_tickets,
    sla_aggregates,
)
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.skewsafe.percentiles import histogram_percentiles

PERCENTILES = {"p50_min": 50, "p90_min": 90, "p99_min": 99}


def branch_sla_rolling(
    services: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Each branch's pooled service level over the last seven calendar days and the seven before."""
    branch_window = Window.partitionBy("branch").orderBy("day_number")
    current_window = branch_window.rangeBetween(-6, 0)
    previous_window = branch_window.rangeBetween(-13, -7)
    ticket_count = F.sum("tickets")
    within_sla_count = F.sum("within_sla")
    daily_sla = (
        filter_branch_tickets(services)
        .groupBy(*BRANCH_DAY)
        .agg(*sla_aggregates(policy))
    )
    return daily_sla.withColumn("day_number", F.unix_date("service_date")).select(
        *BRANCH_DAY,
        *alias_columns(
            tickets_7d=ticket_count.over(current_window),
            sla_share_7d=within_sla_count.over(current_window)
            / ticket_count.over(current_window),
            previous_share_7d=within_sla_count.over(previous_window)
            / ticket_count.over(previous_window),
        ),
    )


def hourly_ticket_backlog(services: DataFrame) -> DataFrame:
    """Return opened and completed counts and end-of-hour backlog per branch and hour with activity."""
    hourly_counts = (
        services.filter("service_id IS NOT NULL AND branch IS NOT NULL")
        .filter("opened_at <= completed_at")
        .groupBy("branch", "service_id")
        .agg(
            start_of_hour(F.min("opened_at")).alias("opening"),
            start_of_hour(F.max("completed_at")).alias("closing"),
        )
        .selectExpr(
            "branch",
            "stack(2, opening, 1, 0, closing, 0, 1) AS (hour_start, opened, completed)",
        )
        .groupBy("branch", "hour_start")
        .agg(*sum_columns("opened", "completed"))
    )
    # Each window partition has at most one row per hour, regardless of ticket volume.
    running_window = Window.partitionBy("branch").orderBy("hour_start")
    return hourly_counts.withColumn(
        "backlog", F.expr("sum(opened - completed)").over(running_window)
    )


def stage_duration_percentiles(services: DataFrame) -> DataFrame:
    """Compute per-branch stage duration percentiles in minutes, over done tickets with valid times."""
    stage_durations = {
        stage: F.when(F.col(start) <= F.col(end), minutes_between(start, end))
        for stage, (start, end) in STAGES.items()
    }
    histogram = (
        services.filter(is_done() & F.col("branch").isNotNull())
        .select("branch", *alias_columns(**stage_durations))
        .unpivot("branch", list(stage_durations), "stage", "minutes")
        .filter("minutes IS NOT NULL")
        .groupBy("branch", "stage", "minutes")
        .agg(*alias_columns(tickets="count(*)"))
    )
    return histogram_percentiles(
        histogram, ["branch", "stage"], "minutes", "tickets", PERCENTILES
    )


def duration_quantiles(services: DataFrame) -> DataFrame:
    """Compute duration percentiles in minutes for done tickets, per service type and overall.

    A single pass builds a histogram by service type and minute. Like a sketch, it is mergeable and
    does not grow with ticket volume, but the resulting percentiles are exact.
    """
    minutes = minutes_between("opened_at", "completed_at").alias("minutes")
    scope = F.when(F.grouping("service_type") == 1, "all").otherwise("type")
    histogram = (
        services.filter(is_done() & F.expr("opened_at <= completed_at"))
        .groupBy("service_type", minutes)
        .agg(*alias_columns(tickets="count(*)"))
        .groupingSets(
            [["service_type", "minutes"], ["minutes"]], "service_type", "minutes"
        )
        .agg(scope.alias("scope"), *sum_columns("tickets"))
    )
    group_cols = ["scope", "service_type"]
    return histogram_percentiles(
        histogram, group_cols, "minutes", "tickets", PERCENTILES
    )
