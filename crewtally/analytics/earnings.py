"""Earnings reports: cost rollups, leaderboards and target streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.functions.dates import fortnight_id
from crewtally.operators.worker_days import WORKER_DAY
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize


def bonus_cost_rollup(bonus: DataFrame) -> DataFrame:
    """Roll up cost, workers and earners by fortnight, branch and vehicle, labelled by ``level``.

    Subtotals are aggregated per worker first, so plain counts can replace distinct counts.
    """
    group_cols = ["fortnight", "branch", "vehicle"]
    level = (
        F.when(F.grouping("fortnight") == 1, "all")
        .when(F.grouping("branch") == 1, "fortnight")
        .when(F.grouping("vehicle") == 1, "branch")
        .otherwise("vehicle")
    )
    worker_aggs = alias_columns(
        points="sum(points)", cost="sum(cost)", earned="bool_or(earned)"
    )
    return (
        bonus.select(
            "*",
            *alias_columns(
                fortnight=fortnight_id("business_date"),
                cost="gross_bonus",
                earned="gross_bonus > 0",
            ),
        )
        .groupBy("worker_id", *group_cols)
        .agg(*worker_aggs)
        .groupingSets(
            [["worker_id", *group_cols[:depth]] for depth in range(4)],
            "worker_id",
            *group_cols,
        )
        .agg(level.alias("level"), *worker_aggs)
        .groupBy("level", *group_cols)
        .agg(
            *alias_columns(workers="count(*)", earners="count_if(earned)"),
            *sum_columns("points", "cost"),
        )
        .withColumn("cost_per_point", F.expr("try_divide(double(cost), points)"))
    )


def branch_leaderboard(bonus: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top earners per branch and fortnight. Ties share a rank and are all included."""
    group_cols = ["branch", "fortnight"]
    earners = materialize(
        bonus.filter("branch IS NOT NULL")
        .groupBy(
            "branch", fortnight_id("business_date").alias("fortnight"), "worker_id"
        )
        .agg(*sum_columns("gross_bonus", "points"))
        .filter("gross_bonus > 0")
    )
    # Keep rank as the only window function so Spark applies a per-task top-N before the shuffle.
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc("gross_bonus")))
    top_earners = earners.withColumn("place", rank).filter(F.col("place") <= top_n)
    totals = earners.groupBy(*group_cols).agg(
        *alias_columns(branch_total="double(sum(gross_bonus))")
    )
    return lookup_join(top_earners, totals, group_cols).selectExpr(
        *group_cols,
        "worker_id",
        "place",
        "gross_bonus",
        "points",
        "gross_bonus / branch_total AS branch_share",
    )


def target_streaks(bonus: DataFrame) -> DataFrame:
    """Return each worker's longest and current streak of scored days on target, ignoring days off."""
    daily_hits = bonus.groupBy(*WORKER_DAY).agg(
        *alias_columns(hit="bool_or(target_bonus > 0)")
    )
    # Gaps and islands: each missed target starts a new run. There is one row per worker and date.
    running_window = Window.partitionBy("worker_id").orderBy("business_date")
    runs = (
        daily_hits.withColumn("run", F.count_if(~F.col("hit")).over(running_window))
        .groupBy("worker_id", "run")
        .agg(
            *alias_columns(
                days="count(*)",
                hits="count_if(hit)",
                first_hit="min(if(hit, business_date, NULL))",
                last_hit="max(if(hit, business_date, NULL))",
            )
        )
    )
    return runs.groupBy("worker_id").agg(
        *alias_columns(
            scored_days="sum(days)",
            hit_days="sum(hits)",
            longest_streak="max(hits)",
            longest_from="max_by(first_hit, struct(hits, -run))",
            longest_to="max_by(last_hit, struct(hits, -run))",
            current_streak="max_by(hits, run)",
        )
    )
