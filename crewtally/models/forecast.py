"""Forecast each branch's daily ticket volume one week ahead for staff planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.functions.dates import date_of, timestamp_ntz_lit
from crewtally.sources.scratch import materialize

DAYS_PER_WEEK = 7


def forecast_branch_demand(
    services: DataFrame, start: date, decay: float = 0.7, prior_tickets: float = 1000
) -> DataFrame:
    """Return forecast, actual and previous-week demand for the seven days from ``start``.

    A branch's weekly level is an exponentially weighted mean of its past weeks, with decay factor
    ``decay``. The level is distributed by the branch's day-of-week seasonality, shrunk towards the
    company-wide seasonality with a pseudocount of ``prior_tickets``. The forecast uses only data
    from before ``start``.
    """
    demand = (
        services.filter("service_id IS NOT NULL AND branch IS NOT NULL")
        .filter(
            F.col("opened_at")
            < timestamp_ntz_lit(start + timedelta(days=DAYS_PER_WEEK))
        )
        .groupBy(
            "branch", F.datediff(date_of("opened_at"), F.lit(start)).alias("offset")
        )
        .agg(*alias_columns(tickets="count(DISTINCT service_id)"))
        .select(
            "*",
            *alias_columns(
                weekday=f"pmod(offset, {DAYS_PER_WEEK})",
                weeks_ago=f"-floor(offset / {DAYS_PER_WEEK})",
            ),
        )
    )
    weighted_tickets = F.col("tickets") * F.pow(decay, F.col("weeks_ago") - 1)
    weekday_stats = materialize(
        demand.groupBy("branch", "weekday").agg(
            *alias_columns(
                actual_tickets="sum(if(weeks_ago = 0, tickets, 0))",
                last_week_tickets="sum(if(weeks_ago = 1, tickets, 0))",
                seen=F.sum(
                    F.when(F.col("weeks_ago") > 0, weighted_tickets).otherwise(0)
                ),
                weeks="max(weeks_ago)",
            )
        )
    )
    share_exprs = (
        f"try_divide(sum(if(weekday = {day}, seen, 0)), sum(seen))"
        for day in range(DAYS_PER_WEEK)
    )
    company_shares = weekday_stats.select(F.array(*map(F.expr, share_exprs))).scalar()
    branch_stats = (
        weekday_stats.groupBy("branch")
        .agg(*alias_columns(branch_seen="sum(seen)", branch_weeks="max(weeks)"))
        .filter("branch_weeks > 0")
        .withColumn("weekday", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
    )
    weekly_level = (
        F.col("branch_seen") * (1 - decay) / (1 - F.pow(decay, "branch_weeks"))
    )
    weekday_share = (
        F.col("seen") + prior_tickets * F.zeroifnull(F.get(company_shares, "weekday"))
    ) / (F.col("branch_seen") + prior_tickets)
    return (
        branch_stats.join(weekday_stats, ["branch", "weekday"], "left")
        .fillna(0)
        .select(
            "branch",
            F.date_add(F.lit(start), "weekday").alias("forecast_date"),
            "actual_tickets",
            "last_week_tickets",
            (weekly_level * weekday_share).alias("forecast_tickets"),
        )
    )
