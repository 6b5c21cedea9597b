"""Data quality checks for source defects that affect pay, for review before the daily rebuild."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.functions.conduct import has_plausible_speed
from crewtally.functions.tickets import is_countable
from crewtally.sources.schemas import TICKET_TIMESTAMP_COLUMNS


def source_quality_report(
    services: DataFrame,
    shifts: DataFrame,
    telemetry: DataFrame,
    employees: DataFrame,
    branch_plan: DataFrame,
) -> DataFrame:
    """Return one row per source and check, with the failed and total row counts."""
    is_out_of_order = F.expr(
        "dispatched_at < opened_at"
        " OR arrived_at < greatest(opened_at, dispatched_at)"
        " OR completed_at < greatest(opened_at, dispatched_at, arrived_at)"
    )
    reports = [
        _run_checks(
            "services",
            services,
            ["service_id"],
            missing_time=is_countable() & _any_null(TICKET_TIMESTAMP_COLUMNS),
            time_order=is_out_of_order,
        ),
        _run_checks("shifts", shifts, ["worker_id", "shift_date"]),
        _check_unplanned_branches(shifts, branch_plan),
        _run_checks("telemetry", telemetry, [], bad_speed=~has_plausible_speed()),
        _run_checks("employees", employees, ["worker_key"]),
        _run_checks("branch_plan", branch_plan, ["branch"]),
    ]
    return reduce(DataFrame.unionByName, reports)


def _run_checks(
    source: str, df: DataFrame, keys: Sequence[str], **failure_conditions: Column
) -> DataFrame:
    """Count the rows matching each failure condition, and those with a null or duplicate key."""
    per_key = df.groupBy(*keys).agg(
        *alias_columns(
            size="count(*)",
            **{
                name: F.count_if(condition)
                for name, condition in failure_conditions.items()
            },
        )
    )
    failure_counts = {name: F.col(name) for name in failure_conditions}
    if keys:
        failure_counts["null_key"] = F.when(_any_null(keys), F.col("size"))
        failure_counts["repeated_key"] = F.when(~_any_null(keys), F.col("size") - 1)
    totals = {**failure_counts, "total_rows": F.col("size")}
    return (
        per_key.agg(
            *alias_columns(
                **{name: F.zeroifnull(F.sum(count)) for name, count in totals.items()}
            )
        )
        .unpivot("total_rows", list(failure_counts), "check_name", "bad_rows")
        .select(F.lit(source).alias("source"), "check_name", "bad_rows", "total_rows")
    )


def _check_unplanned_branches(shifts: DataFrame, branch_plan: DataFrame) -> DataFrame:
    """Count roster rows whose branch is missing from the plan, aggregating before the join."""
    planned = branch_plan.selectExpr("branch", "true AS planned").distinct()
    branches = (
        shifts.groupBy("branch")
        .agg(*alias_columns(size="count(*)"))
        .join(planned, "branch", "left")
    )
    return branches.select(
        *alias_columns(
            source="'shifts'",
            check_name="'unplanned_branch'",
            bad_rows="coalesce(sum(size) FILTER (WHERE branch IS NOT NULL AND planned IS NULL), 0)",
            total_rows="coalesce(sum(size), 0)",
        )
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))
