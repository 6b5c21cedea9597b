"""Detect malformed join keys that fail exact matching and suggest likely corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.operators.branches import filter_branch_tickets, sla_aggregates
from crewtally.operators.statements import filter_eligible_employees, worker_key
from crewtally.policy import DEFAULT_POLICY, Policy

# Matches integers with spreadsheet formatting artifacts: space or zero padding, or a trailing ".0".
_LENIENT_INTEGER_PATTERN = r"\A *(\d+)(\.0+)? *\z"


def staff_key_repairs(
    employees: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return active field staff who miss notifications because their key is a malformed rostered id."""
    parsed_id = F.regexp_extract("worker_key", _LENIENT_INTEGER_PATTERN, 1).try_cast(
        "bigint"
    )
    malformed_keys = (
        filter_eligible_employees(employees, policy)
        .select("employee_id", "worker_key", parsed_id.alias("worker_id"))
        .filter(F.col("worker_key") != worker_key())
        .distinct()
    )
    rostered_workers = shifts.groupBy("worker_id").agg(
        *alias_columns(last_shift_date="max(shift_date)")
    )
    return malformed_keys.join(rostered_workers, "worker_id").select(
        *malformed_keys.columns, "last_shift_date"
    )


def branch_name_repairs(
    services: DataFrame, branch_plan: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ticket branch names that match a planned branch only after trimming and lowercasing.

    These tickets are missing from the collective metrics of ``planned_branch``.
    """
    normalized_branch = F.lower(F.trim("branch")).alias("folded")
    planned_branches = branch_plan.select("branch").distinct()
    branch_lookup = planned_branches.groupBy(normalized_branch).agg(
        *alias_columns(planned_branch="min(branch)")
    )
    return (
        filter_branch_tickets(services)
        .groupBy("branch")
        .agg(normalized_branch, *sla_aggregates(policy))
        .join(planned_branches, "branch", "anti")
        .join(branch_lookup, "folded")
        .select("branch", "planned_branch", "tickets", "sla_share")
    )
