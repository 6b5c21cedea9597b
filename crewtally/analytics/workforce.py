"""Reports on staffing, attendance, employee identity resolution and branches that share staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import to_flag, null_as_false, alias_columns
from crewtally.functions.conduct import (
    came_late,
    is_night_shift,
    is_workday,
    left_early,
    was_absent,
)
from crewtally.functions.dates import fortnight_end, fortnight_id
from crewtally.operators.attendance import (
    CLEAR,
    WORKER_FORTNIGHT,
    compute_activity_flags,
    attendance_standing,
    clock_flags,
    filter_workday_shifts,
)
from crewtally.operators.tickets import ROSTER_DAY, exclude_workers
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.skewsafe.components import group_linked_nodes
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize


def staffing_gaps(
    shifts: DataFrame, branch_plan: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count planned, rostered, scheduled and present workers per branch and day.

    ``tests_disagree`` flags rows where the scheme's two minimum-staff checks differ: eligibility
    uses the planned headcount, while the collective gate uses the rostered headcount.
    """
    branch_day_keys = ["branch", "shift_date"]
    is_scheduled = null_as_false(is_workday())
    headcounts = (
        shifts.filter("branch IS NOT NULL AND shift_date IS NOT NULL")
        .groupBy(*branch_day_keys, "worker_id")
        .agg(
            *alias_columns(
                due=F.bool_or(is_scheduled),
                absent=F.bool_or(is_scheduled & was_absent()),
            )
        )
        .groupBy(*branch_day_keys)
        .agg(
            *alias_columns(
                rostered="count(worker_id)",
                scheduled="count(worker_id) FILTER (WHERE due)",
                present="count(worker_id) FILTER (WHERE due AND NOT absent)",
            )
        )
    )
    planned_staff = branch_plan.groupBy("branch").agg(
        *alias_columns(planned="max(planned_staff)")
    )
    roster_meets_min, plan_meets_min = (
        null_as_false(F.col(staff_col) >= policy.min_branch_staff)
        for staff_col in ("rostered", "planned")
    )
    return headcounts.join(planned_staff, "branch", "left").select(
        *branch_day_keys,
        "planned",
        "rostered",
        "scheduled",
        "present",
        *alias_columns(
            shortfall="planned - least(planned, present)",
            tests_disagree=roster_meets_min != plan_meets_min,
        ),
    )


def attendance_rule_agreement(
    services: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count workdays by their attendance flags from status text, clock times and ticket activity."""
    status_aggs = alias_columns(
        night=F.bool_or(is_night_shift()),
        status_late=F.max(to_flag(came_late())),
        status_early=F.max(to_flag(left_early())),
    )
    unpivot_sql = """
        stack(2,
            'late', status_late, clock_late, activity_late,
            'early', status_early, clock_early, activity_early
        ) AS (incident, by_status, by_clock, by_activity)
    """
    return (
        filter_workday_shifts(shifts)
        .groupBy(*ROSTER_DAY)
        .agg(*status_aggs)
        .join(clock_flags(shifts, policy), ROSTER_DAY)
        .join(compute_activity_flags(services, shifts), ROSTER_DAY, "left")
        .selectExpr("night", unpivot_sql)
        .groupBy("incident", "night", "by_status", "by_clock", "by_activity")
        .agg(*alias_columns(workdays="count(*)"))
    )


def forfeit_retention(eligible: DataFrame, shifts: DataFrame) -> DataFrame:
    """Summarize earners' next-fortnight retention and incidents by fortnight and penalty kind."""
    earners = (
        eligible.filter("gross_bonus > 0")
        .groupBy(*WORKER_FORTNIGHT)
        .agg(
            fortnight_id(F.date_add(fortnight_end(F.min("business_date")), 1)).alias(
                "following"
            )
        )
    )
    standings = attendance_standing(shifts).select(*WORKER_FORTNIGHT, "standing")
    next_standings = standings.toDF("worker_id", "following", "next_standing")
    penalty_kind = F.when(F.col("standing") != CLEAR, F.col("standing")).otherwise(
        "none"
    )
    return (
        earners.join(standings, WORKER_FORTNIGHT, "left")
        .join(next_standings, ["worker_id", "following"], "left")
        .groupBy("fortnight", penalty_kind.alias("kind"))
        .agg(
            *alias_columns(
                workers="count(*)",
                retained="count(next_standing)",
                with_incident=F.count_if(F.col("next_standing") != CLEAR),
                retention_rate="count(next_standing) / count(*)",
            )
        )
    )


def employee_identity_groups(employees: DataFrame) -> DataFrame:
    """Resolve each employee id to a person id using shared worker keys and e-mail addresses.

    A person with more than one active id may receive duplicate messages.
    """
    records = employees.filter("employee_id IS NOT NULL")
    match_keys = records.selectExpr(
        "employee_id",
        "stack(2, 'key', worker_key, 'email', lower(trim(email))) AS (kind, value)",
    )
    links = match_keys.filter("trim(value) <> ''").withColumn(
        "clue", F.concat_ws(":", "kind", "value")
    )
    components = group_linked_nodes(
        links, node="employee_id", link="clue", group="person_id"
    )
    resolved_ids = materialize(
        records.groupBy("employee_id")
        .agg(*alias_columns(active="bool_or(NOT terminated)"))
        .join(components, "employee_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "employee_id"))
    )
    id_counts = resolved_ids.groupBy("person_id").agg(
        *alias_columns(person_ids="count(*)", active_ids="count_if(active)")
    )
    return lookup_join(resolved_ids, id_counts, ["person_id"]).drop("active")


def branch_staff_pools(shifts: DataFrame, excluded_workers: DataFrame) -> DataFrame:
    """Assign each branch to a pool: a connected component of branches linked by shared workers."""
    assignments = materialize(
        exclude_workers(
            shifts.select("worker_id", "branch").dropna(), excluded_workers
        ).distinct()
    )
    pools = group_linked_nodes(
        assignments, node="branch", link="worker_id", group="pool"
    )
    # A worker's branches all share one pool, so count the worker at just one to avoid duplicates.
    deduped_worker_counts = (
        assignments.groupBy("worker_id")
        .agg(*alias_columns(branch="min(branch)"))
        .groupBy("branch")
        .agg(*alias_columns(counted_here="count(*)"))
    )
    branches = materialize(
        assignments.groupBy("branch")
        .agg(*alias_columns(branch_workers="count(*)"))
        .join(deduped_worker_counts, "branch", "left")
        .join(pools, "branch", "left")
        .withColumn("pool", F.coalesce("pool", "branch"))
    )
    pool_sizes = branches.groupBy("pool").agg(
        *alias_columns(pool_branches="count(*)", pool_workers="sum(counted_here)")
    )
    return lookup_join(branches, pool_sizes, ["pool"]).select(
        "branch", "pool", "branch_workers", "pool_branches", "pool_workers"
    )
