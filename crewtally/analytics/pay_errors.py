"""Reports on source data quality issues that affect worker pay or notifications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import null_as_false, alias_columns
from crewtally.functions.conduct import is_night_shift, shift_kind
from crewtally.functions.dates import (
    combine_date_time,
    date_of,
    fortnight_end,
    fortnight_id,
)
from crewtally.functions.tickets import (
    business_date,
    is_countable,
    ticket_dates,
    ticket_points,
)
from crewtally.operators.attendance import filter_valid_shifts
from crewtally.operators.branches import branch_metrics_from_presence
from crewtally.operators.daily import with_branch_metrics, with_speed_flags
from crewtally.operators.feed import (
    get_accepted_changes,
    get_latest_changes,
    parse_messages,
)
from crewtally.operators.penalties import compute_eligible_bonus
from crewtally.operators.presence import merge_presence, build_presence
from crewtally.operators.settlement import diff_payout_versions, fortnight_payout
from crewtally.operators.statements import has_field_role, worker_key
from crewtally.operators.tickets import (
    ROSTER_DAY,
    exclude_workers,
    roster_entry_columns,
)
from crewtally.operators.worker_days import (
    WORKER_DAY,
    deduplicate_roster,
    join_to_roster,
    price_worker_days,
    build_ticket_tallies,
    aggregate_worker_days,
)
from crewtally.policy import DEFAULT_POLICY, CollectiveGoals, Policy
from crewtally.skewsafe.joins import lookup_join, lookup_join_by_id
from crewtally.skewsafe.sizing import deal, estimate_input_bytes
from crewtally.sources.inputs import Sources
from crewtally.sources.schemas import TICKET_SCHEMA
from crewtally.sources.scratch import materialize


def unrostered_tickets(
    services: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return countable tickets that earn nothing because no roster row matches, with the reason.

    ``night_spillover`` marks work done after midnight on a rostered night shift, which goes unpaid
    only because the worker has no roster row for the new date.
    """
    reason = (
        F.when(F.col("worker_id").isNull(), "no_worker")
        .when(F.col("opened_at").isNull(), "no_opening")
        .when(F.col("spillover"), "night_spillover")
        .otherwise("no_roster")
    )
    return (
        _with_roster_coverage(services, shifts)
        .filter("NOT rostered")
        .select(
            "service_id",
            "worker_id",
            "branch",
            "opened_at",
            *alias_columns(reason=reason, lost_points=ticket_points(policy)),
        )
    )


def night_spillover_backpay(
    services: DataFrame,
    shifts: DataFrame,
    excluded_workers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return worker-days whose bonus would change if night-spillover tickets counted for their shift.

    Each recovered ticket is counted once, against the previous date's latest-ending night shift,
    with ties broken by branch and worker name. ``owed`` can be negative, for example when a
    recovered swap lowers a car's multiplier.
    """
    night_shifts = filter_valid_shifts(shifts).filter(is_night_shift())
    order_cols = [
        F.desc("end_s"),
        F.asc_nulls_last("branch"),
        F.asc_nulls_last("worker_name"),
    ]
    row_num = F.row_number().over(Window.partitionBy(*ROSTER_DAY).orderBy(order_cols))
    latest_ending_shifts = (
        night_shifts.withColumn("nth", row_num).filter("nth = 1").drop("nth")
    )
    spillover_shifts = latest_ending_shifts.withColumn(
        "shift_date", F.date_add("shift_date", 1)
    )
    rostered_days = shifts.select(*ROSTER_DAY).distinct()
    extended_shifts = shifts.unionByName(
        lookup_join(spillover_shifts, rostered_days, ROSTER_DAY, "anti")
    )
    tickets = lookup_join(
        services, night_shifts.select("worker_id").distinct(), ["worker_id"], "semi"
    )
    tickets = exclude_workers(tickets, excluded_workers)
    covered_tickets = _with_roster_coverage(tickets, shifts).filter(
        "rostered OR spillover"
    )
    rostered_tallies = _join_tallies_to_roster(
        covered_tickets,
        deduplicate_roster(extended_shifts, covered_tickets),
        "rostered",
        policy,
    )
    version_expr = (
        "explode(if(rostered, array('paid', 'due'), array('due'))) AS version"
    )
    changed_days = _compare_bonus_versions(
        rostered_tallies.selectExpr("*", version_expr), "paid", "due", policy
    )
    output_cols = ["paid_points", "paid_bonus", "due_points", "due_bonus"]
    return changed_days.selectExpr(
        *WORKER_DAY, *output_cols, "due_bonus - paid_bonus AS owed"
    )


def duplicate_overpayment(
    services: DataFrame,
    shifts: DataFrame,
    excluded_workers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return worker-days whose bonus would change if ticket and roster rows were deduplicated.

    Duplicates only affect how many times points are added, so both versions share the same tallies.
    """
    # Duplicates are rare, so map-side aggregation would hold whole files in memory for no benefit.
    input_bytes = estimate_input_bytes(services, shifts)
    tickets = deal(
        exclude_workers(services, excluded_workers), list(TICKET_SCHEMA), input_bytes
    )
    distinct_tickets = tickets.groupBy(*TICKET_SCHEMA).agg(
        *alias_columns(loads="count(*)")
    )
    roster = (
        deal(shifts, ROSTER_DAY, input_bytes)
        .groupBy(*shifts.columns)
        .agg(*alias_columns(repeats="count(*)"))
        .groupBy(*roster_entry_columns())
        .agg(*alias_columns(all_rows="sum(repeats)", distinct_rows="count(*)"))
    )
    rostered_tallies = _join_tallies_to_roster(
        distinct_tickets, roster, "loads", policy
    )
    version_expr = "stack(2, 'paid', loads * all_rows, 'clean', distinct_rows) AS (version, copies)"
    changed_days = _compare_bonus_versions(
        rostered_tallies.selectExpr("*", version_expr), "paid", "clean", policy
    )
    return changed_days.selectExpr("*", "paid_bonus - clean_bonus AS overpaid")


def feed_bonus_changes(
    services: DataFrame,
    ticket_feed: DataFrame,
    shifts: DataFrame,
    excluded_workers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return worker-days whose bonus would change after upserting the ticket feed.

    A correction can move a ticket to another worker or date, which affects both worker-days.
    """
    changes = materialize(
        get_latest_changes(get_accepted_changes(parse_messages(ticket_feed)))
    )
    replaced_ids = changes.selectExpr("service_id", "'loaded' AS only_in")
    input_bytes = estimate_input_bytes(services, ticket_feed)
    tickets = lookup_join_by_id(
        services.select(*TICKET_SCHEMA), replaced_ids, "service_id", input_bytes
    ).unionByName(changes.selectExpr(*TICKET_SCHEMA, "'corrected' AS only_in"))
    tickets = exclude_workers(tickets, excluded_workers)
    rostered_tallies = _join_tallies_to_roster(
        tickets, deduplicate_roster(shifts, tickets), "only_in", policy
    )
    version_expr = "explode(nvl2(only_in, array(only_in), array('loaded', 'corrected'))) AS version"
    changed_days = _compare_bonus_versions(
        rostered_tallies.selectExpr("*", version_expr), "loaded", "corrected", policy
    )
    return changed_days.selectExpr("*", "corrected_bonus - loaded_bonus AS difference")


def double_paid_shifts(
    services: DataFrame,
    shifts: DataFrame,
    excluded_workers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return shifts paid incorrectly as multiple rows due to conflicting roster branches or names.

    These roster rows are not exact duplicates, so deduplication misses them. ``due_bonus`` prices
    the shift as a single row, counting each ticket row once. ``excess`` is the amount paid above
    that, and is negative when the tickets were split across the rows.
    """
    paid_roster = deduplicate_roster(shifts, services).withColumn(
        "version", F.lit("paid")
    )
    due_roster = shifts.select(*ROSTER_DAY, shift_kind().alias("shift_kind"))
    # These rows compress so well that Spark would otherwise assign millions to a single task.
    due_roster = deal(due_roster, ROSTER_DAY, estimate_input_bytes(shifts)).distinct()
    due_roster = due_roster.selectExpr("*", "1L AS copies", "'due' AS version")
    roster = paid_roster.unionByName(due_roster, allowMissingColumns=True)
    tallies = build_ticket_tallies(exclude_workers(services, excluded_workers), policy)
    totals = aggregate_worker_days(join_to_roster(tallies, roster), ["version"])

    paid_filter = "FILTER (WHERE version = 'paid')"
    has_single_branch = (
        f"min(struct(branch)) {paid_filter} = max(struct(branch)) {paid_filter}"
    )
    return (
        price_worker_days(totals, policy)
        .groupBy(*WORKER_DAY, "shift_kind")
        .agg(
            *alias_columns(
                bonus_rows=f"count(*) {paid_filter}",
                cause=f"if({has_single_branch}, 'name', 'branch')",
                paid_bonus=f"sum(gross_bonus) {paid_filter}",
                due_bonus="sum(gross_bonus) FILTER (WHERE version = 'due')",
            )
        )
        .withColumn("excess", F.expr("paid_bonus - due_bonus"))
        .filter("bonus_rows > 1 AND excess <> 0")
    )


def late_ticket_corrections(
    sources: Sources,
    goals: CollectiveGoals,
    lag_days: int = 2,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return payout corrections caused by tickets loaded after their fortnight was settled.

    Each fortnight is settled at 00:00, ``lag_days`` after its last day. A positive ``correction``
    is owed to the worker and a negative one is an overpayment; balances are not carried forward.
    The paid and due versions of all fortnights are priced and settled in a single pass.
    """

    def explode_versions(date_col: str) -> Column:
        is_late = F.col("load_date") >= F.date_add(fortnight_end(date_col), lag_days)
        return F.explode(
            F.when(is_late, F.lit(["due"])).otherwise(F.lit(["due", "paid"]))
        )

    services = sources.services.withColumn("load_date", date_of("loaded_at"))
    shifts = sources.shifts
    tickets = exclude_workers(services, sources.excluded_workers)
    rostered_tallies = _join_tallies_to_roster(
        tickets, deduplicate_roster(shifts, tickets), "load_date", policy
    )
    totals = aggregate_worker_days(
        rostered_tallies.withColumn("version", explode_versions("business_date")),
        ["version"],
    )
    bonus = with_speed_flags(
        price_worker_days(totals, policy), sources.telemetry, policy
    )
    presence = build_presence(services, shifts, policy).withColumn(
        "version", explode_versions("day")
    )
    metrics = branch_metrics_from_presence(
        merge_presence(presence, "version"), "version"
    )
    daily_bonus = with_branch_metrics(bonus, metrics, "version")

    eligible_bonus = compute_eligible_bonus(daily_bonus, sources.branch_plan, policy)
    payouts = fortnight_payout(
        eligible_bonus, shifts, sources.tool_losses, goals, policy, ["version"]
    )
    return diff_payout_versions(payouts)


def bonus_restatements(
    services: DataFrame,
    shifts: DataFrame,
    excluded_workers: DataFrame,
    lag_days: int = 2,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return worker-days whose bonus changed after notification because of late-arriving tickets.

    A notification covers tickets loaded before 00:00, ``lag_days`` after the business date. Both
    versions are priced in a single pass over the tickets.
    """
    tickets = exclude_workers(services, excluded_workers).withColumn(
        "load_date", date_of("loaded_at")
    )
    rostered_tallies = _join_tallies_to_roster(
        tickets, deduplicate_roster(shifts, tickets), "load_date", policy
    )
    is_on_time = F.col("load_date") < F.date_add("business_date", lag_days)
    version_expr = F.explode(
        F.when(is_on_time, F.lit(["final", "told"])).otherwise(F.lit(["final"]))
    )
    changed_days = _compare_bonus_versions(
        rostered_tallies.withColumn("version", version_expr), "told", "final", policy
    )
    return changed_days.selectExpr(
        *WORKER_DAY,
        "told_bonus",
        "final_bonus",
        "final_bonus - told_bonus AS difference",
    )


def reporting_lag_coverage(
    services: DataFrame,
    shifts: DataFrame,
    excluded_workers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the distribution of the reporting lag needed for all of a worker-day's tickets to load.

    Per fortnight, ``worker_days`` counts the worker-days that needed exactly ``lag_days``, and
    ``complete_share`` is the cumulative share fully loaded for a notification sent at that lag.
    """
    last_load_aggs = alias_columns(loaded_at="max(loaded_at)")
    shift_kinds = shifts.select(
        *ROSTER_DAY, shift_kind().alias("shift_kind")
    ).distinct()
    lag = F.datediff(date_of("loaded_at"), "business_date") + 1
    lag_counts = (
        exclude_workers(services.filter(is_countable()), excluded_workers)
        .groupBy("worker_id", *alias_columns(**ticket_dates(policy)))
        .agg(*last_load_aggs)
        .join(shift_kinds, ROSTER_DAY)
        .groupBy("worker_id", business_date().alias("business_date"))
        .agg(*last_load_aggs)
        .groupBy(*alias_columns(fortnight=fortnight_id("business_date"), lag_days=lag))
        .agg(*alias_columns(worker_days="count(*)"))
    )
    # Window partitions stay small: one row per distinct lag.
    fortnight_window = Window.partitionBy("fortnight")
    worker_day_count = F.sum("worker_days")
    cumulative_share = worker_day_count.over(
        fortnight_window.orderBy("lag_days")
    ) / worker_day_count.over(fortnight_window)
    return lag_counts.withColumn("complete_share", cumulative_share)


def unnotified_earners(
    bonus: DataFrame, employees: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return bonus earners who get no notification, with the employee record issue that causes it."""
    earners = (
        bonus.filter("gross_bonus > 0")
        .groupBy("worker_id")
        .agg(
            *alias_columns(
                paid_days="count(DISTINCT business_date)",
                last_paid_date="max(business_date)",
                gross_bonus="sum(gross_bonus)",
            )
        )
    )
    is_field_staff = has_field_role(policy)
    employee_flags = employees.groupBy("worker_key").agg(
        *alias_columns(
            in_field=F.bool_or(null_as_false(is_field_staff)),
            notified=F.bool_or(null_as_false(is_field_staff & ~F.col("terminated"))),
        )
    )
    reason = (
        F.when(F.col("worker_key").isNull(), "no_record")
        .when(F.col("in_field"), "not_active")
        .otherwise("wrong_role")
    )
    return (
        earners.join(employee_flags, worker_key() == F.col("worker_key"), "left")
        .filter("notified IS NOT TRUE")
        .select(
            "worker_id",
            reason.alias("reason"),
            "paid_days",
            "last_paid_date",
            "gross_bonus",
        )
    )


def _with_roster_coverage(services: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return countable tickets, flagged ``rostered`` if the worker has a shift on the opening date.

    ``spillover`` flags tickets opened before the end of the previous date's night shift.
    """
    # Each roster row covers its own date; a night shift also covers the next morning.
    day_offset = F.explode(F.sequence(F.lit(0), is_night_shift().cast("int")))
    coverage_aggs = alias_columns(
        rostered="bool_or(later = 0)", night_end_s="max(if(later = 1, end_s, NULL))"
    )
    coverage = (
        filter_valid_shifts(shifts)
        .withColumn("later", day_offset)
        .groupBy("worker_id", F.date_add("shift_date", "later").alias("shift_date"))
        .agg(*coverage_aggs)
    )
    tickets = services.filter(is_countable()).withColumn(
        "shift_date", date_of("opened_at")
    )
    return lookup_join(tickets, coverage, ROSTER_DAY).withColumns(
        {
            "rostered": null_as_false(F.col("rostered")),
            "spillover": null_as_false(
                F.col("opened_at") < combine_date_time("shift_date", "night_end_s")
            ),
        }
    )


def _join_tallies_to_roster(
    tickets: DataFrame, roster: DataFrame, tag_col: str, policy: Policy
) -> DataFrame:
    """Join ticket tallies to the roster, also grouping by ``tag_col`` for later version assignment."""
    return join_to_roster(
        build_ticket_tallies(tickets, policy, [tag_col]), roster, [tag_col]
    )


def _compare_bonus_versions(
    rostered_tallies: DataFrame, old_version: str, new_version: str, policy: Policy
) -> DataFrame:
    """Price two values of ``version`` in one pass and return the worker-days whose bonus differs.

    Each version produces the columns ``<version>_points`` and ``<version>_bonus``.
    """
    version_aggs = {
        f"{version}_{suffix}": f"sum(if(version = '{version}', {measure}, 0))"
        for suffix, measure in (("points", "points"), ("bonus", "gross_bonus"))
        for version in (old_version, new_version)
    }
    priced = price_worker_days(
        aggregate_worker_days(rostered_tallies, ["version"]), policy
    )
    return (
        priced.groupBy(*WORKER_DAY)
        .agg(*alias_columns(**version_aggs))
        .filter(f"{old_version}_bonus <> {new_version}_bonus")
    )
